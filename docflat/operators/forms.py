"""The 16 form tables: one flat, joinable table per array path of a form.

Every builder takes the *current* form lines (``doc_id, raw_json``), parses
them once against the fixed form schema and walks one array path. Keys of all
ancestors and 0-based positions travel with every row, so the tables join
back to each other without relying on ids being unique.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflat.functions import columns as C
from docflat.functions.parsing import with_document
from docflat.functions.schemas import FORM_DDL, compact, with_arrays
from docflat.operators.unnest import any_present, fields, unnest_inner, unnest_outer

FORM_TABLES = (
    "form_meta",
    "form_language",
    "form_questions",
    "form_parent",
    "form_child",
    "form_validation",
    "form_answer_option",
    "form_range_rule",
    "form_restriction",
    "form_restriction_order",
    "form_resource_url",
    "form_weightage",
    "form_get_dynamic_option",
    "form_get_dynamic_option_mapping",
    "form_create_dynamic_option",
    "form_projects",
)

QUESTION_KEYS = ("form_id", "language_pos", "question_pos")

# String arrays of the form header that are stored as JSON text.
_JSON_ARRAYS = {
    "restrictedDays", "duplicateCheckQuestions", "keyInfoOrders", "nonBypassableOrders", "modifiedAtOrder",
    "lockConfig", "actions", "tags", "externalResource", "hooks", "mandatoryModules", "masterConfig",
    "maskingConfig",
}

# Header columns of form_meta in output order, each with its source field.
_META_COLUMNS = [
    ("form_schedules", "formSchedule.schedules"), ("project", "project"), ("isHidden", "isHidden"),
    ("projectOrder", "projectOrder"), ("organisation_id", "organisationId"), ("editable", "editable"),
    ("saveDataToCollection", "saveDataToCollection"), ("shortKey", "shortKey"), ("masterKey", "masterKey"),
    ("repairImportedQuestion", "repairImportedQuestion"), ("generateRunTimeUniqueId", "generateRunTimeUniqueId"),
    ("location", "location"), ("isPreviewEnabled", "isPreviewEnabled"), ("reportedDateOrder", "reportedDateOrder"),
    ("surveyorOrder", "surveyorOrder"), ("stateOrder", "stateOrder"), ("districtOrder", "districtOrder"),
    ("blockOrder", "blockOrder"), ("gramPanchayatOrder", "gramPanchayatOrder"), ("villageOrder", "villageOrder"),
    ("hamletOrder", "hamletOrder"), ("dynamicOrder", "dynamicOrder"), ("isVisibleToAll", "isVisibleToAll"),
    ("isLivelihood", "isLivelihood"), ("isMedia", "isMedia"), ("dynamicData", "dynamicData"),
    ("expiryDate", "expiryDate"), ("minAppVersion", "minAppVersion"), ("isActive", "isActive"),
    ("viewSequence", "viewSequence"), ("restrictedDays", "restrictedDays"),
    ("duplicateCheckQuestions", "duplicateCheckQuestions"), ("keyInfoOrders", "keyInfoOrders"),
    ("nonBypassableOrders", "nonBypassableOrders"), ("modifiedAtOrder", "modifiedAtOrder"),
    ("hideAllLabel", "hideAllLabel"), ("isDynamicCard", "isDynamicCard"), ("isMaster", "isMaster"),
    ("hasCensus", "hasCensus"), ("isOnline", "isOnline"), ("isDraftDisable", "isDraftDisable"),
    ("backgroundVoice", "backgroundVoice"), ("isDashboardDisable", "isDashboardDisable"),
    ("isViewOnly", "isViewOnly"), ("resetButton", "resetButton"), ("cardDesign", "cardDesign"),
    ("isResourceRepository", "isResourceRepository"), ("isCustomLabel", "isCustomLabel"),
    ("isBulkUploadResponse", "isBulkUploadResponse"), ("isBulkUploadDraft", "isBulkUploadDraft"),
    ("onDemandDownload", "onDemandDownload"), ("lockConfig", "lockConfig"), ("formType", "formType"),
    ("analysisStatus", "analysisStatus"), ("isReferenceData", "isReferenceData"), ("mainFormId", "mainFormId"),
    ("actions", "actions"), ("tags", "tags"), ("formId", "formId"), ("form_version", "__v"),
    ("createdAt", "createdAt"), ("externalResource", "externalResource"), ("fillCount", "fillCount"),
    ("formIcon", "formIcon"), ("hooks", "hooks"), ("mandatoryModules", "mandatoryModules"),
    ("googleSheet", "googleSheet"), ("masterConfig", "masterConfig"), ("modifiedAt", "modifiedAt"),
    ("version", "version"), ("maskingConfig", "maskingConfig"), ("copied_from_backup", "copiedFromBackup"),
    ("copied_from_backup2", "copiedFromBackup2"),
]
_OID_FIELDS = {"project", "organisationId"}
_DATE_FIELDS = {"expiryDate", "createdAt", "modifiedAt"}


# The arrays of objects that each table reads; form_meta reads whole arrays of the header as text.
_ARRAYS = {
    "form_language": ("language",),
    "form_questions": ("language", "question"),
    "form_parent": ("language", "question", "parent"),
    "form_child": ("language", "question", "child"),
    "form_validation": ("language", "question", "validation"),
    "form_answer_option": ("language", "question", "answer_option"),
    "form_range_rule": ("language", "question"),
    "form_restriction": ("language", "question", "restrictions"),
    "form_restriction_order": ("language", "question", "restrictions", "orders"),
    "form_resource_url": ("language", "question"),
    "form_weightage": ("language", "question", "weightage"),
    "form_get_dynamic_option": ("getDynamicOption",),
    "form_get_dynamic_option_mapping": ("getDynamicOption", "dataOrdersMapping"),
    "form_create_dynamic_option": ("createDynamicOption",),
    "form_projects": ("projects",),
}


def parse_forms(current: DataFrame, carry: tuple[str, ...] = (), arrays: Collection[str] | None = None) -> DataFrame:
    """``form_id`` and the typed nested document ``f`` of every form line, plus ``carry`` columns.

    Name the ``arrays`` of objects in use to plan and parse only them. Without any,
    for tables of header fields, Spark reads only the fields in use.
    """
    if "doc" not in current.columns and arrays is not None and not arrays:
        return current.select(F.col("doc_id").alias("form_id"), *carry, F.from_json("raw_json", compact(FORM_DDL)).alias("f"))
    return with_document(current, with_arrays(FORM_DDL, arrays)).select(F.col("doc_id").alias("form_id"), *carry, F.col("doc").alias("f"))


def form_meta(parsed: DataFrame) -> DataFrame:
    """One row per form with its header fields, ids unwrapped and dates as instants."""
    cols = [F.col("form_id")]
    for out, src in _META_COLUMNS:
        c = F.col(f"f.{src}")
        if src in _OID_FIELDS:
            c = C.oid(c)
        elif src in _DATE_FIELDS:
            c = C.date_value(c)
        elif src in _JSON_ARRAYS:
            c = F.to_json(c)
        cols.append(c.alias(out))
    return parsed.select(*cols)


def languages(parsed: DataFrame) -> DataFrame:
    return unnest_inner(parsed, "f.language", "language_pos", "lang", keep=["form_id"])


def questions(parsed: DataFrame) -> DataFrame:
    """One row per question of every language, keyed by form, language and position."""
    langs = languages(parsed)
    return unnest_inner(
        langs, "lang.question", "question_pos", "q",
        keep=["form_id", "language_pos", C.oid("lang._id").alias("language_id")],
    )


def form_language(parsed: DataFrame) -> DataFrame:
    return languages(parsed).select(
        "form_id",
        C.oid("lang._id").alias("language_id"),
        F.col("lang.title").alias("language_title"),
        F.col("lang.buttons").alias("buttons"),
        "language_pos",
    )


def form_questions(parsed: DataFrame) -> DataFrame:
    q = questions(parsed)
    return q.select(
        C.oid("q._id").alias("question_id"),
        "language_id",
        *fields("q", ["label", "title", "shortKey"]),
        C.order_int("q.order").alias("order"),
        *fields("q", ["viewSequence", "input_type", "editable", "isOtherMaster", "isEncrypted", "showComment",
                      "information", "hint", "width"]),
        *QUESTION_KEYS,
        F.col("q.order").alias("order_raw"),
    )


def _question_children(parsed: DataFrame, array: str, pos: str) -> DataFrame:
    q = questions(parsed)
    return unnest_outer(q, f"q.{array}", pos, "e", keep=[C.oid("q._id").alias("question_id"), *QUESTION_KEYS])


def _skip_links(parsed: DataFrame, array: str, pos: str, first: str, second: str) -> DataFrame:
    e = _question_children(parsed, array, pos)
    return e.select(
        "question_id", F.col(f"e.{first}").alias(first), F.col(f"e.{second}").alias(second),
        C.order_int("e.order").alias("order"), *QUESTION_KEYS, pos, F.col("e.order").alias("order_raw"),
    )


def form_parent(parsed: DataFrame) -> DataFrame:
    return _skip_links(parsed, "parent", "parent_pos", "value", "type")


def form_child(parsed: DataFrame) -> DataFrame:
    return _skip_links(parsed, "child", "child_pos", "type", "value")


def form_validation(parsed: DataFrame) -> DataFrame:
    e = _question_children(parsed, "validation", "validation_pos")
    return e.select(
        "question_id", F.col("e._id").alias("validation_id"), *fields("e", ["value", "error_msg"]),
        *QUESTION_KEYS, "validation_pos",
    )


def form_answer_option(parsed: DataFrame) -> DataFrame:
    e = _question_children(parsed, "answer_option", "option_pos")
    return e.select(
        "question_id", C.variant_oid("e._id").alias("option_id"),
        *fields("e", ["name", "shortKey", "viewSequence", "visibility", "did", "coordinate"]),
        *QUESTION_KEYS, "option_pos",
    )


def form_range_rule(parsed: DataFrame) -> DataFrame:
    q = questions(parsed).select(
        C.oid("q._id").alias("question_id"), *fields("q", ["min", "max", "pattern"]), *QUESTION_KEYS
    )
    return q.where(any_present("min", "max", "pattern"))


def form_restriction(parsed: DataFrame) -> DataFrame:
    e = _question_children(parsed, "restrictions", "restriction_pos")
    return e.select(
        "question_id", C.oid("e._id").alias("restriction_id"), F.col("e.type").alias("type"),
        *QUESTION_KEYS, "restriction_pos",
    )


def form_restriction_order(parsed: DataFrame) -> DataFrame:
    r = _question_children(parsed, "restrictions", "restriction_pos")
    o = unnest_outer(
        r, "e.orders", "order_pos", "o",
        keep=[C.oid("e._id").alias("restriction_id"), *QUESTION_KEYS, "restriction_pos"],
    )
    return o.select(
        "restriction_id", C.oid("o._id").alias("order_id"), C.order_int("o.order").alias("order"),
        F.col("o.value").alias("value"), *QUESTION_KEYS, "restriction_pos", "order_pos",
        F.col("o.order").alias("order_raw"),
    )


def form_resource_url(parsed: DataFrame) -> DataFrame:
    e = _question_children(parsed, "resource_urls", "url_pos")
    return e.select("question_id", F.col("e").alias("resource_urls"), *QUESTION_KEYS, "url_pos")


def form_weightage(parsed: DataFrame) -> DataFrame:
    e = _question_children(parsed, "weightage", "weightage_pos")
    return e.select("question_id", F.to_json("e").alias("weightage_json"), *QUESTION_KEYS, "weightage_pos")


def _dynamic_sources(parsed: DataFrame) -> DataFrame:
    return unnest_inner(parsed, "f.getDynamicOption", "option_pos", "g", keep=["form_id"])


def form_get_dynamic_option(parsed: DataFrame) -> DataFrame:
    g = _dynamic_sources(parsed)
    return g.select(
        "form_id", C.oid("g._id").alias("option_id"),
        *fields("g", ["formId", "orderToDisplayIn", "isReusuable", "isPrimary", "limit", "matchWithCreator",
                      "filterBy", "conditions", "closedCreator", "closedItself", "showSummary"]),
        "option_pos",
    )


def form_get_dynamic_option_mapping(parsed: DataFrame) -> DataFrame:
    g = _dynamic_sources(parsed)
    m = unnest_inner(
        g, "g.dataOrdersMapping", "mapping_pos", "m",
        keep=["form_id", "option_pos", C.oid("g._id").alias("option_id")],
    )
    return m.select(
        "option_id", C.oid("m._id").alias("mapping_id"), *fields("m", ["fromOrder", "toOrder"]),
        "form_id", "option_pos", "mapping_pos",
    )


def form_create_dynamic_option(parsed: DataFrame) -> DataFrame:
    c = unnest_inner(parsed, "f.createDynamicOption", "option_pos", "c", keep=["form_id"])
    return c.select(
        "form_id", C.oid("c._id").alias("dynamic_option_id"), F.col("c.childGroup").alias("child_group"),
        F.col("c.optionIdentifier").alias("option_identifiers"), F.col("c.conditions").alias("conditions"),
        F.col("c.parentOrder").alias("parent_order"), F.col("c.formId").alias("form_ref_id"),
        F.col("c.order").alias("order"), "option_pos",
    )


def form_projects(parsed: DataFrame) -> DataFrame:
    p = unnest_inner(parsed, "f.projects", "project_pos", "p", keep=["form_id"])
    return p.select("form_id", C.oid("p").alias("project_id"), "project_pos")


BUILDERS = {
    "form_meta": form_meta,
    "form_language": form_language,
    "form_questions": form_questions,
    "form_parent": form_parent,
    "form_child": form_child,
    "form_validation": form_validation,
    "form_answer_option": form_answer_option,
    "form_range_rule": form_range_rule,
    "form_restriction": form_restriction,
    "form_restriction_order": form_restriction_order,
    "form_resource_url": form_resource_url,
    "form_weightage": form_weightage,
    "form_get_dynamic_option": form_get_dynamic_option,
    "form_get_dynamic_option_mapping": form_get_dynamic_option_mapping,
    "form_create_dynamic_option": form_create_dynamic_option,
    "form_projects": form_projects,
}


def form_table(current: DataFrame, name: str) -> DataFrame:
    """One of the 16 form tables built from current form lines."""
    return BUILDERS[name](parse_forms(current, arrays=_ARRAYS.get(name, ())))


def form_tables(current: DataFrame) -> dict[str, DataFrame]:
    """All 16 form tables built from the same parsed lines."""
    parsed = parse_forms(current)
    return {name: BUILDERS[name](parsed) for name in FORM_TABLES}
