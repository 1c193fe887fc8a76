"""The 6 submission tables: header, questions, final and initial answers,
references and location of every filled-in form.

``submission_id`` is always the submission's own ``_id``; the form it fills
in is ``formUniqueId`` (read from the store's ``formUiniqueId`` field).
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflat.functions import columns as C
from docflat.functions.parsing import with_document
from docflat.functions.schemas import SUBMISSION_DDL, compact, with_arrays
from docflat.operators.unnest import fields, unnest_inner

SUBMISSION_TABLES = (
    "submission_meta",
    "submission_question",
    "submission_answer",
    "submission_initial_answer",
    "submission_reference",
    "submission_location",
)

_OID_HEADER = {
    "formUniqueId": "formUiniqueId", "deviceId": "deviceId", "state": "state", "district": "district",
    "block": "block", "gramPanchayat": "gramPanchayat", "loginId": "loginId",
    "organisationId": "organisationId", "project": "project", "partner": "partner",
    "groupResponseId": "groupResponseId", "parentResponseId": "parentResponseId",
}
_DATE_HEADER = {"mobileCreatedAt", "mobileUpdatedAt", "reportDate", "createdAt", "modifiedAt", "surveyStartAt"}
_META_ORDER = (
    "appVersion", "formId", "formUniqueId", "language", "mobileCreatedAt", "mobileUpdatedAt", "reportDate",
    "transactionId", "version", "deviceId", "uniqueId", "isActive", "createdAt", "modifiedAt", "surveyStartAt",
    "timeTaken", "backgroundVoice", "state", "district", "block", "gramPanchayat", "village", "hamlet",
    "loginId", "organisationId", "project", "partner", "groupResponseId", "parentResponseId", "__v",
)


def header_fields(columns: Sequence[str]) -> list[str]:
    """The document fields behind columns of ``submission_meta``."""
    return [_OID_HEADER.get(name, name) for name in columns]


# Tables of header fields, each with the document fields it reads.
HEADER_TABLES = {
    "submission_meta": header_fields(_META_ORDER),
    "submission_location": ("location", "formUiniqueId"),
}


# Tables of array elements, each with the arrays it reads.
ARRAY_TABLES = {
    "submission_question": ("question",),
    "submission_answer": ("question", "answer"),
    "submission_initial_answer": ("question", "intialAnswer"),
    "submission_reference": ("references",),
}


def parse_submissions(current: DataFrame, carry: tuple[str, ...] = (), arrays: Collection[str] | None = None) -> DataFrame:
    """``submission_id`` and the typed nested document ``s`` of every submission line, plus ``carry`` columns.

    Name the ``arrays`` of objects in use to plan and parse only them. Without any,
    for tables of header fields, Spark reads only the fields in use.
    """
    if "doc" not in current.columns and arrays is not None and not arrays:
        doc = F.from_json("raw_json", compact(SUBMISSION_DDL))
        return current.select(F.col("doc_id").alias("submission_id"), *carry, doc.alias("s"))
    parsed = with_document(current, with_arrays(SUBMISSION_DDL, arrays))
    return parsed.select(F.col("doc_id").alias("submission_id"), *carry, F.col("doc").alias("s"))


def submission_meta(parsed: DataFrame, columns: Sequence[str] = _META_ORDER) -> DataFrame:
    """The header of every submission, or the given columns of it, and ``submission_id``."""
    cols = []
    for name in columns:
        if name in _OID_HEADER:
            c = C.oid(F.col("s").getField(_OID_HEADER[name]))
        elif name in _DATE_HEADER:
            c = C.date_value(F.col("s").getField(name))
        else:
            c = F.col("s").getField(name)
        cols.append(c.alias(name))
    return parsed.select(*cols, "submission_id")


def _questions(parsed: DataFrame) -> DataFrame:
    return unnest_inner(
        parsed, "s.question", "question_pos", "q",
        keep=["submission_id", C.oid("s.formUiniqueId").alias("formUniqueId")],
    )


def submission_question(parsed: DataFrame) -> DataFrame:
    q = _questions(parsed)
    return q.select(
        "submission_id", C.oid("q._id").alias("question_id"),
        *fields("q", ["input_type", "order", "nestedAnswer", "history"]),
        "formUniqueId", "question_pos",
    )


def _answers(parsed: DataFrame, array: str) -> DataFrame:
    q = _questions(parsed)
    a = unnest_inner(
        q, f"q.{array}", "answer_pos", "a",
        keep=["submission_id", "question_pos", C.oid("q._id").alias("question_id")],
    )
    return a.select(
        "question_id", C.oid("a._id").alias("answer_id"), *fields("a", ["label", "textValue", "value"]),
        "submission_id", "question_pos", "answer_pos",
    )


def submission_answer(parsed: DataFrame) -> DataFrame:
    return _answers(parsed, "answer")


def submission_initial_answer(parsed: DataFrame) -> DataFrame:
    return _answers(parsed, "intialAnswer")


def submission_reference(parsed: DataFrame) -> DataFrame:
    r = unnest_inner(
        parsed, "s.references", "reference_pos", "r",
        keep=["submission_id", C.oid("s.formUiniqueId").alias("formUniqueId")],
    )
    return r.select(
        "submission_id", C.oid("r.responseId").alias("responseId"), F.col("r.formId").alias("formId"),
        "formUniqueId", "reference_pos",
    )


def submission_location(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "submission_id", *fields("s.location", ["accuracy", "lat", "lng"]),
        C.oid("s.formUiniqueId").alias("formUniqueId"),
    )


BUILDERS = {
    "submission_meta": submission_meta,
    "submission_question": submission_question,
    "submission_answer": submission_answer,
    "submission_initial_answer": submission_initial_answer,
    "submission_reference": submission_reference,
    "submission_location": submission_location,
}


def submission_table(current: DataFrame, name: str) -> DataFrame:
    """One of the 6 submission tables built from current submission lines."""
    return BUILDERS[name](parse_submissions(current, arrays=ARRAY_TABLES.get(name, ())))


def submission_tables(current: DataFrame) -> dict[str, DataFrame]:
    parsed = parse_submissions(current)
    return {name: BUILDERS[name](parsed) for name in SUBMISSION_TABLES}


def answers_in_context(parsed: DataFrame, array: str = "answer") -> DataFrame:
    """``submission_answer`` rows plus the submission's form, language, surveyor and creation time.

    The same rows as joining ``submission_answer`` to ``submission_meta`` on
    ``submission_id``, taken from one parse instead: no shuffle join.
    """
    header = [
        "submission_id",
        C.oid("s.formUiniqueId").alias("formUniqueId"),
        F.col("s.language").alias("language"),
        C.date_value("s.createdAt").alias("createdAt"),
        C.oid("s.loginId").alias("loginId"),
    ]
    q = unnest_inner(parsed, "s.question", "question_pos", "q", keep=header)
    a = unnest_inner(
        q, f"q.{array}", "answer_pos", "a",
        keep=["submission_id", "formUniqueId", "language", "createdAt", "loginId", "question_pos",
              C.oid("q._id").alias("question_id")],
    )
    return a.select(
        "question_id", C.oid("a._id").alias("answer_id"), *fields("a", ["label", "textValue", "value"]),
        "submission_id", "question_pos", "answer_pos", "formUniqueId", "language", "createdAt", "loginId",
    )


def answered_questions(parsed: DataFrame) -> DataFrame:
    """Per submission: its form and the distinct ids of questions with a non-blank final answer.

    Computed inside each document with higher-order functions, so the
    answers are never exploded or shuffled.
    """
    answered = F.filter(
        F.transform(
            "s.question",
            lambda q: F.when(
                F.exists(q.getField("answer"), lambda a: C.non_blank(a.getField("value"))),
                q.getField("_id").getField("$oid"),
            ),
        ),
        lambda qid: qid.isNotNull(),
    )
    return parsed.select(
        "submission_id",
        C.oid("s.formUiniqueId").alias("formUniqueId"),
        F.coalesce(F.array_distinct(answered), F.array().cast("array<string>")).alias("answered"),
    )
