"""Ready-to-run jobs over an export folder.

Every function here takes a ``SparkSession`` and the folder that holds the
export tables (``form_exports``, ``submission_exports``, ``load_state`` as
Parquet) and returns a lazy DataFrame. They are thin compositions of the
operators in :mod:`docflat.operators`, which work on any DataFrames of the
same shape.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.config import COLLECTIONS, FORMS, SUBMISSIONS, fresh_dir, table_path
from docflat.functions.columns import date_value, oid
from docflat.operators import (
    analytics,
    answer_studies,
    errors,
    exchange,
    forms,
    geo,
    graphs,
    history,
    incremental,
    quality,
    sharing,
    similarity,
    submissions,
    versions,
)
from docflat.operators import schema_drift as drift
from docflat.plans import erasure, loads, quality_report, typed_store, wide_tables
from docflat.sources import documents, exports
from docflat.sources.store import stored_lines


# ---------------------------------------------------------------- sources


def scan_submissions(spark: SparkSession, root: str) -> DataFrame:
    """All submission export lines, unchanged (collection code 'cf')."""
    return exports.scan_collection(spark, root, "cf")


def raw_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Every line of both exports with its document id and collection."""
    return exports.raw_envelope(spark, root)


def read_load_state(spark: SparkSession, root: str) -> DataFrame:
    """What a previous load recorded: ``doc_id, source, loaded_version, loaded_at``."""
    return spark.read.parquet(table_path(root, "load_state")).select("doc_id", "source", "loaded_version", "loaded_at")


def lookup_recorded_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Look up the current version of every id a previous load recorded.

    Ids the exports do not hold come back with ``found`` false.
    """
    return documents.lookup_by_id(spark, root, SUBMISSIONS, read_load_state(spark, root).select("doc_id"))


def first_submission(spark: SparkSession, root: str) -> DataFrame:
    """The current submission with the smallest id."""
    return documents.first_document(spark, root, SUBMISSIONS)


def parse_forms(spark: SparkSession, root: str) -> DataFrame:
    """Every valid form line parsed into typed nested records."""
    return documents.parsed_lines(exports.envelope_lines(spark, root, FORMS), FORMS)


def parse_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Every valid submission line parsed into typed nested records."""
    return documents.parsed_lines(exports.envelope_lines(spark, root, SUBMISSIONS), SUBMISSIONS)


# ---------------------------------------------------------------- versions


def current_forms(spark: SparkSession, root: str) -> DataFrame:
    return versions.current_forms(spark, root)


def current_submissions(spark: SparkSession, root: str) -> DataFrame:
    return versions.current_submissions(spark, root)


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return versions.duplicate_lines(spark, root)


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    return versions.late_lines(spark, root)


def document_version_counts(spark: SparkSession, root: str) -> DataFrame:
    return versions.document_version_counts(spark, root)


def error_records(spark: SparkSession, root: str) -> DataFrame:
    """Rejected or mistyped lines of both exports, with reasons."""
    parts = []
    for c in COLLECTIONS:
        stored = stored_lines(spark, root, c)
        parts.append(errors.error_records(exports.read_export(spark, root, c) if stored is None else stored, c))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- tables


def form_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return forms.form_table(versions.current_documents(spark, root, FORMS), name)


def submission_headers(spark: SparkSession, root: str, fields: Sequence[str]) -> DataFrame:
    """``submission_id`` and the given document fields ``s`` of every current submission."""
    current = versions.current_headers(spark, root, SUBMISSIONS, fields)
    return current.select(F.col("doc_id").alias("submission_id"), F.col("head").alias("s"))


def submission_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    if name in submissions.HEADER_TABLES:
        return submissions.BUILDERS[name](submission_headers(spark, root, submissions.HEADER_TABLES[name]))
    return submissions.submission_table(versions.current_documents(spark, root, SUBMISSIONS), name)


def form_meta(spark, root):
    """Header fields of every current form."""
    return form_table(spark, root, "form_meta")


def form_language(spark, root):
    """Language versions of every current form."""
    return form_table(spark, root, "form_language")


def form_questions(spark, root):
    """Questions of every language of every current form."""
    return form_table(spark, root, "form_questions")


def form_parent(spark, root):
    """Skip-logic parent links of every question (outer)."""
    return form_table(spark, root, "form_parent")


def form_child(spark, root):
    """Skip-logic child links of every question (outer)."""
    return form_table(spark, root, "form_child")


def form_validation(spark, root):
    """Validation rules of every question (outer)."""
    return form_table(spark, root, "form_validation")


def form_answer_option(spark, root):
    """Answer choices of every question (outer)."""
    return form_table(spark, root, "form_answer_option")


def form_range_rule(spark, root):
    """Questions carrying a numeric bound or a text pattern."""
    return form_table(spark, root, "form_range_rule")


def form_restriction(spark, root):
    """Answer restrictions of every question (outer)."""
    return form_table(spark, root, "form_restriction")


def form_restriction_order(spark, root):
    """Operands of every restriction (outer at both levels)."""
    return form_table(spark, root, "form_restriction_order")


def form_resource_url(spark, root):
    """Resource links of every question (outer)."""
    return form_table(spark, root, "form_resource_url")


def form_weightage(spark, root):
    """Scoring weights of every question as JSON text (outer)."""
    return form_table(spark, root, "form_weightage")


def form_get_dynamic_option(spark, root):
    """Dynamic choice sources of every current form."""
    return form_table(spark, root, "form_get_dynamic_option")


def form_get_dynamic_option_mapping(spark, root):
    """Field mappings inside every dynamic choice source."""
    return form_table(spark, root, "form_get_dynamic_option_mapping")


def form_create_dynamic_option(spark, root):
    """Dynamic option producers of every current form."""
    return form_table(spark, root, "form_create_dynamic_option")


def form_projects(spark, root):
    """Projects each current form is listed under, repeats kept."""
    return form_table(spark, root, "form_projects")


def submission_meta(spark, root):
    """Header fields of every current submission."""
    return submission_table(spark, root, "submission_meta")


def submission_question(spark, root):
    """Answered questions of every current submission."""
    return submission_table(spark, root, "submission_question")


def submission_answer(spark, root):
    """Final answer values of every question of every current submission."""
    return submission_table(spark, root, "submission_answer")


def submission_initial_answer(spark, root):
    """Initial answer values recorded before editing."""
    return submission_table(spark, root, "submission_initial_answer")


def submission_reference(spark, root):
    """Linked responses listed by every current submission."""
    return submission_table(spark, root, "submission_reference")


def submission_location(spark, root):
    """Recorded position of every current submission, as text."""
    return submission_table(spark, root, "submission_location")


class CurrentTables:
    """Lazily built tables of the current documents, shared by analytic jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def subs(self) -> DataFrame:
        """Submissions with their questions and answers."""
        current = versions.current_documents(self.spark, self.root, SUBMISSIONS)
        return submissions.parse_submissions(current, arrays=("question", "answer", "intialAnswer"))

    def form(self, name: str) -> DataFrame:
        return form_table(self.spark, self.root, name)

    def sub(self, name: str) -> DataFrame:
        return submission_table(self.spark, self.root, name)

    def current_form_ids(self) -> DataFrame:
        return versions.current_documents(self.spark, self.root, FORMS, carry=()).select(F.col("doc_id").alias("form_id"))


# ---------------------------------------------------------------- reports over current documents


def _meta(t: CurrentTables, *columns: str) -> DataFrame:
    """``submission_id`` and the given header columns of every current submission."""
    return submissions.submission_meta(submission_headers(t.spark, t.root, submissions.header_fields(columns)), columns)


def _answers(t: CurrentTables) -> DataFrame:
    return submissions.answers_in_context(t.subs())


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    """Rows kept in the work folder, for jobs that read them several times: documents are then parsed once."""
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def submissions_per_form_day(spark, root):
    """Current submissions per form and UTC day of creation."""
    return analytics.submissions_per_form_day(_meta(CurrentTables(spark, root), "formUniqueId", "createdAt"))


def form_usage_summary(spark, root):
    """Per current form: submissions, surveyors, devices, first and last activity."""
    t = CurrentTables(spark, root)
    return analytics.form_usage_summary(t.form("form_meta"), _meta(t, "formUniqueId", "loginId", "deviceId", "createdAt"))


def surveyor_daily_activity(spark, root):
    """Per surveyor login and UTC day: submissions, forms and time spent."""
    meta = _meta(CurrentTables(spark, root), "loginId", "createdAt", "formUniqueId", "timeTaken")
    return analytics.surveyor_daily_activity(meta)


def surveyor_area_coverage(spark, root):
    """Per surveyor login and week: distinct villages and gram panchayats covered."""
    return analytics.surveyor_area_coverage(_meta(CurrentTables(spark, root), "loginId", "createdAt", "village", "gramPanchayat"))


def area_rollup(spark, root):
    """Submissions up the state, district, block hierarchy with subtotals."""
    return analytics.area_rollup(_meta(CurrentTables(spark, root), "state", "district", "block", "loginId"))


def answer_value_counts(spark, root):
    """Answer values per form question, trimmed and lower-cased."""
    return analytics.answer_value_counts(_answers(CurrentTables(spark, root)))


def top_answers_per_question(spark, root):
    """The three most frequent values of every form question."""
    return analytics.top_answers_per_question(answer_value_counts(spark, root))


def answers_with_question_labels(spark, root):
    """Each final answer with its question's label and type from the form."""
    t = CurrentTables(spark, root)
    return quality.answers_with_question_labels(_answers(t), t.form("form_questions"), t.form("form_language"))


def submission_completeness(spark, root):
    """Share of its form's questions each submission answered."""
    t = CurrentTables(spark, root)
    return quality.submission_completeness(
        submissions.answered_questions(t.subs()), t.current_form_ids(), t.form("form_questions")
    )


def sync_delay_by_device(spark, root):
    """Per device: how long submissions took to reach the server."""
    return analytics.sync_delay_by_device(_meta(CurrentTables(spark, root), "deviceId", "createdAt", "mobileCreatedAt"))


def time_taken_by_form(spark, root):
    """Exact time-taken statistics per form."""
    return analytics.time_taken_by_form(_meta(CurrentTables(spark, root), "formUniqueId", "timeTaken"))


def translation_coverage(spark, root):
    """Per form and extra language: first-language questions it translates under the same ids."""
    t = CurrentTables(spark, root)
    return quality.translation_coverage(t.form("form_language"), t.form("form_questions"))


def form_version_history(spark, root):
    """Every distinct version of every form with its validity interval."""
    return history.form_version_history(exports.envelope_lines(spark, root, FORMS).where("valid"))


def form_question_changes(spark, root):
    """Questions added, removed or relabelled between consecutive versions of each form."""
    return history.form_question_changes(exports.envelope_lines(spark, root, FORMS).where("valid"))


def answer_changes_between_versions(spark, root):
    """Answers changed from each version of a submission to the next."""
    return history.answer_changes(exports.envelope_lines(spark, root, SUBMISSIONS).where("valid"))


def submission_form_version_asof(spark, root):
    """Each current submission with the form version in force at its creation."""
    t = CurrentTables(spark, root)
    return history.submission_form_version_asof(_meta(t, "formUniqueId", "createdAt"), form_version_history(spark, root))


def skip_logic_edges(spark, root):
    """Skip-logic child rules resolved to their target questions."""
    t = CurrentTables(spark, root)
    return graphs.skip_logic_edges(t.form("form_child"), t.form("form_questions"))


def skip_logic_reachability(spark, root):
    """Every question reachable through skip-logic chains, with the shortest chain."""
    return graphs.skip_logic_reachability(skip_logic_edges(spark, root))


def skip_logic_cycles(spark, root):
    """Questions trapped in skip-logic loops."""
    return graphs.skip_logic_cycles(skip_logic_reachability(spark, root))


def dynamic_option_dependencies(spark, root):
    """Forms each form draws dynamic choices from, directly or indirectly."""
    t = CurrentTables(spark, root)
    return graphs.dynamic_option_dependencies(
        t.form("form_meta"), t.form("form_get_dynamic_option"), t.form("form_create_dynamic_option")
    )


def response_tree_roots(spark, root):
    """Top of each submission's chain of parent responses."""
    return graphs.response_tree_roots(_meta(CurrentTables(spark, root), "parentResponseId"))


def reference_components(spark, root):
    """Clusters of submissions linked by references or parent links."""
    t = CurrentTables(spark, root)
    return graphs.reference_components(_meta(t, "parentResponseId"), t.sub("submission_reference"))


def orphan_submissions(spark, root):
    """Current submissions whose form is not a current form."""
    t = CurrentTables(spark, root)
    return quality.orphan_submissions(_meta(t, "formUniqueId", "formId"), t.current_form_ids())


def orphan_references(spark, root):
    """References to responses that no valid submission line holds."""
    t = CurrentTables(spark, root)
    known = exports.envelope_lines(spark, root, SUBMISSIONS).where("valid").select("doc_id")
    return quality.orphan_references(t.sub("submission_reference"), known)


def number_range_violations(spark, root):
    """Numeric answers that do not parse or fall outside their question's bounds."""
    t = CurrentTables(spark, root)
    return quality.number_range_violations(_answers(t), t.form("form_questions"), t.form("form_range_rule"))


def pattern_violations(spark, root):
    """Text answers that do not match their question's pattern."""
    t = CurrentTables(spark, root)
    return quality.pattern_violations(_answers(t), t.form("form_questions"), t.form("form_range_rule"))


def choice_value_violations(spark, root):
    """Choice answers whose value the question does not offer."""
    t = CurrentTables(spark, root)
    return quality.choice_value_violations(_answers(t), t.form("form_questions"), t.form("form_answer_option"))


def skip_logic_violations(spark, root):
    """Answered questions that the form's skip logic should have kept hidden."""
    t = CurrentTables(spark, root)
    return quality.skip_logic_violations(t.subs(), t.form("form_parent"), t.form("form_questions"))


def required_question_missing(spark, root):
    """Required questions left without a non-blank answer."""
    t = CurrentTables(spark, root)
    return quality.required_question_missing(t.form("form_validation"), submissions.answered_questions(t.subs()))


def duplicate_transactions(spark, root):
    """Transaction ids reused by more than one current submission."""
    return analytics.duplicate_transactions(_meta(CurrentTables(spark, root), "transactionId"))


def shared_devices(spark, root):
    """Devices used by more than one surveyor login."""
    return analytics.shared_devices(_meta(CurrentTables(spark, root), "deviceId", "loginId"))


def location_quality(spark, root):
    """Parsed position of each submission and whether it is usable."""
    return analytics.location_quality(CurrentTables(spark, root).sub("submission_location"))


def impossible_travel(spark, root, max_speed: float = 150.0, min_distance: float = 1.0):
    """Consecutive submissions of one surveyor too far apart for the time between them."""
    heads = submission_headers(spark, root, ("loginId", "mobileCreatedAt", "location"))
    placed = heads.select(
        "submission_id", oid("s.loginId").alias("loginId"), date_value("s.mobileCreatedAt").alias("mobileCreatedAt"), "s.location.*"
    )
    return geo.impossible_travel(analytics.location_quality(placed, ("loginId", "mobileCreatedAt")), max_speed, min_distance)


def edited_answers(spark, root):
    """Questions whose initial answer was changed before submitting."""
    return analytics.edited_answers(CurrentTables(spark, root).subs())


def unknown_questions(spark, root):
    """Answered questions that the submission's form does not define."""
    t = CurrentTables(spark, root)
    return quality.unknown_questions(t.sub("submission_question"), t.current_form_ids(), t.form("form_questions"))


def approx_distinct_devices_per_form(spark, root):
    """Estimated distinct devices and logins per form."""
    return analytics.approx_distinct_devices_per_form(_meta(CurrentTables(spark, root), "formUniqueId", "deviceId", "loginId"))


def approx_time_taken_quantiles(spark, root):
    """Estimated median, 90th and 99th percentile of time taken per form."""
    return analytics.approx_time_taken_quantiles(_meta(CurrentTables(spark, root), "formUniqueId", "timeTaken"))


def approx_frequent_answers(spark, root):
    """Values given by at least 1% of a question's answers."""
    return analytics.frequent_answers(answer_value_counts(spark, root))


def sample_submissions_per_form(spark, root, seed: int = 42):
    """A repeatable uniform sample of up to 20 current submissions per form."""
    return analytics.sample_per_form(_meta(CurrentTables(spark, root), "formUniqueId"), seed)


def surveyor_sessions(spark, root):
    """Work sessions of each surveyor, split at breaks over 30 minutes."""
    return analytics.surveyor_sessions(_meta(CurrentTables(spark, root), "loginId", "createdAt", "formUniqueId"))


def time_taken_outliers(spark, root):
    """Submissions whose time taken is far outside their form's norm."""
    return analytics.time_taken_outliers(_meta(CurrentTables(spark, root), "formUniqueId", "timeTaken"))


# ---------------------------------------------------------------- incremental state


def _current_both(spark, root) -> DataFrame:
    parts = [
        versions.current_documents(spark, root, c, ("version", "line_no")).withColumn("collection", F.lit(c.name))
        for c in COLLECTIONS
    ]
    return parts[0].unionByName(parts[1])


def incremental_changes(spark, root):
    """Documents of both collections that are new or changed against the load state."""
    state = read_load_state(spark, root)
    parts = [
        incremental.incremental_changes(versions.current_documents(spark, root, c, ("version", "line_no")), state, c)
        for c in COLLECTIONS
    ]
    return parts[0].unionByName(parts[1])


def run_summary(spark, root):
    """Per collection: lines processed, skipped and rejected by an incremental run.

    A line is rejected exactly when it is not valid (wrong label, not a JSON
    object, or no string id), so the narrow envelope parse decides it.
    """
    lines = versions.all_envelopes(spark, root).select("collection", "line_no", (~F.col("valid")).alias("rejected"))
    return incremental.run_summary(lines, incremental_changes(spark, root))


def merge_load_state(spark, root, run_time=None):
    """Write the load state as an incremental run over both collections leaves it, and return it."""
    run_time = run_time or dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    chosen = incremental_changes(spark, root).select(
        "doc_id", "version",
        F.when(F.col("collection") == FORMS.name, F.lit(FORMS.label)).otherwise(F.lit(SUBMISSIONS.label)).alias("source"),
    )
    written = fresh_dir(spark, "load_state")
    incremental.merge_load_state(read_load_state(spark, root), chosen, run_time).write.parquet(written)
    return spark.read.parquet(written)


def reconcile_load_state(spark, root):
    """What the load state recorded against what the exports now hold, per document."""
    return incremental.reconcile_load_state(_current_both(spark, root), read_load_state(spark, root))


# ---------------------------------------------------------------- loads


def load_forms(spark, root):
    """Full load of the 16 form tables into a fresh target; returns the receipts."""
    return loads.full_load(spark, root, FORMS, loads.new_target(spark, "load_forms"))


def load_submissions(spark, root):
    """Full load of the 6 submission tables into a fresh target; returns the receipts."""
    return loads.full_load(spark, root, SUBMISSIONS, loads.new_target(spark, "load_submissions"))


def incremental_form_load(spark, root):
    """Load new or changed forms against the recorded load state; returns each document's action."""
    actions, _ = loads.incremental_load(
        spark, root, FORMS, read_load_state(spark, root), loads.new_target(spark, "incremental_form_load")
    )
    return actions


def incremental_submission_load(spark, root):
    """Load new or changed submissions against the recorded load state; returns each document's action."""
    actions, _ = loads.incremental_load(
        spark, root, SUBMISSIONS, read_load_state(spark, root), loads.new_target(spark, "incremental_submission_load")
    )
    return actions


def load_manifest(spark, root):
    """Receipts of one incremental run over both collections, one per destination table."""
    target = loads.new_target(spark, "incremental_load")
    state, manifests = read_load_state(spark, root), []
    for collection in COLLECTIONS:
        manifests.append(loads.incremental_load(spark, root, collection, state, target)[1])
        # The next collection starts from the state that this one wrote.
        state = loads.latest_load_state(spark, target)
    return manifests[0].unionByName(manifests[1])


def load_first_submission(spark, root):
    """The command-line run for one document: rebuild the first current submission's rows.

    The target first receives a full load, so the run visibly replaces one
    document and leaves every other one as it was.
    """
    target = loads.new_target(spark, "load_single_document")
    loads.full_load(spark, root, SUBMISSIONS, target)
    first = documents.first_document(spark, root, SUBMISSIONS).first()
    if first is None:
        raise LookupError("the submission export holds no valid document")
    return loads.load_single_document(spark, root, SUBMISSIONS.code, first["doc_id"], target)


# ---------------------------------------------------------------- exchange and advanced reports


def export_extended_json(spark, root):
    """Write every current submission as an Extended JSON line and return the lines read back."""
    out = fresh_dir(spark, "extended_json")
    exchange.write_lines(exchange.extended_json(versions.current_documents(spark, root, SUBMISSIONS)), out)
    lines = spark.read.text(out)
    doc_id = F.from_json("value", "_id struct<`$oid`: string>").getField("_id").getField("$oid")
    return lines.select(doc_id.alias("doc_id"), F.col("value").alias("json_text"))


@cache
def _passing_secret() -> str:
    return secrets.token_hex(32)


def deidentified_answers(spark, root, secret: str | None = None):
    """All final answers for sharing: encrypted questions withheld, surveyors under pseudonyms.

    Pass the same ``secret`` to get the same pseudonyms in later runs. Without one
    a random secret is used that ends with this process.
    """
    form_versions = forms.parse_forms(exports.envelope_lines(spark, root, FORMS).where("valid"))
    return sharing.deidentified_answers(CurrentTables(spark, root).subs(), forms.form_questions(form_versions), secret or _passing_secret())


def partitioned_answer_export(spark, root):
    """Write final answers partitioned by form and month; report each written partition."""
    out = fresh_dir(spark, "answers_by_form_month")
    rows = _written(exchange.answers_by_form_month(_answers(CurrentTables(spark, root))), "answers")
    exchange.write_answers_by_form_month(rows, out)
    return exchange.partition_report(rows)


def wide_form_tables(spark, root, target: str | None = None):
    """Write one table per current form, a column per question; report on each table."""
    t = CurrentTables(spark, root)
    return wide_tables.write_wide_tables(
        t.subs(), t.current_form_ids(), t.form("form_questions"), target or fresh_dir(spark, "wide-forms")
    )


def form_codebook(spark, root):
    """Every question of every form with its choices and the answers it received."""
    t = CurrentTables(spark, root)
    return answer_studies.form_codebook(
        _written(_answers(t), "answers"), _meta(t, "formUniqueId"), t.form("form_questions"), t.form("form_answer_option")
    )


def dynamic_choice_lists(spark, root):
    """The values that forms offer because submissions of other forms gave them."""
    t = CurrentTables(spark, root)
    return answer_studies.dynamic_choice_lists(
        t.form("form_get_dynamic_option"), t.form("form_get_dynamic_option_mapping"), t.subs()
    )


def surveyor_answer_deviation(spark, root):
    """How far each surveyor's answers to a choice question differ from everyone else's."""
    t = CurrentTables(spark, root)
    return answer_studies.surveyor_answer_deviation(_written(_answers(t), "answers"), t.form("form_questions"))


def question_associations(spark, root):
    """How strongly the answers to any two single-choice questions of a form go together."""
    t = CurrentTables(spark, root)
    return answer_studies.question_associations(_answers(t), t.form("form_questions"))


def schema_drift(spark, root):
    """Every field that exported documents hold, with its types and whether the fixed schema knows it."""
    parts = []
    for c in COLLECTIONS:
        found = fresh_dir(spark, f"{c.name}-fields")
        lines = exports.envelope_lines(spark, root, c).where("valid")
        lines.select("doc_id", "exported_at", drift.fields(F.col("raw_json")).alias("fields")).write.parquet(found)
        parts.append(drift.schema_drift(spark.read.parquet(found), c))
    return parts[0].unionByName(parts[1])


#: The checks that submission_quality_report covers.
CHECKS = {
    "number_range_violations": number_range_violations,
    "pattern_violations": pattern_violations,
    "choice_value_violations": choice_value_violations,
    "required_question_missing": required_question_missing,
    "unknown_questions": unknown_questions,
    "skip_logic_violations": skip_logic_violations,
    "orphan_submissions": orphan_submissions,
    "orphan_references": orphan_references,
    "time_taken_outliers": time_taken_outliers,
    "impossible_travel": impossible_travel,
    "location_quality": lambda spark, root: location_quality(spark, root).where("status != 'ok'"),
}


def submission_quality_report(spark, root, findings: str | None = None):
    """Run all checks of submissions, write their findings to a table, and report per form how many fail."""
    if stored_lines(spark, root, SUBMISSIONS) is None:
        # Every check then reads typed columns of documents that are parsed once.
        store = fresh_dir(spark, "typed-store")
        typed_store.build_store(spark, root, store)
        root = store
    findings = findings or fresh_dir(spark, "findings")
    quality_report.write_findings({name: partial(check, spark, root) for name, check in CHECKS.items()}, findings)
    return quality_report.quality_report(spark.read.parquet(findings), _meta(CurrentTables(spark, root), "formUniqueId"), [*CHECKS])


def erase_submissions(spark, root, ids: DataFrame | None = None):
    """Load all submissions, then erase those of these ids, or the inactive ones, from all that was written."""
    target = loads.new_target(spark, "load_submissions")
    loads.full_load(spark, root, SUBMISSIONS, target)
    if ids is None:
        ids = loads.read_table(spark, target, SUBMISSIONS, "submission_meta").where("NOT isActive").select(F.col("submission_id").alias("doc_id"))
    return erasure.erase(spark, target, SUBMISSIONS, ids, loads.new_target(spark, "erased_submissions"))


def near_duplicate_submissions(spark, root):
    """Pairs of submissions of one form with nearly identical answers."""
    return similarity.near_duplicates(_answers(CurrentTables(spark, root)))


def location_clusters(spark, root, k: int = 8):
    """Survey positions grouped into k geographic clusters, far positions flagged."""
    return geo.location_clusters(location_quality(spark, root), k=k)
