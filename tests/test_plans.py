"""What the plans move: reports on header fields must not shuffle document texts."""

import pytest
from pyspark.sql import functions as F
from docflat.operators import forms, submissions
from docflat.plans import jobs, loads
from tests.helpers import aggregated_columns, lines, physical_plan, planned_size

HEADER_REPORTS = {
    "submissions_per_form_day": jobs.submissions_per_form_day,
    "shared_devices": jobs.shared_devices,
    "submission_location": jobs.submission_location,
    "submission_meta": jobs.submission_meta,
    "incremental_changes": jobs.incremental_changes,
    "run_summary": jobs.run_summary,
}


@pytest.mark.parametrize("name", HEADER_REPORTS)
def test_header_reports_leave_texts_in_the_scan(spark, root_tiny, name):
    assert "raw_json" not in aggregated_columns(HEADER_REPORTS[name](spark, root_tiny))


def test_documents_themselves_carry_their_text(spark, root_tiny):
    assert "raw_json" in aggregated_columns(jobs.current_submissions(spark, root_tiny))


def test_input_partitions_setting(spark, root_tiny):
    session = spark.newSession()
    session.conf.set("spark.docflat.input.partitions", "5")
    assert jobs.scan_submissions(session, root_tiny).rdd.getNumPartitions() == 5


@pytest.mark.parametrize("table", [submissions.submission_table, forms.form_table])
def test_tables_count_as_large_as_their_documents(spark, table):
    """Joins broadcast what counts as small, through the driver."""
    current = lines(spark, [{}], "any").withColumn("doc_id", F.lit("a"))
    name = "submission_answer" if table is submissions.submission_table else "form_range_rule"
    assert planned_size(table(current, name)) > planned_size(current) / 8


def test_answered_questions_count_as_large_as_their_documents(spark):
    current = lines(spark, [{}], "any").withColumn("doc_id", F.lit("a"))
    parsed = submissions.parse_submissions(current, arrays=("question", "answer"))
    assert planned_size(submissions.answered_questions(parsed)) > planned_size(current) / 8


@pytest.mark.parametrize("job", [jobs.form_codebook, jobs.surveyor_answer_deviation, jobs.partitioned_answer_export])
def test_answers_read_several_times_are_parsed_once(spark, root_tiny, job):
    assert any("/answers-" in path for path in job(spark, root_tiny).inputFiles())


def test_near_duplicates_read_answers_once(spark, root_tiny):
    assert any("/answer-sets-" in path for path in jobs.near_duplicate_submissions(spark, root_tiny).inputFiles())


def test_chosen_documents_are_not_shuffled(spark, tmp_path):
    rows = [0, 1, 7, 8, 32767, 32768, 32769, (1 << 33), (1 << 33) + 5, (5 << 33) + 40000]
    table = spark.createDataFrame([(r, f"d{r}") for r in rows], "row bigint, doc string")
    table.write.parquet(f"{tmp_path}/lines")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for documents of any size
    staged = session.read.parquet(f"{tmp_path}/lines")
    for chosen in (rows[::2], rows[1::2], rows, []):
        found = loads.chosen_documents(staged, session.createDataFrame([(r,) for r in chosen], "row bigint"))
        assert sorted(r.row for r in found.collect()) == chosen
        assert "SortMergeJoin" not in physical_plan(found)


def test_first_document_shuffles_no_text_by_id(spark, root_tiny):
    assert "hashpartitioning" not in physical_plan(jobs.first_submission(spark, root_tiny))


def test_dynamic_choices_read_submissions_once(spark, root_tiny):
    assert physical_plan(jobs.dynamic_choice_lists(spark, root_tiny)).count("submission_exports") == 1


def test_versions_are_compared_by_answers_alone(spark, root_tiny):
    aggregated = aggregated_columns(jobs.answer_changes_between_versions(spark, root_tiny))
    assert "given" in aggregated and "question" not in aggregated
