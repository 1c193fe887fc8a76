"""Writing documents back out, and the plans of the table jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from docflat.config import SUBMISSIONS
from docflat.operators import exchange, submissions, versions
from docflat.plans import jobs
from docflat.sources.exports import with_envelope

from .compare import multiset


def test_extended_json_round_trip(spark, root_odd):
    original = versions.current_submissions(spark, root_odd)
    lines = exchange.extended_json(original)
    out = tempfile.mkdtemp(prefix="ejson-") + "/lines"
    exchange.write_lines(lines, out)
    text = spark.read.text(out).select(F.col("value").alias("raw_json"))
    relined = text.select(
        F.monotonically_increasing_id().alias("line_no"), F.lit(0).alias("batch_no"),
        F.lit("2024-07-01 00:00:00").cast("timestamp").alias("exported_at"),
        F.lit(SUBMISSIONS.label).alias("source"), "raw_json",
    )
    back = versions.latest_per_document(with_envelope(relined, SUBMISSIONS))
    assert back.count() == original.count()
    for name in submissions.SUBMISSION_TABLES:
        before = submissions.submission_table(original, name)
        after = submissions.submission_table(back, name)
        assert multiset(before.collect()) == multiset(after.collect()), name


def test_json_ids_and_dates_are_wrapped(spark, root_tiny):
    row = exchange.extended_json(versions.current_submissions(spark, root_tiny)).first()
    assert '"_id":{"$oid":"' in row["json_text"]
    assert '"$date":"' in row["json_text"] and 'Z"}' in row["json_text"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_plans_stay_on_the_jvm(spark, root_small):
    for name in ("submission_answer", "submission_meta", "form_questions", "form_restriction_order", "error_records"):
        plan = _plan(getattr(jobs, name)(spark, root_small))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name
        assert "ExistingRDD" not in plan, name


def test_one_parse_per_table_plan(spark, root_small):
    plan = jobs.submission_answer(spark, root_small)._jdf.queryExecution().optimizedPlan().toString()
    # one narrow parse for the envelope, one parse of the chosen documents
    # (its other branch, for lines that Spark flags, parses each array element alone)
    assert plan.count("from_json") - plan.count("ELSE transform(array(from_json") == 2
