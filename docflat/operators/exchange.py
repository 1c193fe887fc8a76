"""Writing documents and answers out for other systems.

* :func:`extended_json` turns current submissions back into Extended JSON
  lines, ids as ``{"$oid": ...}`` and dates as ``{"$date": "...Z"}``, typed
  by the submission schema, null fields omitted and unknown keys dropped.
* :func:`write_answers_by_form_month` writes final answers as a folder
  partitioned by form and month of creation, replacing only the partitions
  present in the new data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.functions import columns as C
from docflat.operators.stats import utc_date
from docflat.operators.submissions import parse_submissions

_DATES = ("mobileCreatedAt", "mobileUpdatedAt", "reportDate", "createdAt", "modifiedAt", "surveyStartAt")
EXPORT_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def utc_iso(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text with milliseconds and 'Z', whatever the session zone."""
    # Counted from 1970 without a zone, so that no clock change can move it.
    wall_clock = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return F.date_format(wall_clock, EXPORT_DATE_FORMAT)


def _wrapped_date(wrapper: Column) -> Column:
    iso = utc_iso(C.date_value(wrapper))
    return F.when(iso.isNotNull(), F.struct(iso.alias("$date")))


def extended_json(current: DataFrame) -> DataFrame:
    """``doc_id, json_text`` of every current submission line."""
    parsed = parse_submissions(current)
    doc = F.col("s").withField("_id", F.struct(F.col("submission_id").alias("$oid")))
    for name in _DATES:
        doc = doc.withField(name, _wrapped_date(F.col("s").getField(name)))
    return parsed.select(F.col("submission_id").alias("doc_id"), F.to_json(doc).alias("json_text"))


def write_lines(df: DataFrame, out_dir: str) -> None:
    """Write the ``json_text`` column as text files, one document per line."""
    df.select("json_text").write.mode("errorifexists").text(out_dir)


def answers_by_form_month(answers: DataFrame) -> DataFrame:
    """Answers with their partition values: form and UTC month of creation."""
    month = F.date_format(utc_date("createdAt"), "yyyy-MM")
    return answers.withColumn("form_unique_id", F.col("formUniqueId")).withColumn("month", month).drop(
        "formUniqueId", "language", "createdAt"
    )


def write_answers_by_form_month(rows: DataFrame, out_dir: str) -> None:
    """Write rows partitioned by form and month, replacing only the partitions they hold.

    The rebalance hint lets adaptive execution split a partition that holds
    a hot form, so no single task writes a third of the rows.
    """
    (
        rows.hint("rebalance", "form_unique_id", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("form_unique_id", "month")
        .parquet(out_dir)
    )


def partition_report(rows: DataFrame) -> DataFrame:
    """Rows per (form, month) partition of the written data."""
    return rows.groupBy("form_unique_id", "month").agg(F.count("*").alias("rows"))
