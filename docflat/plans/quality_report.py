"""All checks of submissions in one run, over documents that are parsed once."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_findings(checks: dict[str, Callable[[], DataFrame]], path: str) -> None:
    """Write a row per finding, with its ``submission_id`` and ``check_name``, to a new table."""
    found = [check().select("submission_id", F.lit(name).alias("check_name")) for name, check in checks.items()]
    reduce(DataFrame.union, found).write.parquet(path)


def quality_report(findings: DataFrame, meta: DataFrame, checks: list[str]) -> DataFrame:
    """Per form and check, how many submissions fail and with how many findings; 'any' covers all checks.

    Submissions without a form are a group of their own. Findings are counted per
    submission first, so a form with very many of them needs no large group.
    """
    per_submission = findings.groupBy("submission_id").agg(
        F.count("*").alias("any"), *(F.count_if(F.col("check_name") == name).alias(name) for name in checks)
    )
    names = [*checks, "any"]
    per_form = meta.select("submission_id", F.col("formUniqueId").alias("form_unique_id")).join(per_submission, "submission_id", "left")
    totals = per_form.groupBy("form_unique_id").agg(F.count("*").alias("submissions"), *(
        F.struct(F.lit(name).alias("check_name"), F.count_if(F.col(name) > 0).alias("failing"), F.coalesce(F.sum(name), F.lit(0)).alias("findings")).alias(name)
        for name in names
    ))
    rows = totals.select("form_unique_id", "submissions", F.explode(F.array(*names)).alias("r"))
    return rows.select("form_unique_id", "r.check_name", "submissions", "r.failing", "r.findings")
