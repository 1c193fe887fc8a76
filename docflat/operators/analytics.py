"""Usage reports over current submissions: counts per form, day, area,
surveyor and device, answer frequencies and time statistics.

Inputs are the flat tables (``submission_meta``, answers with their form,
``form_meta`` and so on). Every aggregate is a ``groupBy`` with partial
aggregation, so hot forms and busy surveyors are reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docflat.functions import columns as C
from docflat.operators.stats import interpolated_quantiles, lower_quantiles, null_safe_join, utc_date
from docflat.operators.unnest import unnest_inner


def submissions_per_form_day(meta: DataFrame) -> DataFrame:
    """Current submissions per form and UTC day of creation (null is a group)."""
    return meta.groupBy(
        F.col("formUniqueId").alias("form_unique_id"), utc_date("createdAt").alias("day")
    ).agg(F.count("submission_id").alias("submissions"))


def form_usage_summary(forms_meta: DataFrame, meta: DataFrame) -> DataFrame:
    """Per current form: submissions, distinct logins and devices, first and last creation."""
    usage = meta.where(F.col("formUniqueId").isNotNull()).groupBy(F.col("formUniqueId").alias("form_id")).agg(
        F.count("*").alias("submissions"),
        F.count_distinct("loginId").alias("distinct_logins"),
        F.count_distinct("deviceId").alias("distinct_devices"),
        F.min("createdAt").alias("first_created"),
        F.max("createdAt").alias("last_created"),
    )
    base = forms_meta.select("form_id", F.col("formId").alias("form_number"))
    out = base.join(usage, "form_id", "left")
    return out.select(
        "form_id", "form_number",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("submissions", "distinct_logins", "distinct_devices")],
        "first_created", "last_created",
    )


def surveyor_daily_activity(meta: DataFrame) -> DataFrame:
    """Per login and UTC day: submissions, distinct forms and total time taken."""
    rows = meta.where(F.col("loginId").isNotNull() & F.col("createdAt").isNotNull())
    return rows.groupBy(F.col("loginId").alias("login_id"), utc_date("createdAt").alias("day")).agg(
        F.count("*").alias("submissions"),
        F.count_distinct("formUniqueId").alias("forms"),
        F.sum("timeTaken").cast("bigint").alias("time_taken_total"),
    )


def area_rollup(meta: DataFrame) -> DataFrame:
    """Submissions and distinct logins by state, district and block, with subtotals."""
    rolled = meta.rollup("state", "district", "block").agg(
        F.count("*").alias("submissions"),
        F.count_distinct("loginId").alias("logins"),
        (F.grouping("state") + F.grouping("district") + F.grouping("block")).alias("_rolled"),
    )
    return rolled.select(
        (F.lit(3) - F.col("_rolled")).cast("int").alias("level"), "state", "district", "block", "submissions", "logins"
    )


def answer_value_counts(answers: DataFrame) -> DataFrame:
    """Answers per form question and normalised value (trimmed, lower-cased)."""
    rows = answers.where(F.col("value").isNotNull())
    return rows.groupBy(
        F.col("formUniqueId").alias("form_unique_id"), "question_id", C.normalise_value("value").alias("value")
    ).agg(F.count("*").alias("answers"))


def top_answers_per_question(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent values of every form question; ties by value.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per group inside
    every task before the shuffle.
    """
    w = Window.partitionBy("form_unique_id", "question_id").orderBy(F.desc("answers"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("form_unique_id", "question_id", "rank", "value", "answers")


def sync_delay_by_device(meta: DataFrame) -> DataFrame:
    """Per device: submissions with a delay, lower-median and maximum delay in seconds."""
    delays = meta.where(
        F.col("deviceId").isNotNull() & F.col("createdAt").isNotNull() & F.col("mobileCreatedAt").isNotNull()
    ).select(
        F.col("deviceId").alias("device_id"),
        F.floor((F.unix_micros("createdAt") - F.unix_micros("mobileCreatedAt")) / F.lit(1_000_000)).alias("delay"),
    )
    basic = delays.groupBy("device_id").agg(F.count("*").alias("submissions"), F.max("delay").alias("max_delay"))
    median = lower_quantiles(delays, ["device_id"], "delay", {"median_delay": 0.5})
    return basic.join(median, "device_id").select(
        "device_id", "submissions", F.col("median_delay").cast("bigint"), F.col("max_delay").cast("bigint")
    )


def time_taken_by_form(meta: DataFrame) -> DataFrame:
    """Exact statistics of time taken per form (null form is a group)."""
    rows = meta.select(F.col("formUniqueId").alias("form_unique_id"), F.col("timeTaken").alias("t"))
    basic = rows.groupBy("form_unique_id").agg(
        F.count("t").alias("n"), F.min("t").alias("min_time"), F.max("t").alias("max_time"),
        F.avg("t").alias("mean_time"),
    )
    median = lower_quantiles(rows, ["form_unique_id"], "t", {"median_time": 0.5})
    out = null_safe_join(basic, median, ["form_unique_id"])
    return out.select(
        "form_unique_id", "n", F.col("min_time").cast("int"), F.col("max_time").cast("int"),
        F.col("mean_time").cast("double"), F.col("median_time").cast("int"),
    )


def duplicate_transactions(meta: DataFrame) -> DataFrame:
    """Transaction ids carried by two or more distinct submissions."""
    groups = meta.where(F.col("transactionId").isNotNull()).groupBy(F.col("transactionId").alias("transaction_id")).agg(
        F.count_distinct("submission_id").alias("submissions"),
        F.array_sort(F.collect_set("submission_id")).alias("submission_ids"),
    )
    return groups.where(F.col("submissions") >= 2)


def shared_devices(meta: DataFrame) -> DataFrame:
    """Devices used by two or more distinct logins."""
    groups = meta.where(F.col("deviceId").isNotNull()).groupBy(F.col("deviceId").alias("device_id")).agg(
        F.count_distinct("loginId").alias("logins"), F.count("*").alias("submissions")
    )
    return groups.where(F.col("logins") >= 2)


def location_quality(location: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed coordinates of every submission and whether they are usable, plus the columns in ``keep``."""
    lat, lng, acc = C.parse_number("lat"), C.parse_number("lng"), C.parse_number("accuracy")
    parsed = location.select(
        "submission_id", F.col("lat").alias("lat_text"), F.col("lng").alias("lng_text"),
        lat.alias("lat"), lng.alias("lng"), acc.alias("accuracy"), *keep,
    )
    status = (
        F.when(F.col("lat_text").isNull() & F.col("lng_text").isNull(), "missing")
        .when(F.col("lat").isNull() | F.col("lng").isNull(), "unparseable")
        .when((F.col("lat") == 0) & (F.col("lng") == 0), "zero")
        .when((F.abs("lat") > 90) | (F.abs("lng") > 180), "out_of_range")
        .otherwise("ok")
    )
    return parsed.select("submission_id", "lat", "lng", "accuracy", status.alias("status"), *keep)


def surveyor_sessions(meta: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Work sessions per login: a break longer than ``gap_minutes`` starts a new one.

    A busy surveyor's whole history never sits in one task: rows are ordered
    within (login, UTC day) only. Each day's first row looks back to the last
    row of the login's previous working day through a per-day summary (one
    row per login and day), and session numbers are offset by the sessions
    started on earlier days the same way. A session may span midnight.
    """
    rows = meta.where(F.col("loginId").isNotNull() & F.col("createdAt").isNotNull()).select(
        F.col("loginId").alias("login_id"), "createdAt", "formUniqueId", "submission_id",
        utc_date("createdAt").alias("_day"),
    )
    in_day = Window.partitionBy("login_id", "_day").orderBy("createdAt", "submission_id")
    rows = rows.withColumn("_prev", F.lag("createdAt").over(in_day))
    days = rows.groupBy("login_id", "_day").agg(F.max("createdAt").alias("_last"))
    by_day = Window.partitionBy("login_id").orderBy("_day")
    days = days.withColumn("_prev_day_last", F.lag("_last").over(by_day))
    rows = rows.join(days.select("login_id", "_day", "_prev_day_last"), ["login_id", "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    gap = F.unix_micros("createdAt") - F.unix_micros(prev)
    rows = rows.withColumn("_new", F.when(prev.isNull() | (gap > F.lit(gap_minutes * 60 * 1_000_000)), 1).otherwise(0))
    rows = rows.withColumn("_in_day", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    starts = rows.groupBy("login_id", "_day").agg(F.sum("_new").alias("_starts"))
    starts = starts.withColumn(
        "_offset", F.coalesce(F.sum("_starts").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    numbered = rows.join(starts.select("login_id", "_day", "_offset"), ["login_id", "_day"]).withColumn(
        "_session", F.col("_offset") + F.col("_in_day")
    )
    return numbered.groupBy("login_id", "_session").agg(
        F.min("createdAt").alias("session_start"),
        F.max("createdAt").alias("session_end"),
        F.count("*").alias("submissions"),
        F.count_distinct("formUniqueId").alias("forms"),
    ).drop("_session")


def edited_answers(parsed_submissions: DataFrame) -> DataFrame:
    """Questions whose first initial answer is not among the final answer values.

    Works on each question element in place (initial and final answers sit
    in the same element), so it needs no join and no shuffle.
    """
    q = unnest_inner(parsed_submissions, "s.question", "question_pos", "q", keep=["submission_id"])
    q = q.where(F.size("q.intialAnswer") > 0)
    finals = F.array_sort(F.filter(F.transform("q.answer", lambda a: a.getField("value")), lambda v: v.isNotNull()))
    rows = q.select(
        "submission_id", "question_pos", C.oid("q._id").alias("question_id"),
        F.get(F.col("q.intialAnswer"), 0).getField("value").alias("initial_value"),
        F.coalesce(finals, F.array().cast("array<string>")).alias("final_values"),
    )
    edited = F.col("initial_value").isNull() | ~F.array_contains("final_values", F.col("initial_value"))
    return rows.where(edited)


def approx_distinct_devices_per_form(meta: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct devices and logins per form."""
    return meta.groupBy(F.col("formUniqueId").alias("form_unique_id")).agg(
        F.approx_count_distinct("deviceId", rsd).alias("devices"),
        F.approx_count_distinct("loginId", rsd).alias("logins"),
    )


def approx_time_taken_quantiles(meta: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch) of time taken per form."""
    q = F.percentile_approx("timeTaken", [0.5, 0.9, 0.99], accuracy)
    out = meta.groupBy(F.col("formUniqueId").alias("form_unique_id")).agg(
        F.count("timeTaken").alias("n"), q.alias("_q")
    )
    return out.select(
        "form_unique_id", "n",
        *[F.col("_q").getItem(i).cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def frequent_answers(counts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Values given by at least ``min_share`` of a question's answers.

    Counts come from a partially aggregated ``groupBy``, so they are exact
    and no row of a popular question is gathered in one place.
    """
    keys = ["form_unique_id", "question_id"]
    totals = counts.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(F.sum("answers").alias("_n"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]  # answers without a form or question count too
    return counts.join(totals, same).where(F.col("answers") >= F.lit(min_share) * F.col("_n")).select(
        "form_unique_id", "question_id", "value", F.col("answers").alias("approx_answers")
    )


def sample_per_form(meta: DataFrame, seed: int, per_form: int = 20) -> DataFrame:
    """Up to ``per_form`` submissions per form, uniformly at random and repeatable.

    Each id gets a seeded hash as its random key; keeping the smallest keys
    per form is a uniform sample without replacement. ``row_number() <= k``
    lets Spark keep ``k`` rows per form inside every task before the shuffle.
    """
    keyed = meta.select("submission_id", F.col("formUniqueId").alias("form_unique_id")).withColumn(
        "_key", F.xxhash64(F.lit(seed), F.col("submission_id"))
    )
    w = Window.partitionBy("form_unique_id").orderBy("_key", "submission_id")
    return keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_form).select(
        "submission_id", "form_unique_id"
    )


def time_taken_outliers(meta: DataFrame, min_values: int = 20, fence: float = 3.0) -> DataFrame:
    """Submissions whose time taken lies beyond ``fence`` interquartile ranges of their form."""
    rows = meta.where(F.col("formUniqueId").isNotNull() & F.col("timeTaken").isNotNull()).select(
        "submission_id", F.col("formUniqueId").alias("form_unique_id"), F.col("timeTaken").alias("time_taken")
    )
    quartiles = interpolated_quantiles(rows, ["form_unique_id"], "time_taken", {"q1": 0.25, "q3": 0.75})
    quartiles = quartiles.where(F.col("n") >= min_values)
    joined = rows.join(quartiles, "form_unique_id")
    iqr = F.col("q3") - F.col("q1")
    out = joined.where(
        (F.col("time_taken") < F.col("q1") - F.lit(fence) * iqr) | (F.col("time_taken") > F.col("q3") + F.lit(fence) * iqr)
    )
    return out.select("submission_id", "form_unique_id", "time_taken", "q1", "q3")


def surveyor_area_coverage(meta: DataFrame) -> DataFrame:
    """Per login and UTC week (from Monday): distinct villages and gram panchayats visited.

    Village names recur, so a village is its name, without case and white space
    around it, within its gram panchayat; a missing gram panchayat counts as one.
    """
    village = C.normalise_value("village")
    rows = meta.where(F.col("loginId").isNotNull() & F.col("createdAt").isNotNull()).select(
        F.col("loginId").alias("login_id"), F.trunc(utc_date("createdAt"), "week").alias("week"), "gramPanchayat",
        F.when(village != "", F.struct("gramPanchayat", village.alias("name"))).alias("_village"),
    )
    return rows.groupBy("login_id", "week").agg(
        F.count_distinct("_village").alias("villages"), F.count_distinct("gramPanchayat").alias("gram_panchayats")
    )
