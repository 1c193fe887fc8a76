"""Exact order statistics per group that stay safe when one group is huge.

A group's values are first reduced to a histogram (value, count) with a
partial aggregate, so a group holding a third of all rows shrinks to its
distinct values before anything is shuffled. Running counts over the
histogram then locate any rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def _histogram(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    hist = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count("*").alias("_c"))
    running = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*groups)
    return hist.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(total))


def _value_at_rank(rank: Column, value: str) -> Column:
    """Smallest value whose running count reaches a 1-based rank."""
    return F.min(F.when(F.col("_cum") >= rank, F.col(value)))


def lower_quantiles(df: DataFrame, groups: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per group, the value at 1-based rank ``ceil(q * n)`` (at least 1) for each quantile.

    ``quantiles`` maps output column names to fractions; 0.5 gives the lower median.
    """
    hist = _histogram(df, groups, value)
    aggs = [
        _value_at_rank(F.greatest(F.ceil(F.col("_n") * F.lit(q)), F.lit(1)), value).alias(name)
        for name, q in quantiles.items()
    ]
    return hist.groupBy(*groups).agg(*aggs)


def interpolated_quantiles(df: DataFrame, groups: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per group, quantiles with linear interpolation between closest ranks.

    Position ``(n - 1) q`` (0-based, ascending); also returns ``n``.
    """
    hist = _histogram(df, groups, value)
    aggs = [F.max("_n").alias("n")]
    for name, q in quantiles.items():
        pos = (F.col("_n") - 1) * F.lit(q)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            _value_at_rank(lo + 1, value).alias(f"_{name}_lo"),
            _value_at_rank(hi + 1, value).alias(f"_{name}_hi"),
            F.max(pos - lo).alias(f"_{name}_frac"),
        ]
    out = hist.groupBy(*groups).agg(*aggs)
    for name in quantiles:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out = out.withColumn(name, lo.cast("double") + (hi - lo).cast("double") * frac)
    return out.select(*groups, "n", *quantiles.keys())


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on keys where null matches null (a null group is an ordinary group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def with_previous(df: DataFrame, key: str, at: str, tie: str, value: Column, name: str) -> DataFrame:
    """Add the non-null ``value`` of the row just before each one under its key, null for the first.

    Rows are ordered by the instant ``at`` (null first), then ``tie``. A busy
    key is never ordered in one task: rows are ordered within (key, UTC day),
    and a day's first row looks back through a summary of one row per day.
    """
    day = F.coalesce(F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("bigint"), F.lit(-(1 << 62)))
    rows = df.withColumn("_day", day)
    in_day = Window.partitionBy(key, "_day").orderBy(at, tie)
    days = rows.groupBy(key, "_day").agg(F.max_by(value, F.struct(at, tie)).alias("_last"))
    days = days.select(key, "_day", F.lag("_last").over(Window.partitionBy(key).orderBy("_day")).alias("_earlier"))
    joined = rows.withColumn("_today", F.lag(value).over(in_day)).join(days, [key, "_day"])
    return joined.withColumn(name, F.coalesce("_today", "_earlier")).drop("_day", "_today", "_earlier")
