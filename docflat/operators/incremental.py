"""Incremental loading: which documents changed since the last load, what a
run did with every export line, and the load state it leaves behind.

A version is ``coalesce(modifiedAt, createdAt)``. A document is chosen when
its id is absent from the load state or its current version is later than
the loaded one; a null version counts as earliest, so it is never later,
and any version is later than a null loaded version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.config import COLLECTIONS, Collection


def is_later(version: Column, loaded: Column) -> Column:
    """``version`` strictly later than ``loaded``, null counting as earliest."""
    return F.coalesce(
        version.isNotNull() & (loaded.isNull() | (version > loaded)), F.lit(False)
    )


def collection_of_label(source: Column) -> Column:
    """Collection name from a stored source label, by its suffix."""
    s = F.lower(F.trim(source))
    out = None
    for c in COLLECTIONS:
        cond = s.endswith(c.name)
        out = F.when(cond, c.name) if out is None else out.when(cond, c.name)
    return out


def classify_documents(current: DataFrame, load_state: DataFrame, collection: Collection) -> DataFrame:
    """Every current document with ``loaded_version``, ``action`` and ``chosen``.

    ``action`` is 'new' (no load-state row), 'changed' (later version) or
    'unchanged'.
    """
    state = load_state.select("doc_id", "loaded_version", F.lit(True).alias("_recorded"))
    joined = current.join(state, "doc_id", "left")
    later = is_later(F.col("version"), F.col("loaded_version"))
    action = F.when(F.col("_recorded").isNull(), "new").when(later, "changed").otherwise("unchanged")
    return joined.select(
        F.lit(collection.name).alias("collection"), *current.columns, "loaded_version", action.alias("action"),
    ).withColumn("chosen", F.col("action") != "unchanged")


def incremental_changes(current: DataFrame, load_state: DataFrame, collection: Collection) -> DataFrame:
    """Documents that are new or changed against the load state."""
    docs = classify_documents(current, load_state, collection).where("chosen")
    return docs.select("collection", "doc_id", "version", "loaded_version", "line_no")


def run_summary(classified_lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per collection: lines, and how many were processed, skipped or rejected.

    ``classified_lines`` has ``collection, line_no, rejected``; ``chosen`` has
    ``collection, line_no`` of the lines an incremental run loads. The three
    counts sum to the number of lines.
    """
    marked = classified_lines.join(
        chosen.select("collection", "line_no", F.lit(True).alias("_chosen")), ["collection", "line_no"], "left"
    )
    summary = marked.groupBy("collection").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("_chosen").isNotNull()).alias("processed"),
        F.count_if(F.col("rejected")).alias("errored"),
    )
    return summary.select(
        "collection", "lines", "processed",
        (F.col("lines") - F.col("processed") - F.col("errored")).alias("skipped"), "errored",
    )


def merge_load_state(load_state: DataFrame, chosen: DataFrame, run_time) -> DataFrame:
    """Load state after a run: chosen documents upserted, every other row kept.

    ``chosen`` has ``doc_id, source, version``. Merging the same run twice
    gives the same state as merging it once.
    """
    fresh = chosen.select(
        "doc_id", "source", F.col("version").alias("loaded_version"),
        F.lit(run_time).cast("timestamp").alias("loaded_at"),
    )
    kept = load_state.join(fresh.select("doc_id"), "doc_id", "left_anti").select(
        "doc_id", "source", "loaded_version", "loaded_at"
    )
    return kept.unionByName(fresh)


def reconcile_load_state(current: DataFrame, load_state: DataFrame) -> DataFrame:
    """Per document in either side: never_loaded, gone, behind, ahead or same.

    ``current`` holds ``collection, doc_id, version`` of both collections.
    """
    state = load_state.select("doc_id", "source", "loaded_version", F.lit(True).alias("_recorded"))
    both = current.select("collection", "doc_id", "version", F.lit(True).alias("_current")).join(
        state, "doc_id", "full"
    )
    v, lv = F.col("version"), F.col("loaded_version")
    status = (
        F.when(F.col("_recorded").isNull(), "never_loaded")
        .when(F.col("_current").isNull(), "gone")
        .when(is_later(v, lv), "behind")
        .when(is_later(lv, v), "ahead")
        .otherwise("same")
    )
    return both.select(
        "doc_id", F.coalesce(F.col("collection"), collection_of_label(F.col("source"))).alias("collection"),
        status.alias("status"),
    )
