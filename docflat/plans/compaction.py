"""Shrinking a load target that repeated loads have grown.

Loads only append, so a target keeps the rows of every replaced document version.
Compaction copies the current rows to a new target as a single run. The old target
is never touched: a compaction that fails leaves it readable, and its owner deletes
it once readers have moved to the new one.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.config import COLLECTIONS, Collection, path_exists, work_dir
from docflat.plans import loads
from docflat.sinks import tables
from docflat.sinks.erased import ERASED, erased_ids

# Replaced documents that every task may hold in memory; beyond, rows are shuffled to find the current ones.
HELD = 500_000


def current_filter(spark: SparkSession, target: str, collection: Collection, latest: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A filter that keeps the current rows of any table of a collection; ``latest`` has each document's last run.

    Most rows are current as a rule, so it looks for the others. A run writes every document to the header table, which
    therefore names all that later runs replaced; runs without a current document, or never committed, are not read.
    """
    key = [loads.document_key(collection), tables.RUN_COLUMN]
    kept = latest.select(F.col("doc_id").alias(key[0]), tables.RUN_COLUMN)
    live = F.col(tables.RUN_COLUMN).isin([r[0] for r in kept.select(tables.RUN_COLUMN).distinct().collect()])
    header = spark.read.parquet(f"{target}/{loads.table_names(collection)[-1]}").where(live).select(*key)
    replaced = header.join(kept, key, "left_anti").checkpoint()
    if replaced.count() > HELD:
        return lambda rows: rows.where(live).join(kept, key, "left_semi")
    return lambda rows: rows.where(live).join(F.broadcast(replaced), key, "left_anti")


def compact(spark: SparkSession, target: str, compacted: str) -> DataFrame:
    """Copy the current rows of all tables, the record of loads and the load state.

    A collection that no run has loaded is left out. Returns ``destination_table, rows_before, rows_after``. Tables without rows are
    copied too. The rows count in ``compacted`` once all tables of their collection are there.
    """
    work_dir(spark)
    report = []
    for collection in COLLECTIONS:
        run_id = tables.new_run_id()
        latest = tables.committed_runs(spark, target).where(F.col("collection") == collection.name).checkpoint()
        if not path_exists(spark, f"{target}/{loads.table_names(collection)[-1]}"):
            continue
        only_current = current_filter(spark, target, collection, latest)

        def copy(name: str) -> tuple[str, int, int]:
            rows = spark.read.parquet(f"{target}/{name}")
            return name, rows.count(), tables.write_rows(only_current(rows).drop(tables.RUN_COLUMN), compacted, name, run_id)

        with ThreadPoolExecutor(loads.WRITE_THREADS) as pool:
            report += pool.map(copy, loads.table_names(collection))
        tables.commit_run(latest, compacted, run_id)
    erased = erased_ids(spark, target)
    if erased is not None:
        erased.write.parquet(f"{compacted}/{ERASED}/{tables.RUN_COLUMN}={tables.new_run_id()}")
    if path_exists(spark, f"{target}/{tables.LOAD_STATE}"):
        state = loads.latest_load_state(spark, target)
        state.write.parquet(f"{compacted}/{tables.LOAD_STATE}/{tables.RUN_COLUMN}={tables.new_run_id()}")
    return spark.createDataFrame(report, "destination_table string, rows_before bigint, rows_after bigint")
