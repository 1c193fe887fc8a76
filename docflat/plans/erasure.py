"""Erasing withdrawn documents from a load target, for good.

The rows that stay are copied to a new target, which remembers the erased ids: loads
into it skip them. The old target is left as it is, for its owner to delete once
readers have moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.config import COLLECTIONS, Collection, path_exists
from docflat.plans import loads
from docflat.sinks import tables
from docflat.sinks.erased import ERASED, erased_ids, without_documents, without_errors


def erase(spark: SparkSession, target: str, collection: Collection, ids: DataFrame, erased: str) -> DataFrame:
    """Copy a target without a collection's documents of these ids to a new one.

    ``ids`` has a column ``doc_id``; null ids and ones that match nothing change
    nothing. References from other documents stay. Rejected lines go if their id is
    erased, or if they have none and their text mentions an erased one. Returns
    ``destination_table, rows_before, rows_after`` for the collection's tables and ``error_records``.
    """
    run_id = tables.new_run_id()
    gone = ids.where("length(doc_id) > 0").select(F.lit(collection.name).alias("collection"), "doc_id")
    before = erased_ids(spark, target)
    gone = gone if before is None else gone.union(before)
    gone.distinct().write.parquet(f"{erased}/{ERASED}/{tables.RUN_COLUMN}={run_id}")
    gone = erased_ids(spark, erased)
    report = []
    errors = tables.read_errors(spark, target).drop(tables.RUN_COLUMN)
    written = tables.write_rows(without_errors(errors, gone), erased, tables.ERRORS, run_id)
    errors_report = ("error_records", errors.count(), written)
    for c in COLLECTIONS:
        if not path_exists(spark, f"{target}/{loads.table_names(c)[-1]}"):
            continue  # no run has loaded this collection
        run_id = run_id if c is collection else tables.new_run_id()
        for name in loads.table_names(c):
            rows = loads.read_table(spark, target, c, name)
            written = tables.write_rows(without_documents(rows, gone, c.name, loads.document_key(c)), erased, name, run_id)
            report += [(name, rows.count(), written)] if c is collection else []
        loaded = tables.committed_runs(spark, target).where(F.col("collection") == c.name)
        tables.commit_run(without_documents(loaded, gone, c.name), erased, run_id)
    return spark.createDataFrame([*report, errors_report], "destination_table string, rows_before bigint, rows_after bigint")
