"""Reading documents that were parsed once and kept with their types.

:func:`docflat.plans.typed_store.build_store` writes a store: a folder with a table per
collection that holds every export line with its typed document ``doc``, the
``reason`` for which it is bad, and whether it is the ``current`` line of its document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.config import Collection, path_exists, table_path


def documents_path(root: str, collection: Collection) -> str:
    return table_path(root, f"{collection.name}_documents")


def stored_lines(spark: SparkSession, root: str, collection: Collection) -> DataFrame | None:
    """A collection's typed lines, or nothing if the folder is no store."""
    path = documents_path(root, collection)
    return spark.read.parquet(path).withColumn("current", F.col("current") == 1) if path_exists(spark, path) else None
