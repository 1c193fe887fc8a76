"""Collections of the export and where a job may keep intermediate data."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Collection:
    """One collection of the document store and the export table that holds it."""

    code: str  # command-line code: "f" or "cf"
    name: str  # collection name, also the "collection" column of reports
    label: str  # expected "<database>-<collection>" source label
    table: str  # export table name


FORMS = Collection("f", "forms", "fieldsurvey-forms", "form_exports")
SUBMISSIONS = Collection("cf", "clientformdatas", "fieldsurvey-clientformdatas", "submission_exports")
COLLECTIONS = (FORMS, SUBMISSIONS)


def collection_for(code: str) -> Collection:
    """The collection of a command-line code; any other code is an error."""
    for c in COLLECTIONS:
        if c.code == code:
            return c
    raise ValueError(f"unknown collection code {code!r}; expected 'f' (forms) or 'cf' (submissions)")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged tables.

    Uses the cluster's ``spark.checkpoint.dir``. A session without one gets a
    fresh folder in its SQL warehouse; on a cluster that must be a shared folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    shared = f"{warehouse}/_work/{uuid.uuid4().hex[:12]}"
    sc.setCheckpointDir(shared)
    return shared


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work folder, named for its purpose."""
    return f"{work_dir(spark)}/docflat/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)
