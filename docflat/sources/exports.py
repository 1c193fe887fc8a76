"""Reading the raw exports: one line of Extended JSON per document version.

An export table has the columns ``line_no, batch_no, exported_at, source,
raw_json``. Everything downstream starts from the *envelope*: the line plus
the document id and the version read from its text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.config import COLLECTIONS, Collection, collection_for, table_path
from docflat.functions import columns as C
from docflat.functions.parsing import one_object, parsed_once
from docflat.functions.schemas import FORM_DDL, SUBMISSION_DDL, header_schema
from docflat.sources.store import stored_lines

EXPORT_COLUMNS = ("line_no", "batch_no", "exported_at", "source", "raw_json")


#: Session setting with the number of partitions to deal export lines out to.
PARTITIONS_SETTING = "spark.docflat.input.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal lines out to as many partitions as the session setting names.

    A file with a single row group is read, and its JSON parsed, by a single
    task. Set ``spark.docflat.input.partitions`` for exports of few such files; exports
    of many files need no setting and are read without this shuffle.
    """
    partitions = df.sparkSession.conf.get(PARTITIONS_SETTING, None)
    return df.repartition(int(partitions)) if partitions else df


def read_export(spark: SparkSession, root: str, collection: Collection) -> DataFrame:
    """All lines of one collection's export table, unchanged, also from a document store."""
    stored = stored_lines(spark, root, collection)
    if stored is not None:
        return stored.select(*EXPORT_COLUMNS)
    return spread(spark.read.parquet(table_path(root, collection.table)).select(*EXPORT_COLUMNS))


def read_json_lines(spark: SparkSession, path: str, collection: Collection) -> DataFrame:
    """Documents of one collection from text files, one a line, as export lines.

    The files carry documents only: line numbers and export times are null, and
    lines of white space are left out.
    """
    lines = spread(spark.read.text(path)).where(F.col("value").rlike(r"\S"))
    return lines.select(
        F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("int").alias("batch_no"),
        F.lit(None).cast("timestamp").alias("exported_at"), F.lit(collection.label).alias("source"), F.col("value").alias("raw_json"),
    )


def scan_collection(spark: SparkSession, root: str, code: str) -> DataFrame:
    """Open one collection by its code: 'f' for forms, 'cf' for submissions.

    Every line is returned, repeated texts and broken lines included; any
    other code raises ``ValueError`` before anything is read.
    """
    return read_export(spark, root, collection_for(code))


def with_envelope(lines: DataFrame, collection: Collection, header: Sequence[str] = ()) -> DataFrame:
    """Add ``collection, doc_id, version, valid`` to export lines.

    The id and version come from one narrow JSON parse. Text that is not one
    JSON object, or goes on after it, has no id, so a non-empty id also proves
    the line parses. A line is valid when its source label, trimmed and lower-cased,
    is the collection's and it has such an id. The document's fields named in
    ``header`` are read by the same parse into a struct ``head``.
    """
    schema = header_schema(FORM_DDL if collection.code == "f" else SUBMISSION_DDL, header)
    head = F.from_json(F.col("raw_json"), schema)
    staged = parsed_once(lines, head, "_head")
    doc_id = F.when(one_object("raw_json"), C.doc_id(F.col("_head._id")))
    version = F.coalesce(C.date_value(F.col("_head.modifiedAt")), C.date_value(F.col("_head.createdAt")))
    out = staged.select(
        F.lit(collection.name).alias("collection"), *lines.columns, doc_id.alias("doc_id"), version.alias("version"),
        *([F.struct(*(F.col("_head").getField(name).alias(name) for name in header)).alias("head")] if header else []),
    )
    valid = (C.clean_label(F.col("source")) == collection.label) & (F.length("doc_id") > 0)
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))


def envelope_lines(spark: SparkSession, root: str, collection: Collection) -> DataFrame:
    """All lines of a collection with ``doc_id``, ``version`` and ``valid``; from a document store also with ``doc``."""
    stored = stored_lines(spark, root, collection)
    if stored is None:
        return with_envelope(read_export(spark, root, collection), collection)
    return stored.select("collection", *EXPORT_COLUMNS, "doc_id", "version", "valid", "doc")


def raw_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Every line of both exports tagged with its document id and collection."""
    parts = [envelope_lines(spark, root, c).select("collection", "line_no", "doc_id", "source", "raw_json") for c in COLLECTIONS]
    return parts[0].unionByName(parts[1])
