"""Fetching documents: by id, the first one, or every parsed line."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.config import Collection
from docflat.functions import columns as C
from docflat.functions.parsing import with_document
from docflat.functions.schemas import FORM_DDL, SUBMISSION_DDL
from docflat.operators.versions import current_documents
from docflat.sources.exports import envelope_lines


def lookup_by_id(
    spark: SparkSession, root: str, collection: Collection, ids: DataFrame | Iterable[str]
) -> DataFrame:
    """Current document of every requested id; ids that match nothing get ``found`` false.

    ``ids`` is a one-column DataFrame of ids or a list of them; repeats give
    one row. The ids are matched with a left outer join, so any number of
    them can be looked up without passing through the driver. A list is also a
    filter on the scan: over a document store it reads only row groups that may hold the ids.
    """
    current = current_documents(spark, root, collection).select("doc_id", "line_no", "raw_json")
    if not isinstance(ids, DataFrame):
        ids = [i for i in ids if i is not None]
        current = current.where(F.col("doc_id").isin(ids))
        ids = spark.createDataFrame([(i,) for i in ids], "doc_id string")
    wanted = ids.select(F.col(ids.columns[0]).cast("string").alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    return wanted.join(current, "doc_id", "left").select(
        "doc_id", F.col("line_no").isNotNull().alias("found"), "line_no", "raw_json"
    )


def first_document(spark: SparkSession, root: str, collection: Collection) -> DataFrame:
    """The current document with the smallest id (code-point order); no row if empty.

    Strings compare by UTF-8 bytes in Spark, which orders code points the
    same way. The min is a partial aggregate over all lines, so only one row per task moves:
    the smallest id with its greatest version, by the order of :func:`docflat.operators.versions.version_rank_key`.
    """
    greatest_first = [
        part for rank in (F.unix_micros("version"), F.unix_micros("exported_at"), F.col("line_no")) for part in (rank.isNull(), -rank)
    ]
    valid = F.when(F.col("valid"), F.struct("doc_id", *greatest_first))
    first = envelope_lines(spark, root, collection).agg(F.min_by(F.struct("doc_id", "line_no", "raw_json"), valid).alias("d"))
    return first.where("d IS NOT NULL").select("d.doc_id", "d.line_no", "d.raw_json")


def _typed_answer_options(language):
    return F.transform(
        language,
        lambda lang: lang.withField(
            "question",
            F.transform(
                lang.getField("question"),
                lambda q: q.withField(
                    "answer_option",
                    F.transform(q.getField("answer_option"), lambda o: o.withField("_id", C.variant_oid(o.getField("_id")))),
                ),
            ),
        ),
    )


def parsed_lines(lines: DataFrame, collection: Collection) -> DataFrame:
    """Every valid line parsed against its collection's fixed nested schema.

    Dates come out as instants and answer-option ids as text, so the result
    holds only ordinary Spark types. ``line_version`` is the instant that orders
    the lines of a document; ``version`` is the document's own field.
    """
    ddl = FORM_DDL if collection.code == "f" else SUBMISSION_DDL
    out = with_document(lines, ddl).where("valid")
    top = out.select("line_no", "doc_id", F.col("version").alias("line_version"), "doc.*").drop("_id")
    for name, dtype in top.dtypes:
        if dtype.startswith("struct<$date"):
            top = top.withColumn(name, C.date_value(F.col(name)))
    if collection.code == "f":
        top = top.withColumn("language", _typed_answer_options(F.col("language")))
    return top
