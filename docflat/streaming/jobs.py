"""Structured Streaming over export files as they arrive.

The source is a folder that receives Parquet files with the export columns
(``line_no, batch_no, exported_at, source, raw_json``). Every job keeps its
progress in a checkpoint folder, so stopping and restarting neither skips nor
repeats a line.

* :func:`start_stream_load` keeps the 16 form or 6 submission tables at the
  latest version of every document. A line replaces its document's rows only
  when its version key (version, then arrival) beats the loaded one, so late
  lines never overwrite and a replayed micro-batch changes nothing.
* :func:`start_quarantine` appends rejected lines, with reasons, through the
  file sink, whose commit log makes the output exactly-once.
* :func:`start_hourly_counts` counts distinct submissions per form and hour of
  creation, dropping lines more than 48 hours behind the newest creation time
  of earlier export batches.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docflat.config import SUBMISSIONS, Collection
from docflat.functions.columns import date_value, oid
from docflat.operators import errors, versions
from docflat.operators.stats import utc_date, utc_hour_start
from docflat.plans import loads
from docflat.plans.typed_store import staged
from docflat.sinks import commits, tables
from docflat.sources.exports import EXPORT_COLUMNS, with_envelope

EXPORT_SCHEMA = "line_no bigint, batch_no int, exported_at timestamp, source string, raw_json string"

# A line is late when its creation time is more than this many hours before
# the newest creation time of earlier export batches.
LATE_AFTER_HOURS = 48


def read_arrivals(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Export lines as a stream, oldest files first."""
    return (
        spark.readStream.schema(EXPORT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .select(*EXPORT_COLUMNS)
    )


def newer_than_loaded(candidates: DataFrame, target: str) -> DataFrame:
    """Of current lines, those whose version key beats what the target holds of their document.

    Only the buckets of ids that the candidates fall into are read.
    """
    buckets = [r[0] for r in candidates.select(tables.bucket()).distinct().collect()]  # at most tables.BUCKETS
    loaded = tables.committed_runs(candidates.sparkSession, target, buckets).select(
        "doc_id", F.struct("version", "exported_at", "line_no").alias("_loaded")
    )
    joined = candidates.join(loaded, "doc_id", "left")
    mine = F.struct("version", "exported_at", "line_no")
    return joined.where(F.col("_loaded").isNull() | (mine > F.col("_loaded"))).drop("_loaded")


def apply_micro_batch(
    batch: DataFrame, collection: Collection, target: str, stream: str, batch_id: int, jdbc: tables.Jdbc | None = None
) -> None:
    """Load the lines of one micro-batch whose version key beats what is loaded.

    The key is (version, exported_at, line_no): a later version wins, and for
    equal versions the later arrival. The commit names the stream and the batch,
    so a batch that is replayed after its commit adds nothing, rejected lines included.
    """
    spark = batch.sparkSession
    known = commits.history(spark, target)
    if commits.has_loaded(known, stream, batch_id):
        return
    run_id = tables.new_run_id()
    read = staged(batch, collection, texts=False)
    loads.quarantine(read, target, run_id)
    candidates = versions.latest_per_document(read, ("version", "exported_at", "line_no", "row"))
    chosen = loads.chosen_documents(read, newer_than_loaded(candidates, target))
    loads.load_documents(
        chosen, collection, target, run_id, jdbc, origin=f"{stream}#{batch_id}", after=known[-1].number if known else 0
    )


def start_stream_load(
    spark: SparkSession,
    source_dir: str,
    collection: Collection,
    target: str,
    checkpoint: str,
    files_per_batch: int = 16,
    available_now: bool = True,
    jdbc: tables.Jdbc | None = None,
) -> StreamingQuery:
    """Start loading arriving export files into the collection's tables.

    The checkpoint folder names the stream: a new one starts a new stream that reads all files again.
    """
    stream = hashlib.sha256(f"{collection.name} {checkpoint}".encode()).hexdigest()[:16]

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_micro_batch(batch, collection, target, stream, batch_id, jdbc)

    writer = read_arrivals(spark, source_dir, files_per_batch).writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def loaded_state(spark: SparkSession, target: str) -> DataFrame:
    """The loaded line of every document: ``doc_id, version, line_no``."""
    return tables.committed_runs(spark, target).select("doc_id", "version", "line_no")


def rejected_lines(stream: DataFrame, collection: Collection) -> DataFrame:
    classified = errors.classify_lines(stream, collection)
    return classified.where("rejected").select(
        "collection", "line_no", "batch_no", "doc_id", "reason", "raw_json"
    )


def start_quarantine(
    spark: SparkSession,
    sources: dict[Collection, str],
    out_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Append rejected lines of one or more collections to a quarantine folder."""
    parts = [rejected_lines(read_arrivals(spark, d, files_per_batch), c) for c, d in sources.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (
        union.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _created_lines(batch: DataFrame, collection: Collection) -> DataFrame:
    """Valid lines with creation time and form: ``batch_no, doc_id, form_unique_id, created_at``."""
    head = F.from_json("raw_json", "formUiniqueId struct<`$oid`: string>, createdAt struct<`$date`: variant>")
    lines = with_envelope(batch, collection).where("valid")
    return lines.select(
        "batch_no",
        "doc_id",
        oid(head.getField("formUiniqueId")).alias("form_unique_id"),
        date_value(head.getField("createdAt")).alias("created_at"),
    ).where(F.col("created_at").isNotNull())


def count_micro_batch(batch: DataFrame, out_dir: str, attempt: str, collection: Collection = SUBMISSIONS) -> None:
    """Keep the in-time lines of one micro-batch and record each batch's newest creation time.

    A line of export batch ``b`` is late when its creation time is more than
    48 hours before the newest creation time of all valid lines of batches
    before ``b``. Those maxima are kept per batch number in ``<out>/marks``,
    so the result does not depend on how batches are grouped into
    micro-batches or on restarts. Kept (form, hour, submission) triples go to
    ``<out>/kept``; repeats there are harmless because counts are distinct.
    """
    spark = batch.sparkSession
    lines = _created_lines(batch, collection).persist()
    here = lines.groupBy("batch_no").agg(F.max("created_at").alias("newest"))
    try:
        marks = spark.read.parquet(f"{out_dir}/marks").select("batch_no", "newest")
    except AnalysisException:
        marks = here.where(F.lit(False))
    # One row per batch number: bounded by the batches seen, not by the lines.
    per_batch = marks.unionByName(here).groupBy("batch_no").agg(F.max("newest").alias("newest"))
    before = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    thresholds = per_batch.select(
        "batch_no", (F.max("newest").over(before) - F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")).alias("threshold")
    )
    kept = (
        lines.join(F.broadcast(thresholds), "batch_no")
        .where(F.col("threshold").isNull() | (F.col("created_at") >= F.col("threshold")))
        .where(F.col("form_unique_id").isNotNull())
        .select("form_unique_id", utc_hour_start("created_at").alias("window_start"), "doc_id", "batch_no")
        .withColumn("window_day", utc_date("window_start"))
    )
    kept.write.mode("errorifexists").partitionBy("window_day").parquet(f"{out_dir}/kept/attempt={attempt}")
    here.write.mode("errorifexists").parquet(f"{out_dir}/marks/attempt={attempt}")
    lines.unpersist()
    emit_closed_windows(spark, out_dir, attempt)


def emit_closed_windows(spark: SparkSession, out_dir: str, attempt: str) -> None:
    """Append the counts of windows that closed since the last emitted one to ``<out>/closed``.

    A window closes when its end is at or before the newest creation time
    seen minus 48 hours: any later line inside it would be late. Only windows
    after the last one in ``closed`` are counted, reading just the days of kept
    triples that hold them, so a run that failed before writing them is made up for.
    """
    newest = spark.read.parquet(f"{out_dir}/marks").agg(F.max("newest")).first()[0]
    if newest is None:
        return
    late = dt.timedelta(hours=LATE_AFTER_HOURS)
    upper = newest - late
    try:
        lower = spark.read.parquet(f"{out_dir}/closed").agg(F.max("window_start")).first()[0]
    except AnalysisException:
        lower = None
    kept = spark.read.parquet(f"{out_dir}/kept")
    ends = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    closing = ends <= F.lit(upper)
    days = F.col("window_day") <= utc_date(F.lit(upper))
    if lower is not None:
        closing = closing & (F.col("window_start") > F.lit(lower))
        days = days & (F.col("window_day") >= utc_date(F.lit(lower)))
    closed = kept.where(days & closing).groupBy("form_unique_id", "window_start").agg(
        F.count_distinct("doc_id").alias("submissions")
    )
    closed.write.mode("errorifexists").parquet(f"{out_dir}/closed/attempt={attempt}")


def start_hourly_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    collection: Collection = SUBMISSIONS,
    files_per_batch: int = 8,
) -> StreamingQuery:
    """Count distinct submissions per form and UTC hour as export files arrive.

    Lateness is decided per export batch number (see
    :func:`count_micro_batch`); the checkpoint makes restarts resume after
    the last completed micro-batch. :func:`hourly_counts` totals the result.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        count_micro_batch(batch, out_dir, f"{tables.new_run_id()}b{batch_id:09d}", collection)

    stream = read_arrivals(spark, source_dir, files_per_batch)
    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct submissions per form and UTC hour among the kept lines."""
    kept = spark.read.parquet(f"{out_dir}/kept")
    return kept.groupBy("form_unique_id", "window_start").agg(F.count_distinct("doc_id").alias("submissions"))


def closed_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Windows emitted as they closed, one row per (form, hour) window."""
    closed = spark.read.parquet(f"{out_dir}/closed")
    return closed.groupBy("form_unique_id", "window_start").agg(F.max("submissions").alias("submissions"))
