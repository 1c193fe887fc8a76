"""Document versions: choosing the current line of every document and
reporting on the version history the exports hold.

The version of a line is ``coalesce(modifiedAt, createdAt)``. The current
line of a document has the greatest version (null lowest); ties go to the
later ``exported_at``, then the larger ``line_no``. That order is total, so
the choice does not depend on row order, and an exact repeat of a line never
changes which text wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docflat.config import COLLECTIONS, FORMS, SUBMISSIONS, Collection
from docflat.sources.exports import EXPORT_COLUMNS, envelope_lines, read_export, with_envelope
from docflat.sources.store import stored_lines

CURRENT_COLUMNS = ("doc_id", "version", "line_no", "exported_at", "raw_json")


def version_rank_key() -> F.Column:
    """Sort key of a line among the lines of its document: larger wins."""
    return F.struct(F.col("version"), F.col("exported_at"), F.col("line_no"))


def latest_per_document(
    lines: DataFrame, carry: Sequence[str] = CURRENT_COLUMNS[1:], ties: Sequence[str] = ("exported_at", "line_no")
) -> DataFrame:
    """One row per valid ``doc_id``: the valid line with the greatest version, then the greatest ``ties``.

    Only the columns in ``carry`` go through the shuffle and come out beside the
    id; leave the text out where it is not needed.

    Takes lines with a ``valid`` flag rather than pre-filtered lines: ranking
    invalid lines lowest and dropping groups whose best line is invalid keeps
    the JSON parse that yields ``doc_id`` and ``valid`` a single evaluation
    (a filter placed before the aggregate would be pushed into the scan and
    parse every line twice). ``max_by`` aggregates partially before the
    shuffle, so a document with very many versions is reduced in every input
    task and never gathers all its lines in one place.
    """
    if "valid" not in lines.columns:
        lines = lines.withColumn("valid", F.lit(True))
    payload = F.struct(F.col("valid"), *[F.col(c) for c in carry])
    key = F.struct("valid", "version", *ties)
    best = lines.groupBy("doc_id").agg(F.max_by(payload, key).alias("best"))
    return best.where(F.col("best.valid")).select("doc_id", *[F.col("best").getField(c).alias(c) for c in carry])


def current_documents(
    spark: SparkSession, root: str, collection: Collection, carry: Sequence[str] = CURRENT_COLUMNS[1:]
) -> DataFrame:
    """The current line of every valid document of a collection, with its typed ``doc`` if a store holds it."""
    stored = stored_lines(spark, root, collection)
    if stored is not None:
        return stored.where("current").select("doc_id", *carry, "doc")
    return latest_per_document(envelope_lines(spark, root, collection), carry)


def current_headers(spark: SparkSession, root: str, collection: Collection, names: Sequence[str]) -> DataFrame:
    """``doc_id`` and the named fields, as struct ``head``, of every current document.

    The fields are read before the current line is chosen, so texts never move.
    """
    stored = stored_lines(spark, root, collection)
    if stored is not None:
        head = F.struct(*(F.col("doc").getField(name).alias(name) for name in names))
        return stored.where("current").select("doc_id", head.alias("head"))
    return latest_per_document(with_envelope(read_export(spark, root, collection), collection, names), ("head",))


def current_forms(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid version of every form document."""
    return current_documents(spark, root, FORMS).drop("doc")


def current_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid version of every submission document."""
    return current_documents(spark, root, SUBMISSIONS).drop("doc")


def all_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Lines of both exports with their envelope fields."""
    parts = [envelope_lines(spark, root, c).select("collection", *EXPORT_COLUMNS, "doc_id", "version", "valid") for c in COLLECTIONS]
    return parts[0].unionByName(parts[1])


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Texts exported on two or more lines of the same table, byte for byte.

    Lines are first grouped on a digest of their text (two 64/32-bit hashes
    and the length), so the first shuffle carries fixed-size keys only. Just
    the lines whose digest repeats are then grouped on their full text,
    which makes the result exact whatever the digest does.
    """
    env = all_envelopes(spark, root)
    digest = [F.xxhash64("raw_json").alias("_h1"), F.hash("raw_json").alias("_h2"), F.length("raw_json").alias("_n")]
    keyed = env.select("collection", "line_no", "doc_id", "raw_json", *digest)
    keys = ["collection", "_h1", "_h2", "_n"]
    repeated = keyed.groupBy(*keys).agg(F.count("*").alias("_c")).where("_c >= 2").select(*keys)
    candidates = keyed.join(repeated, keys, "left_semi")
    exact = candidates.groupBy("collection", "raw_json").agg(
        F.min("line_no").alias("first_line_no"),
        F.count("*").alias("copies"),
        F.min_by("doc_id", "line_no").alias("doc_id"),
    )
    return exact.where("copies >= 2").select("collection", "first_line_no", "copies", "doc_id")


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines that arrived after a line with a later version of the same document.

    Arrival order is ``exported_at`` then ``line_no``. A document with very
    many lines is never ordered in one task: lines are ordered within
    (document, UTC export day), and each day sees the newest version of the
    document's earlier days through a per-day summary.
    """
    env = all_envelopes(spark, root).where("valid AND version IS NOT NULL").select(
        "collection", "doc_id", "line_no", "exported_at", "version", "batch_no",
        F.date_from_unix_date(F.floor(F.unix_micros("exported_at") / F.lit(86_400_000_000)).cast("int")).alias("_day"),
    )
    in_day = (
        Window.partitionBy("collection", "doc_id", "_day")
        .orderBy("exported_at", "line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    env = env.withColumn("_seen_today", F.max("version").over(in_day))
    days = env.groupBy("collection", "doc_id", "_day").agg(F.max("version").alias("_day_max"))
    earlier = Window.partitionBy("collection", "doc_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_seen_before", F.max("_day_max").over(earlier))
    seen = env.join(days.select("collection", "doc_id", "_day", "_seen_before"), ["collection", "doc_id", "_day"])
    seen = seen.withColumn("newest_seen", F.greatest("_seen_today", "_seen_before"))
    return seen.where(F.col("newest_seen") > F.col("version")).select(
        "collection", "line_no", "doc_id", "version", "newest_seen", "batch_no"
    )


def document_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: export lines, distinct texts, distinct versions, first and last version."""
    env = all_envelopes(spark, root).where("valid")
    return env.groupBy("collection", "doc_id").agg(
        F.count("*").alias("lines"),
        F.count_distinct(F.xxhash64("raw_json"), F.hash("raw_json"), F.length("raw_json")).alias("distinct_texts"),
        F.count_distinct("version").alias("versions"),
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
    )
