"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, folder) and works on all documents that the one
before it kept. ``run`` writes every stage's result to the shared work folder
and reads it back, so that a lost executor never repeats an earlier stage.

Documents are told apart by id and text together: rows without an id, or with the id
of another one, are each judged by their own text. A null text counts as empty. An
empty table passes every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.config import fresh_dir, table_path
from docflat.llm import bpe, contamination, jobs, quality, secret_scan, simhash
from docflat.llm.shared import checkpointed


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key of their id and text, so that a row with the id of another one is judged by its own text."""
    return docs.withColumn("_key", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the keyed documents with these keys, the small side, without sorting the texts."""
    return docs.join(keys.select("_key").distinct().hint("shuffle_hash"), "_key", "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = jobs.quality_model(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.where(quality.quality_score(F.col("text"), model) >= jobs.GOOD_QUALITY)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id, null ids last.

    Of rows that repeat both id and text one stays.
    """
    keyed = _keyed(docs)
    found = checkpointed(simhash.near_duplicates(keyed, id_col="_key"))
    ids = keyed.select("_key", "doc_id")
    first = F.min_by("_key", F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))
    groups = found.join(ids, "_key").groupBy("component_id").agg(first.alias("_key"))
    others = found.join(groups, "_key", "left_anti")
    kept = _without(keyed, others)
    repeated = found.groupBy("_key").count().where("count > 1").select("_key")
    if not repeated.isEmpty():
        kept = kept.dropDuplicates(["_key"])
    return kept.select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = _keyed(docs)
    found = contamination.find_contained(keyed, spark.read.parquet(table_path(folder, "benchmark")), id_col="_key")
    return _without(keyed, found).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their credentials replaced by a mark."""
    masked = secret_scan.redact(docs, secret_scan.find_secrets(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    ids = bpe.token_ids(F.col("text"), jobs.tokenizer_file("byte_bpe_50k.json"))
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret masking", mask_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the documents in ``folder`` that every stage keeps."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
