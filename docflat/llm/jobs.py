"""Jobs over a folder with the tables documents, labels, benchmark, embeddings and pages.

Each job takes the session and the folder, reads its tables in full and returns
a DataFrame. Tokenizer files are read from ``tokenizers``, which defaults to the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.config import fresh_dir, table_path
from docflat.llm import (
    bpe,
    contamination,
    html_text,
    inner_products,
    language,
    quality,
    secret_scan,
    sentence_spans,
    simhash,
    token_counts,
    vectors,
)

#: A document with more tokens than this is over the context limit.
TOKEN_LIMIT = 2048
#: Texts that score at least this much are kept.
GOOD_QUALITY = 0.7


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _fold(folds: int, id_col: str = "doc_id") -> Column:
    """A fixed assignment of rows to folds, so that some are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def bpe_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and text."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return bpe.with_token_digests(docs, tokenizer_file("byte_bpe_50k.json", tokenizers)).drop("text")


def document_token_counts(
    spark: SparkSession, root: str, cache: str | None = None, tokenizers: str | None = None
) -> DataFrame:
    """Tokens of every document, and which are over the limit.

    Pass the same ``cache`` folder to each run to encode only what is new; a run
    without one starts an empty cache in the work folder.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text")
    cache = cache or fresh_dir(spark, "token-counts")
    counted = token_counts.with_token_counts(docs, tokenizer_file("word_bpe_49k.json", tokenizers), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credential spans of every document; sources are the owners of values."""
    return secret_scan.span_report(secret_scan.find_secrets(_table(spark, root, "documents")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document already holds."""
    return sentence_spans.remove_repeated(_table(spark, root, "documents").select("doc_id", "text"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it they hold."""
    return contamination.find_contained(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = _table(spark, root, "documents")
    samples = language.learn_samples(docs.where(_fold(5) != 0))
    found = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), language.identified(F.col("text"), samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate component of every vector."""
    return vectors.near_duplicates(_table(spark, root, "embeddings"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.FactorisationMachine:
    """The quality model, learned from three quarters of the labels."""
    return quality.fit(docs, labels.where(_fold(4) != 2))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = _table(spark, root, "documents")
    score = quality.quality_score(F.col("text"), quality_model(docs, _table(spark, root, "labels")))
    scored = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def nearest_by_product(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner products."""
    return inner_products.largest_products(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.with_main_text(_table(spark, root, "pages").select("page_id", "url", "html"))
