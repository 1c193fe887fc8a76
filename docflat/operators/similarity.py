"""Near-duplicate submissions: pairs of one form with nearly the same answers.

A submission's answer set is its distinct (question id, normalised value)
pairs. Candidate pairs come from MinHash locality-sensitive hashing: every
set gets ``bands * rows`` min-hashes, computed as plain ``min`` aggregates
of seeded 64-bit hashes (no Python), and two submissions of the same form
become candidates when all min-hashes of some band agree. With 10 bands of
10 rows a pair with similarity 0.9 is a candidate with probability 0.986,
one with 0.5 with probability 0.01. Every candidate's Jaccard similarity is
then computed exactly from the two sets, so no reported pair is below the
threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflat.config import fresh_dir
from docflat.functions import columns as C


def answer_sets(answers: DataFrame, min_size: int = 5) -> DataFrame:
    """``submission_id, form_unique_id, tokens`` for sets of at least ``min_size`` pairs."""
    tokens = answers.where(F.col("value").isNotNull()).select(
        "submission_id",
        F.col("formUniqueId").alias("form_unique_id"),
        F.xxhash64("question_id", C.normalise_value("value")).alias("token"),
    )
    sets = tokens.groupBy("submission_id", "form_unique_id").agg(F.array_sort(F.collect_set("token")).alias("tokens"))
    return sets.where(F.size("tokens") >= min_size)


def near_duplicates(answers: DataFrame, threshold: float = 0.9, bands: int = 10, rows: int = 10) -> DataFrame:
    """Pairs ``submission_a < submission_b`` of one form with Jaccard similarity >= threshold.

    Submissions with equal answer sets are matched as one set, however many
    there are; each pair of sets then stands for all pairs of its submissions. The
    sets are read several times and kept in the work folder, so answers are read once.
    """
    sets = answer_sets(answers).where(F.col("form_unique_id").isNotNull())
    sets = sets.withColumn("set_id", F.sha2(F.array_join("tokens", ",").cast("binary"), 256))
    kept = fresh_dir(answers.sparkSession, "answer-sets")
    sets.write.parquet(kept)
    sets = answers.sparkSession.read.schema(sets.schema).parquet(kept)
    members = sets.select("form_unique_id", "set_id", "submission_id")
    distinct = sets.groupBy("form_unique_id", "set_id").agg(F.first("tokens").alias("tokens"))

    per_token = distinct.select("form_unique_id", "set_id", F.explode("tokens").alias("token"))
    mins = [F.min(F.xxhash64(F.lit(i), F.col("token"))).alias(f"m{i}") for i in range(bands * rows)]
    signatures = per_token.groupBy("form_unique_id", "set_id").agg(*mins)
    band_keys = F.array(
        *[
            F.struct(F.lit(b).alias("band"), F.xxhash64(*[F.col(f"m{b * rows + r}") for r in range(rows)]).alias("key"))
            for b in range(bands)
        ]
    )
    buckets = signatures.select("form_unique_id", "set_id", F.explode(band_keys).alias("b"))
    left, right = (buckets.select("form_unique_id", F.col("set_id").alias(side), "b.band", "b.key") for side in ("set_a", "set_b"))
    candidates = left.join(right, ["form_unique_id", "band", "key"]).where("set_a < set_b")
    candidates = candidates.select("form_unique_id", "set_a", "set_b").distinct()
    a = distinct.select("form_unique_id", F.col("set_id").alias("set_a"), F.col("tokens").alias("ta"))
    b = distinct.select("form_unique_id", F.col("set_id").alias("set_b"), F.col("tokens").alias("tb"))
    similar = candidates.join(a, ["form_unique_id", "set_a"]).join(b, ["form_unique_id", "set_b"]).select(
        "form_unique_id", "set_a", "set_b",
        (F.size(F.array_intersect("ta", "tb")) / F.size(F.array_union("ta", "tb"))).alias("similarity"),
    ).where(F.col("similarity") >= threshold)

    repeated = members.groupBy("form_unique_id", "set_id").agg(F.count("*").alias("n")).where("n > 1")
    equal = repeated.select("form_unique_id", F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.lit(1.0).alias("similarity"))
    one = members.select("form_unique_id", F.col("set_id").alias("set_a"), F.col("submission_id").alias("one"))
    other = members.select("form_unique_id", F.col("set_id").alias("set_b"), F.col("submission_id").alias("other"))
    pairs = similar.union(equal).join(one, ["form_unique_id", "set_a"]).join(other, ["form_unique_id", "set_b"])
    return pairs.where("set_a != set_b OR one < other").select(
        F.least("one", "other").alias("submission_a"), F.greatest("one", "other").alias("submission_b"), "form_unique_id", "similarity"
    )
