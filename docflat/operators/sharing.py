"""Answers prepared for readers outside the organisation."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.functions import columns as C
from docflat.operators.unnest import fields, unnest_inner


def pseudonym(name: Column, secret: str) -> Column:
    """A keyed digest (HMAC-SHA256 in hex) of each name; null stays null.

    Who lacks the secret cannot find a name by hashing all known ones. The secret
    travels inside the function, since query plans and event logs show literals.
    """

    @F.arrow_udf("string")
    def digests(names: pa.Array) -> pa.Array:
        key = secret.encode()
        return pa.array([n and hmac.new(key, n.encode(), hashlib.sha256).hexdigest() for n in names.to_pylist()], pa.string())

    return digests(name)


def deidentified_answers(parsed: DataFrame, questions: DataFrame, secret: str) -> DataFrame:
    """Every final answer with a pseudonym for its surveyor, encrypted questions withheld.

    ``questions`` are the questions of all versions of all forms. An answer's texts
    are shown only if some version of its form defines the question and none marks
    it as encrypted; answers to unknown questions and forms are withheld.
    """
    known = questions.where(F.col("question_id").isNotNull()).groupBy("form_id", "question_id")
    public = known.agg(F.max(F.coalesce("isEncrypted", F.lit(False))).alias("_encrypted")).where("NOT _encrypted")
    named = parsed.withColumn("surveyor", pseudonym(C.oid("s.loginId"), secret))
    q = unnest_inner(named, "s.question", "question_pos", "q", keep=["submission_id", "surveyor", C.oid("s.formUiniqueId").alias("form_id")])
    a = unnest_inner(
        q, "q.answer", "answer_pos", "a",
        keep=["submission_id", "surveyor", "form_id", "question_pos", C.oid("q._id").alias("question_id")],
    )
    answers = a.select("*", *fields("a", ["label", "textValue", "value"])).join(public, ["form_id", "question_id"], "left")
    withheld = F.col("_encrypted").isNull()
    return answers.select(
        "submission_id", "question_pos", "answer_pos", "question_id", "surveyor", withheld.alias("withheld"),
        *(F.when(~withheld, F.col(text)).alias(text) for text in ("label", "textValue", "value")),
    )
