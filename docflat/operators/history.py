"""Form version history and matching submissions to the form version in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docflat.functions.parsing import parsed_once, with_document
from docflat.functions.schemas import FORM_DDL, SUBMISSION_DDL, with_arrays
from docflat.operators.stats import with_previous


def form_version_history(form_lines: DataFrame) -> DataFrame:
    """Every distinct version of every form with its validity interval.

    ``form_lines`` are valid form lines with ``doc_id, version, exported_at,
    line_no, raw_json``. Per (form, version) the later export wins, then the
    larger line number; ``valid_to`` is the next greater version.
    """
    lines = with_document(form_lines, with_arrays(FORM_DDL, ("language", "question"))).where(F.col("version").isNotNull())
    questions = F.coalesce(F.size(F.get("doc.language", F.lit(0)).getField("question")), F.lit(0))
    chosen = lines.groupBy("doc_id", "version").agg(
        F.max_by(F.struct("line_no", questions.alias("questions")), F.struct("exported_at", "line_no")).alias("_l")
    )
    w = Window.partitionBy("doc_id").orderBy("version")
    return chosen.select(
        F.col("doc_id").alias("form_id"),
        F.col("version").alias("valid_from"),
        F.lead("version").over(w).alias("valid_to"),
        F.col("_l.line_no").alias("line_no"),
        F.greatest("_l.questions", F.lit(0)).cast("int").alias("questions"),
    )


def submission_form_version_asof(meta: DataFrame, history: DataFrame) -> DataFrame:
    """Each submission with the version of its form in force at its creation.

    An as-of join written as an equi-join on the form plus the validity
    interval: versions of one form are disjoint and cover time from the
    first version on, so at most one matches.
    """
    subs = meta.select("submission_id", F.col("formUniqueId").alias("form_unique_id"), F.col("createdAt").alias("created_at"))
    h = history.select(
        F.col("form_id").alias("_form"), F.col("valid_from").alias("form_valid_from"), F.col("valid_to").alias("_to"),
        F.col("line_no").alias("form_line_no"),
    )
    cond = (
        (subs["form_unique_id"] == h["_form"])
        & (h["form_valid_from"] <= subs["created_at"])
        & (h["_to"].isNull() | (subs["created_at"] < h["_to"]))
    )
    return subs.join(h, cond, "left").select(
        "submission_id", "form_unique_id", "created_at", "form_valid_from", "form_line_no"
    )


def form_question_changes(form_lines: DataFrame) -> DataFrame:
    """Questions added, removed or relabelled between consecutive versions of each form.

    Compares the first-language questions (by id, first position winning) of
    each version in :func:`form_version_history` with those of the version
    before it. One row per change: ``form_id, valid_from, previous_version,
    change, question_id, old_label, new_label``.
    """
    lines = with_document(form_lines, with_arrays(FORM_DDL, ("language", "question"))).where(F.col("version").isNotNull())
    first_language = F.transform(
        F.get("doc.language", F.lit(0)).getField("question"), lambda q: F.struct(q["_id"]["$oid"].alias("id"), q["label"].alias("label"))
    )
    chosen = lines.groupBy("doc_id", "version").agg(
        F.max_by(F.struct(first_language.alias("questions")), F.struct("exported_at", "line_no")).getField("questions").alias("questions")
    )
    w = Window.partitionBy("doc_id").orderBy("version")
    versions = chosen.withColumn("previous_version", F.lag("version").over(w))
    questions = versions.select(
        "doc_id", "version", "previous_version", F.posexplode_outer("questions").alias("pos", "q")
    ).where(F.col("pos").isNotNull()).select(
        "doc_id", "version", "previous_version", "pos",
        F.col("q.id").alias("question_id"), F.col("q.label").alias("label"),
    ).where(F.col("question_id").isNotNull())
    first = questions.groupBy("doc_id", "version", "previous_version", "question_id").agg(
        F.min_by("label", "pos").alias("label")
    )
    pairs = versions.where(F.col("previous_version").isNotNull()).select("doc_id", "version", "previous_version")
    new = first.select("doc_id", "version", "question_id", F.col("label").alias("new_label"), F.lit(True).alias("_in_new"))
    old = first.select(
        "doc_id", F.col("version").alias("previous_version"), "question_id", F.col("label").alias("old_label"),
        F.lit(True).alias("_in_old"),
    )
    keys = ["doc_id", "version", "previous_version", "question_id"]
    both = pairs.join(new, ["doc_id", "version"]).join(pairs.join(old, ["doc_id", "previous_version"]), keys, "full")
    in_new, in_old = F.coalesce("_in_new", F.lit(False)), F.coalesce("_in_old", F.lit(False))
    change = (
        F.when(~in_old, "added")
        .when(~in_new, "removed")
        .when(~F.col("old_label").eqNullSafe(F.col("new_label")), "relabelled")
    )
    out = both.select(
        F.col("doc_id").alias("form_id"), F.col("version").alias("valid_from"), "previous_version",
        change.alias("change"), "question_id", "old_label", "new_label",
    )
    return out.where(F.col("change").isNotNull())


def answer_changes(submission_lines: DataFrame) -> DataFrame:
    """Answers that differ between each version of a submission and the next one.

    ``submission_lines`` are valid lines with ``doc_id, version, exported_at,
    line_no, raw_json``. Of equal versions the later export wins, then the larger
    line number. A question's texts are its answers' values, or text values where
    there is none, from all its places in the document, in sorted order.
    """
    parsed = with_document(submission_lines, with_arrays(SUBMISSION_DDL, ("question", "answer")))
    answered = F.filter("doc.question", lambda q: q["answer"].isNotNull() & q["_id"]["$oid"].isNotNull())
    given = F.flatten(F.transform(answered, lambda q: F.transform(q["answer"], lambda a: F.struct(
        q["_id"]["$oid"].alias("id"), F.coalesce(a["value"], a["textValue"]).alias("text")
    ))))
    given = F.sort_array(F.filter(given, lambda g: g["text"].isNotNull()))
    given = F.coalesce(given, F.array().cast("array<struct<id:string,text:string>>"))
    # Documents shrink to their answers before any are sorted to choose the later of equal versions.
    shrunk = parsed_once(parsed, given, "given")
    versions = shrunk.groupBy("doc_id", "version").agg(F.max_by("given", F.struct("exported_at", "line_no")).alias("given"))
    versions = versions.select("doc_id", "version", F.struct("version", "given").alias("now"))
    pairs = with_previous(versions, "doc_id", "version", "doc_id", F.col("now"), "before").withColumn("given", F.col("now.given"))
    changed = pairs.where("before IS NOT NULL AND before.given != given").withColumn(
        "question_id", F.explode(F.array_distinct(F.transform(F.concat("before.given", "given"), lambda g: g["id"])))
    )
    texts = lambda given: F.transform(F.filter(given, lambda g: g["id"] == F.col("question_id")), lambda g: g["text"])
    return changed.select(
        F.col("doc_id").alias("submission_id"), F.col("before.version").alias("from_version"), F.col("version").alias("to_version"),
        "question_id", texts("before.given").alias("old_values"), texts("given").alias("new_values"),
    ).where("old_values != new_values")
