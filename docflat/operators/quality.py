"""Checks of submissions against the forms they fill in.

A submission's form is the current form whose ``form_id`` equals the
submission's ``formUniqueId``. Its *defining* question for an id is the row
of that id in the form's first language (``language_pos`` 0); when an id
repeats there, the first position wins.

Form-side inputs (questions, options, rules) are per form, so they are far
smaller than the answers; adaptive execution broadcasts them when their
measured size allows and falls back to a shuffle join otherwise, splitting
a hot form's partition if one form dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflat.functions import columns as C

_VIOLATION_KEYS = ("submission_id", "question_pos", "answer_pos", "question_id", "value")


def defining_questions(questions: DataFrame) -> DataFrame:
    """One row per (form_id, question_id) of the first language, first position winning."""
    first = questions.where(F.col("language_pos") == 0).where(F.col("question_id").isNotNull())
    best = first.groupBy("form_id", "question_id").agg(
        F.min_by(F.struct("question_pos", "input_type", "label", "order"), F.col("question_pos")).alias("q")
    )
    return best.select("form_id", "question_id", "q.*")


def orphan_submissions(meta: DataFrame, form_ids: DataFrame) -> DataFrame:
    """Current submissions whose form is missing or not a current form."""
    orphans = meta.join(form_ids, meta["formUniqueId"] == form_ids["form_id"], "left_anti")
    return orphans.select("submission_id", F.col("formUniqueId").alias("form_unique_id"), F.col("formId").alias("form_number"))


def orphan_references(references: DataFrame, known_ids: DataFrame) -> DataFrame:
    """References whose response id is null or no valid submission line has."""
    known = known_ids.select(F.col("doc_id").alias("_known")).distinct()
    dangling = references.join(known, references["responseId"] == known["_known"], "left_anti")
    return dangling.select("submission_id", "reference_pos", F.col("responseId").alias("response_id"))


def _answers_to_defining(answers: DataFrame, questions: DataFrame, rules: DataFrame) -> DataFrame:
    joined = answers.join(
        rules.withColumnRenamed("form_id", "formUniqueId"), ["formUniqueId", "question_id"], "inner"
    )
    return joined


def number_range_violations(answers: DataFrame, questions: DataFrame, range_rules: DataFrame) -> DataFrame:
    """Answers to number questions that do not parse or fall outside the bounds."""
    defining = defining_questions(questions).where(F.col("input_type") == "number")
    bounds = range_rules.select("form_id", "language_pos", "question_pos", "min", "max")
    rules = defining.join(
        bounds.where(F.col("language_pos") == 0).drop("language_pos"), ["form_id", "question_pos"], "left"
    ).select("form_id", "question_id", "min", "max")
    rows = _answers_to_defining(answers, questions, rules)
    number = C.parse_number("value")
    reason = (
        F.when(F.col("value").isNotNull() & number.isNull(), "not_a_number")
        .when(number < F.col("min"), "below_min")
        .when(number > F.col("max"), "above_max")
    )
    out = rows.select(*_VIOLATION_KEYS, reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def pattern_violations(answers: DataFrame, questions: DataFrame, range_rules: DataFrame) -> DataFrame:
    """Answers whose whole, untrimmed value does not match the question's pattern."""
    defining = defining_questions(questions).select("form_id", "question_id", "question_pos")
    patterns = range_rules.where((F.col("language_pos") == 0) & F.col("pattern").isNotNull()).select(
        "form_id", "question_pos", "pattern"
    )
    rules = defining.join(patterns, ["form_id", "question_pos"]).select("form_id", "question_id", "pattern")
    rows = _answers_to_defining(answers, questions, rules)
    # \z anchors at the very end, so a trailing line break does not pass.
    whole = F.concat(F.lit("^(?:"), F.col("pattern"), F.lit(")\\z"))
    out = rows.where(F.col("value").isNotNull() & ~F.regexp_like(F.col("value"), whole))
    return out.select("submission_id", "question_pos", "answer_pos", "question_id", "value", "pattern")


def choice_value_violations(answers: DataFrame, questions: DataFrame, options: DataFrame) -> DataFrame:
    """Answers to choice questions whose trimmed value is not an offered option key."""
    defining = defining_questions(questions).where(F.col("input_type").isin("radio", "checkbox", "dropdown"))
    rules = defining.select("form_id", "question_id", "question_pos")
    offered = (
        options.where((F.col("language_pos") == 0) & F.col("shortKey").isNotNull())
        .select("form_id", "question_pos", "shortKey")
        .join(rules, ["form_id", "question_pos"])
        .select(
            F.col("form_id").alias("_o_form"), F.col("question_id").alias("_o_question"),
            F.col("shortKey").alias("_offered"),
        )
        .distinct()
    )
    rows = _answers_to_defining(answers, questions, rules.drop("question_pos"))
    keyed = rows.withColumn("_trimmed", C.stripped("value"))
    bad = keyed.join(
        offered,
        (keyed["formUniqueId"] == offered["_o_form"])
        & (keyed["question_id"] == offered["_o_question"])
        & (keyed["_trimmed"] == offered["_offered"]),
        "left_anti",
    )
    return bad.select(*_VIOLATION_KEYS)


def required_question_missing(validations: DataFrame, answered: DataFrame) -> DataFrame:
    """Required questions (first language) that a submission left without a non-blank answer.

    ``answered`` has one row per submission with the ids it answered; each
    form's required ids are one small array, so the check is a join of one
    row per submission with one row per form and an array difference.
    """
    required = (
        validations.where((F.col("language_pos") == 0) & (F.col("validation_id") == "required"))
        .where(F.col("question_id").isNotNull())
        .groupBy("form_id")
        .agg(F.collect_set("question_id").alias("_required"))
    )
    subs = answered.join(required, answered["formUniqueId"] == required["form_id"])
    missing = subs.select(
        "submission_id", F.explode(F.array_except("_required", "answered")).alias("question_id"),
        F.col("formUniqueId").alias("form_unique_id"),
    )
    return missing


def unknown_questions(sub_questions: DataFrame, form_ids: DataFrame, questions: DataFrame) -> DataFrame:
    """Answered questions whose id the submission's (existing) form never defines."""
    rows = sub_questions.join(form_ids, sub_questions["formUniqueId"] == form_ids["form_id"], "left_semi")
    defined = questions.select(F.col("form_id").alias("formUniqueId"), F.col("question_id").alias("_qid")).distinct()
    unknown = rows.join(
        defined,
        (rows["formUniqueId"] == defined["formUniqueId"]) & (rows["question_id"] == defined["_qid"]),
        "left_anti",
    )
    return unknown.select("submission_id", "question_pos", "question_id", F.col("formUniqueId").alias("form_unique_id"))


def translation_coverage(languages: DataFrame, questions: DataFrame) -> DataFrame:
    """Per form and extra language: how many first-language questions it carries under the same ids."""
    ids = questions.where(F.col("question_id").isNotNull()).select("form_id", "language_pos", "question_id").distinct()
    base_ids = ids.where(F.col("language_pos") == 0).select("form_id", "question_id", F.lit(1).alias("_in_base"))
    base = base_ids.groupBy("form_id").agg(F.count("*").alias("base"))
    per_lang = (
        ids.where(F.col("language_pos") > 0)
        .join(base_ids, ["form_id", "question_id"], "left")
        .groupBy("form_id", "language_pos")
        .agg(F.count("*").alias("present"), F.count("_in_base").alias("matched"))
    )
    langs = languages.where(F.col("language_pos") > 0).select("form_id", "language_pos", "language_title")
    out = langs.join(per_lang, ["form_id", "language_pos"], "left").join(base, "form_id", "left")
    b = F.coalesce(F.col("base"), F.lit(0)).cast("bigint")
    m = F.coalesce(F.col("matched"), F.lit(0)).cast("bigint")
    p = F.coalesce(F.col("present"), F.lit(0)).cast("bigint")
    return out.select(
        "form_id", "language_pos", "language_title", b.alias("base"), m.alias("matched"),
        (b - m).alias("missing"), (p - m).alias("extra"),
    )


def submission_completeness(answered: DataFrame, form_ids: DataFrame, questions: DataFrame) -> DataFrame:
    """Share of its form's first-language questions each submission answered (non-blank).

    One row per submission joined to one row per form holding the form's
    first-language question ids; the answered count is an array intersection.
    """
    first = (
        questions.where((F.col("language_pos") == 0) & F.col("question_id").isNotNull())
        .groupBy("form_id")
        .agg(F.collect_set("question_id").alias("_ids"))
    )
    per_form = form_ids.join(first, "form_id", "left").select(
        F.col("form_id").alias("formUniqueId"), F.coalesce("_ids", F.array().cast("array<string>")).alias("_ids")
    )
    out = answered.join(per_form, "formUniqueId", "left")
    fq = F.size("_ids")
    done = F.when(F.col("_ids").isNull(), F.lit(0)).otherwise(F.size(F.array_intersect("_ids", "answered")))
    return out.select(
        "submission_id",
        F.when(F.col("_ids").isNotNull(), fq).cast("int").alias("form_questions"),
        done.cast("int").alias("answered"),
        F.when(F.col("_ids").isNotNull() & (fq > 0), done / fq).alias("completeness"),
    )


def answers_with_question_labels(answers: DataFrame, questions: DataFrame, languages: DataFrame) -> DataFrame:
    """Every final answer with the label and type of its question, in the submission's language if possible.

    One join: the form side is reduced to one row per (form, question id)
    holding that question's rows of every language.
    """
    titled = questions.join(
        languages.select("form_id", "language_pos", "language_title"), ["form_id", "language_pos"], "left"
    )
    per_question = titled.where(F.col("question_id").isNotNull()).groupBy("form_id", "question_id").agg(
        F.array_sort(
            F.collect_list(F.struct("language_pos", "question_pos", "language_title", "label", "input_type"))
        ).alias("_rows")
    )
    joined = answers.join(
        per_question.withColumnRenamed("form_id", "formUniqueId"), ["formUniqueId", "question_id"], "left"
    )
    in_language = F.filter("_rows", lambda r: r.getField("language_title") == F.col("language"))
    first_language = F.filter("_rows", lambda r: r.getField("language_pos") == 0)
    chosen = F.coalesce(F.get(in_language, 0), F.get(first_language, 0))
    return joined.select(
        "submission_id", "question_pos", "answer_pos", "question_id", "value",
        chosen.getField("label").alias("question_label"), chosen.getField("input_type").alias("form_input_type"),
    )


def skip_logic_violations(parsed: DataFrame, parents: DataFrame, questions: DataFrame) -> DataFrame:
    """Answered questions that the form's skip logic should have kept hidden.

    A question with 'show' rules is visible when the submission gave a rule's
    value, in any of an answer's texts, to a question at the rule's order. Rules
    whose order no question has are ignored. Texts are compared without case and
    surrounding white space. Each form's rules are one small array, so the check
    joins one row per submission with one row per form.
    """
    shown = parents.where((F.col("language_pos") == 0) & (C.normalise_value("type") == "show") & F.col("question_id").isNotNull())
    shown = shown.select("form_id", "order", "question_id", C.normalise_value("value").alias("text")).where("text IS NOT NULL")
    controls = questions.where((F.col("language_pos") == 0) & F.col("question_id").isNotNull())
    controls = controls.select("form_id", "order", F.col("question_id").alias("id"))
    rules = (
        shown.join(controls, ["form_id", "order"])
        .groupBy("form_id", "question_id").agg(F.collect_set(F.struct("id", "text")).alias("conditions"))
        .groupBy("form_id").agg(F.collect_list(F.struct("question_id", "conditions")).alias("_rules"))
    )
    answered = F.filter("s.question", lambda q: q["answer"].isNotNull() & q["_id"]["$oid"].isNotNull())
    texts = lambda a: F.array(a["value"], a["textValue"], a["label"])
    given = F.flatten(F.transform(answered, lambda q: F.transform(
        F.flatten(F.transform(q["answer"], texts)), lambda t: F.struct(q["_id"]["$oid"].alias("id"), C.normalise_value(t).alias("text"))
    )))
    filled = F.transform(F.filter(answered, lambda q: F.exists(q["answer"], lambda a: C.non_blank(a["value"]))), lambda q: q["_id"]["$oid"])
    subs = parsed.select("submission_id", C.oid("s.formUiniqueId").alias("form_id"), given.alias("_given"), filled.alias("_filled"))
    hidden = F.filter("_rules", lambda r: F.array_contains("_filled", r["question_id"]) & ~F.arrays_overlap(r["conditions"], "_given"))
    return subs.join(rules, "form_id").select("submission_id", F.explode(hidden).alias("r"), "form_id").select(
        "submission_id", "r.question_id", F.col("form_id").alias("form_unique_id")
    )
