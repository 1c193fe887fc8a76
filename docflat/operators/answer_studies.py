"""What the answers to form questions look like, and how they go together.

Values are compared without white space around them and with their case; null and
blank ones are left out. A question that gets a third of all answers is never gathered: counts of
its values are formed in every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docflat.functions import columns as C
from docflat.operators.quality import defining_questions
from docflat.operators.stats import lower_quantiles
from docflat.operators.unnest import unnest_inner


def _given(answers: DataFrame) -> DataFrame:
    """Answers with a value, under the form's id."""
    value = C.stripped("value")
    return answers.where(C.non_blank("value") & F.col("question_id").isNotNull()).withColumns({"value": value, "form_id": F.col("formUniqueId")})


def form_codebook(answers: DataFrame, meta: DataFrame, questions: DataFrame, options: DataFrame) -> DataFrame:
    """Every first-language question of every form with its choices and the answers it received.

    ``answers`` are final answers with their submission's form, ``meta`` has a row
    per submission. Questions with equal ids share their answers.
    """
    keys = ["form_id", "question_id"]
    given = _given(answers).select(*keys, "submission_id", "value")
    counts = given.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    number = C.parse_number("value")
    values = counts.groupBy(*keys).agg(
        F.count("*").alias("distinct_values"), F.sum(F.when(number.isNotNull(), F.col("n"))).alias("numbers"),
        F.min(number).alias("min_number"), F.max(number).alias("max_number"), F.sum(number * F.col("n")).alias("total"),
    )
    medians = lower_quantiles(given.withColumn("number", number), keys, "number", {"median_number": 0.5})
    answered = given.select(*keys, "submission_id").distinct().groupBy(*keys).agg(F.count("*").alias("answered"))
    submissions = meta.groupBy(F.col("formUniqueId").alias("form_id")).agg(F.count("*").alias("submissions"))

    first = questions.where("language_pos = 0").select("form_id", "question_pos", "question_id", "label", "input_type")
    offered = options.where("language_pos = 0 AND option_pos IS NOT NULL").select("form_id", "question_pos", "option_pos", "shortKey", "name")
    choices = (
        offered.join(first.select("form_id", "question_pos", "question_id"), ["form_id", "question_pos"])
        .withColumnRenamed("shortKey", "value").join(counts, [*keys, "value"], "left")
        .groupBy("form_id", "question_pos").agg(F.sort_array(F.collect_list(F.struct(
            "option_pos", F.col("value").alias("code"), "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("answers")
        ))).alias("choices"))
    )
    choice = "array<struct<code:string,name:string,answers:bigint>>"
    listed = F.transform("choices", lambda c: F.struct(c["code"].alias("code"), c["name"].alias("name"), c["answers"].alias("answers")))
    found = first.join(values, keys, "left").join(medians, keys, "left").join(answered, keys, "left")
    found = found.join(submissions, "form_id", "left").join(choices, ["form_id", "question_pos"], "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return found.select(
        "form_id", "question_pos", "question_id", "label", "input_type", *map(count, ("submissions", "answered", "distinct_values", "numbers")),
        "min_number", "max_number", (F.col("total") / F.col("numbers")).alias("mean_number"), "median_number",
        F.coalesce(listed, F.array().cast(choice)).alias("choices"),
    )


def dynamic_choice_lists(sources: DataFrame, mappings: DataFrame, parsed: DataFrame) -> DataFrame:
    """The values that forms offer as choices because other forms' submissions gave them.

    ``sources`` and ``mappings`` are the forms' dynamic options, ``parsed`` holds the typed
    submissions. One row per mapping and value, with the submissions that give it.
    A submission's form, questions and answers come from the same document, so none of them are joined.
    """
    wanted = mappings.join(sources.select("form_id", "option_pos", F.col("formId").alias("source_form")), ["form_id", "option_pos"]).select(
        "form_id", "option_pos", "mapping_pos", "source_form", F.col("toOrder").alias("to_order"), C.order_int("fromOrder").alias("order")
    ).where("order IS NOT NULL AND source_form IS NOT NULL")
    questions = unnest_inner(parsed, "s.question", "question_pos", "q", keep=["submission_id", F.col("s.formId").alias("source_form")])
    ordered = questions.select("submission_id", "source_form", C.order_int("q.order").alias("order"), F.col("q.answer").alias("answer"))
    asked = ordered.join(wanted.select("source_form", "order").distinct(), ["source_form", "order"], "left_semi")
    text = F.coalesce("a.value", "a.textValue")
    offered = (
        unnest_inner(asked, "answer", "answer_pos", "a", keep=["source_form", "order", "submission_id"]).where(C.non_blank(text))
        .select("source_form", "order", C.stripped(text).alias("value"), "submission_id").distinct()
        .groupBy("source_form", "order", "value").agg(F.count("*").alias("submissions"))
    )
    return wanted.join(offered, ["source_form", "order"]).select(
        "form_id", "option_pos", "mapping_pos", "source_form", "to_order", "value", "submissions"
    )


def surveyor_answer_deviation(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """How far each surveyor's answers to a choice question differ from everyone else's.

    ``answers`` carry their submission's ``loginId``. The distance is half the sum of the
    differences between the shares of each value: 0 for equal shares, 1 if no
    value is shared. Values that a surveyor never gave are summed up through the
    question's totals, so no surveyor meets every value.
    """
    choices = defining_questions(questions).where(F.col("input_type").isin("radio", "checkbox", "dropdown"))
    keys = ["form_id", "question_id"]
    given = _given(answers).join(choices.select(*keys), keys, "left_semi")
    own = given.groupBy(*keys, "loginId", "value").agg(F.count("*").alias("own"))
    per_value = own.groupBy(*keys, "value").agg(F.sum("own").alias("all"))
    per_question = per_value.groupBy(*keys).agg(F.sum("all").alias("total"))
    per_login = own.where("loginId IS NOT NULL").groupBy(*keys, "loginId").agg(F.sum("own").alias("answers"))
    rows = own.join(per_login, [*keys, "loginId"]).join(per_value, [*keys, "value"]).join(per_question, keys)
    rest, others = F.col("all") - F.col("own"), F.col("total") - F.col("answers")
    sums = rows.where(others > 0).groupBy(*keys, "loginId", "answers", others.alias("other_answers")).agg(
        F.sum(F.abs(F.col("own") / F.col("answers") - rest / others)).alias("given"), F.sum(rest).alias("shared")
    )
    never_given = (F.col("other_answers") - F.col("shared")) / F.col("other_answers")
    return sums.select(
        F.col("form_id").alias("form_unique_id"), "question_id", F.col("loginId").alias("login_id"), "answers", "other_answers",
        ((F.col("given") + never_given) / 2).alias("distance"),
    )


def question_associations(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """How strongly the answers to two single-choice questions of a form go together (Cramér's V).

    A submission that gives several values to a question has no choice for it. Each
    form's pairs of questions are counted within the submissions, then as tables of
    values, which stay small however many submissions a form has.
    """
    single = questions.where("language_pos = 0 AND question_id IS NOT NULL").where(F.col("input_type").isin("radio", "dropdown"))
    keys = ["form_id", "question_id"]
    chosen = _given(answers).join(single.select(*keys).distinct(), keys, "left_semi").groupBy("submission_id", *keys).agg(
        F.min("value").alias("value"), F.max("value").alias("_last")
    ).where("value = _last")
    choices = chosen.groupBy("submission_id", "form_id").agg(F.sort_array(F.collect_list(F.struct("question_id", "value"))).alias("c"))
    pairs = choices.select("form_id", F.posexplode("c").alias("i", "a"), "c").select(
        "form_id", "a", F.explode(F.slice("c", F.col("i") + 2, F.size("c"))).alias("b")
    )
    pair = ["form_id", "question_a", "question_b"]
    cells = pairs.groupBy(
        "form_id", F.col("a.question_id").alias("question_a"), F.col("b.question_id").alias("question_b"), F.col("a.value").alias("r"), F.col("b.value").alias("c")
    ).agg(F.count("*").alias("n"))
    total = lambda *by: F.sum("n").over(Window.partitionBy(*pair, *by))
    cells = cells.withColumns({"expected": total("r") * total("c"), "all": total()})
    # In whole numbers, so that independent answers give exactly 0. Pairs of values that never meet count by what is expected of them.
    apart = F.col("n") * F.col("all") - F.col("expected")
    sums = cells.groupBy(*pair, "all").agg(
        F.sum("n").alias("submissions"), F.sum(apart.cast("double") * apart / F.col("expected")).alias("met"),
        F.sum("expected").alias("expected"), F.least(F.count_distinct("r"), F.count_distinct("c")).alias("least"),
    )
    square = F.col("all") * F.col("all")
    share = (F.col("met") + square - F.col("expected")) / square
    association = F.when(F.col("least") > 1, F.sqrt(share / (F.col("least") - 1)))
    return sums.select(*pair, "submissions", association.alias("association"))
