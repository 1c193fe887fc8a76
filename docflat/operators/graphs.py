"""Link structure: skip-logic between questions, dynamic-option dependencies
between forms, parent chains and reference clusters between submissions.

All graph work is iterative DataFrame joins: breadth-first expansion for
shortest chain lengths, pointer jumping for chain roots and min-label
propagation with shortcuts for connected components. Intermediate results
are checkpointed every round so the plan stays short however many rounds a
graph needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rounds of a closure after which its found pairs are written together again.
MERGE_ROUNDS = 16


def _cut(df: DataFrame) -> DataFrame:
    """Materialise and cut lineage with a reliable checkpoint."""
    return df.checkpoint(eager=True)


def skip_logic_edges(children: DataFrame, questions: DataFrame) -> DataFrame:
    """Each child rule resolved to the question of the same form language with its order."""
    targets = questions.where(F.col("order").isNotNull()).groupBy("form_id", "language_pos", "order").agg(
        F.min_by(F.struct("question_pos", "question_id"), F.col("question_pos")).alias("_t")
    )
    rules = children.where(F.col("child_pos").isNotNull())
    joined = rules.join(targets, ["form_id", "language_pos", "order"], "left")
    return joined.select(
        "form_id", "language_pos", "question_pos", "child_pos",
        F.col("question_id").alias("from_question_id"),
        F.col("_t.question_id").alias("to_question_id"),
        F.col("_t.question_pos").alias("to_question_pos"),
        "type", "value",
    )


def transitive_closure(edges: DataFrame, groups: Sequence[str], src: str, dst: str) -> DataFrame:
    """Every pair (src, dst) joined by a chain of edges inside a group, with the fewest edges.

    Breadth-first: round ``k`` extends the pairs first reached in round
    ``k - 1`` by one edge and keeps the pairs not reached before, so each
    pair's first round is its shortest chain. A node on a cycle reaches
    itself. Rounds stop when no new pair appears. A round writes its new pairs
    only; all found ones are merged every MERGE_ROUNDS rounds, so that long
    chains do not make long plans.
    """
    keys = list(groups)
    e = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        *keys, F.col(src).alias("_a"), F.col(dst).alias("_b")
    ).distinct()
    e = _cut(e)
    reached = _cut(e.select(*keys, F.col("_a").alias("_from"), F.col("_b").alias("_to"), F.lit(1).alias("steps")))
    frontier = reached
    step = 1
    hop = e.select(*[F.col(k).alias(f"_e_{k}") for k in keys], "_a", "_b")
    while not frontier.isEmpty():
        step += 1
        cond = [frontier["_to"] == hop["_a"]] + [frontier[k].eqNullSafe(hop[f"_e_{k}"]) for k in keys]
        extended = frontier.join(hop, cond).select(*keys, "_from", F.col("_b").alias("_to")).distinct()
        new = extended.join(reached, [*keys, "_from", "_to"], "left_anti").withColumn("steps", F.lit(step))
        new = _cut(new)
        reached = reached.unionByName(new)
        if step % MERGE_ROUNDS == 0:
            reached = _cut(reached)
        frontier = new
    return reached


def skip_logic_reachability(edges: DataFrame) -> DataFrame:
    """Every question a skip-logic chain can lead to, with the shortest chain length."""
    closure = transitive_closure(
        edges.where(F.col("to_question_pos").isNotNull()), ["form_id", "language_pos"], "question_pos", "to_question_pos"
    )
    return closure.select(
        "form_id", "language_pos", F.col("_from").alias("from_pos"), F.col("_to").alias("to_pos"),
        F.col("steps").cast("int").alias("steps"),
    )


def skip_logic_cycles(reach: DataFrame) -> DataFrame:
    """Questions that reach themselves, with the shortest loop through them."""
    return reach.where(F.col("from_pos") == F.col("to_pos")).select(
        "form_id", "language_pos", F.col("from_pos").alias("question_pos"), F.col("steps").alias("cycle_length")
    )


def dynamic_option_dependencies(forms_meta: DataFrame, get_options: DataFrame, create_options: DataFrame) -> DataFrame:
    """Forms (by number) each form draws dynamic choices from, directly or through others."""
    numbers = forms_meta.select("form_id", F.col("formId").alias("_n"))
    targets = get_options.select("form_id", F.col("formId").alias("_t")).unionByName(
        create_options.select("form_id", F.col("form_ref_id").alias("_t"))
    )
    edges = numbers.join(targets, "form_id").select(F.col("_n").alias("a"), F.col("_t").alias("b"))
    closure = transitive_closure(edges, [], "a", "b")
    known = numbers.where(F.col("_n").isNotNull()).select(F.col("_n").alias("_to"), F.lit(True).alias("_exists")).distinct()
    out = closure.join(known, "_to", "left")
    return out.select(
        F.col("_from").cast("int").alias("form_number"), F.col("_to").cast("int").alias("depends_on"),
        F.col("steps").cast("int").alias("depth"), F.coalesce("_exists", F.lit(False)).alias("depends_on_exists"),
    )


def response_tree_roots(meta: DataFrame) -> DataFrame:
    """Top of every submission's chain of parent responses, by pointer jumping.

    Each round replaces a pointer by its target's pointer, doubling the
    distance covered, so a chain of length d resolves in about log2(d)
    rounds. A pointer still open after covering more links than there are
    submissions runs into a loop, and gets a null root and depth.
    """
    ids = meta.select("submission_id", "parentResponseId")
    known = ids.select(F.col("submission_id").alias("_p"))
    parent = ids.join(known, ids["parentResponseId"] == known["_p"], "left").select(
        "submission_id",
        F.when(F.col("_p").isNotNull() & (F.col("_p") != F.col("submission_id")), F.col("_p")).alias("ptr"),
    )
    state = _cut(
        parent.select(
            "submission_id",
            F.when(F.col("ptr").isNull(), F.col("submission_id")).alias("root"),
            "ptr",
            F.when(F.col("ptr").isNull(), 0).otherwise(1).cast("bigint").alias("dist"),
        )
    )
    total = state.count()
    covered = 1
    while covered <= total and not state.where(F.col("root").isNull()).isEmpty():
        target = state.select(
            F.col("submission_id").alias("_t"), F.col("root").alias("_troot"), F.col("ptr").alias("_tptr"),
            F.col("dist").alias("_tdist"),
        )
        stepped = state.join(target, state["ptr"] == target["_t"], "left").select(
            "submission_id",
            F.coalesce("root", "_troot").alias("root"),
            F.when(F.col("root").isNull() & F.col("_troot").isNull(), F.col("_tptr")).alias("ptr"),
            F.when(F.col("root").isNull(), F.col("dist") + F.col("_tdist")).otherwise(F.col("dist")).alias("dist"),
        )
        state = _cut(stepped)
        covered *= 2
    return state.select(
        "submission_id", "root",
        F.when(F.col("root").isNotNull(), F.col("dist")).cast("int").alias("depth"),
    ).withColumnRenamed("root", "root_id")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of every node's connected component (undirected edges).

    Min-label propagation with shortcutting: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label. Rounds stop when no label changes.
    """
    both = edges.select(F.col("a"), F.col("b")).unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = _cut(both.where("a IS NOT NULL AND b IS NOT NULL AND a != b").distinct())
    labels = _cut(nodes.select(F.col("node"), F.col("node").alias("label")))
    while True:
        from_neighbours = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(
            F.min("label").alias("_nl")
        )
        stepped = labels.join(from_neighbours.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("_nl", "label")).alias("label")
        )
        hop = stepped.select(F.col("node").alias("_l"), F.col("label").alias("_ll"))
        shortcut = stepped.join(hop, stepped["label"] == hop["_l"], "left").select(
            "node", F.least("label", F.coalesce("_ll", "label")).alias("label")
        )
        shortcut = _cut(shortcut)
        changed = shortcut.join(labels.withColumnRenamed("label", "_old"), "node").where(F.col("label") != F.col("_old"))
        labels = shortcut
        if changed.isEmpty():
            return labels


def reference_components(meta: DataFrame, references: DataFrame) -> DataFrame:
    """Clusters of current submissions linked by references or parent links."""
    nodes = meta.select(F.col("submission_id").alias("node"))
    links = references.select(F.col("submission_id").alias("a"), F.col("responseId").alias("b")).unionByName(
        meta.select(F.col("submission_id").alias("a"), F.col("parentResponseId").alias("b"))
    )
    known = nodes.select(F.col("node").alias("b"))
    edges = links.join(known, "b", "left_semi")
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("submission_id"), F.col("label").alias("component_id"), "component_size"
    )
