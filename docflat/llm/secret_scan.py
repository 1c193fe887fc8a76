"""Credentials in texts, told apart from copied examples by who holds them.

Patterns find candidate values. Across the corpus each value is counted by the
distinct owners and repositories that hold it: a value that many owners hold is
an example everyone copies, a value of few owners looks like a live credential.
All work uses Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.llm.shared import RUN, checkpointed, rekeyed, running, with_value

# Kinds of spans in their order: a value assigned to a telling name, an access key
# id, a long hexadecimal string, and any other long value of letters and digits.
KINDS = ("assign", "access", "hex", "value")
PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "value": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+_-]{24,}(?![A-Za-z0-9+/_-])",
}
#: Shortest assigned value that counts.
LEAST_ASSIGNED = 12
#: A value that this many owners hold is a copied example.
COPIED_OWNERS = 3


def matches(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of a kind with code-point positions.

    The text between matches comes from splitting at the same pattern, so the
    positions are running sums of lengths.
    """
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(2)) if kind == "assign" else found
    between = F.split(text, PATTERNS[kind], -1)
    pieces = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("match"), values.alias("value"))
    def step(at: Column, piece: Column) -> Column:
        start = at + F.char_length(piece["gap"])
        end = start + F.char_length(piece["match"])
        own = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("state"), F.array(own).alias("out"))

    nothing = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    spans = F.when(F.regexp_like(text, pattern), running(pieces, F.lit(0), nothing, step)).otherwise(nothing)
    return F.filter(spans, lambda s: F.char_length(s["value"]) >= LEAST_ASSIGNED) if kind == "assign" else spans


def _outside(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, which may overlap each other.

    Both are met in order of their starts, with the farthest end of the others so far;
    then backwards, with the nearest start of the others to come.
    """
    mark = lambda own: lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s.alias("span"))
    both = F.array_sort(F.concat(F.transform(others, mark(False)), F.transform(spans, mark(True))))
    kind = "array<struct<start:int,own:boolean,span:struct<start:int,kind:int,end:int,value:bigint>>>"

    def forwards(reached: Column, m: Column) -> Column:
        kept = F.filter(F.array(m), lambda x: ~x["own"] | (x["start"] >= reached))
        return F.struct(F.when(m["own"], reached).otherwise(F.greatest(reached, m["span"]["end"])).alias("state"), kept.alias("out"))

    def backwards(nearest: Column, m: Column) -> Column:
        kept = F.filter(F.array(m), lambda x: x["own"] & (x["span"]["end"] <= nearest))
        return F.struct(F.when(m["own"], nearest).otherwise(m["start"]).alias("state"), kept.alias("out"))

    nothing = F.array().cast(kind)
    free = running(F.reverse(running(both, F.lit(0), nothing, forwards)), F.lit(2**31 - 1), nothing, backwards)
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), F.transform(free, lambda m: m["span"])).otherwise(spans)


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(
        F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    ), ",")


def find_secrets(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repository_col: str = "doc_id"
) -> DataFrame:
    """All credential spans of every row, with what the corpus says about them.

    Returns ``id_col``, ``text_key`` (a hash of id and text), ``base`` (spans of
    the first three kinds), ``added`` (long values outside them that fewer than
    COPIED_OWNERS owners hold), ``n_copied`` (base spans whose value is a copied
    example) and ``n_owned`` (spans that look live). Spans are structs of start,
    kind, end and a hash of the value. Null texts count as empty; null owners
    count as one owner.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"], F.xxhash64(s["value"]).alias("value")))
    base = F.concat(*(matches(text, kind) for kind in KINDS[:3]))
    scanned = df.select(
        F.col(id_col), F.xxhash64(F.col(id_col), text).alias("text_key"), F.xxhash64(F.col(owner_col)).alias("_owner"),
        F.xxhash64(F.col(repository_col)).alias("_repository"), hashed(base).alias("base"), hashed(matches(text, "value")).alias("_other"),
    )
    scanned = checkpointed(scanned.withColumn("_other", _outside(F.col("_other"), F.col("base"))))
    spans = scanned.select("text_key", "_owner", "_repository", F.explode(F.concat("base", "_other")).alias("span"))
    held = spans.select(F.col("span.value").alias("value"), "_owner", "_repository").distinct()
    held = held.groupBy("value", "_owner").agg(F.count("*").alias("repositories"))
    held = held.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = spans.select("text_key", "span", F.col("span.value").alias("value")).distinct().join(rekeyed(held, "value"), "value")
    owned = F.col("owners") < COPIED_OWNERS
    is_base = F.col("span.kind") < 3
    by_text = judged.groupBy("text_key").agg(
        F.collect_list(F.when(owned & ~is_base, F.col("span"))).alias("added"),
        F.count_if(~owned & is_base).alias("n_copied"), F.count_if(owned).alias("n_owned"),
    )
    nothing = F.array().cast(scanned.schema["base"].dataType)
    return scanned.join(by_text, "text_key", "left").select(
        id_col, "text_key", "base", F.coalesce("added", nothing).alias("added"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"), F.coalesce("n_owned", F.lit(0)).alias("n_owned"),
    )


def span_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document: spans by kind, a digest of the base spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")
    return found.select(
        id_col, *map(count, KINDS[:3]), F.sha2(_written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _written(F.concat("base", "added")).alias("spans"), "n_copied", "n_owned",
    )


def redact(df: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The same rows with every found span replaced by a mark; spans that touch get one."""
    spans = found.select("text_key", F.array_sort(F.concat("base", "added")).alias("_spans")).where(F.size("_spans") > 0)
    spans = spans.dropDuplicates(["text_key"])
    text = F.col(text_col)
    keyed = df.withColumn("text_key", F.xxhash64(F.col(id_col), F.coalesce(text, F.lit(""))))

    def step(at: Column, span: Column) -> Column:
        apart = (span["start"] > at) | (at == 0)
        gap = F.struct(at.alias("from"), span["start"].alias("to"))
        return F.struct(F.greatest(at, span["end"]).alias("state"), F.filter(F.array(gap), lambda _: apart).alias("out"))

    between = running(F.col("_spans"), F.lit(0), F.array().cast("array<struct<from:int,to:int>>"), step)

    def texts(gaps: Column) -> Column:
        """The text of each gap, cut out of the part of the text that holds them all."""
        first = gaps[0]["from"]
        part = F.substring(text, first + 1, F.element_at(gaps, -1)["to"] - first)
        return with_value(part, lambda p: F.transform(gaps, lambda g: F.substring(p, g["from"] - first + 1, g["to"] - g["from"])))

    blocks = lambda gaps: F.transform(F.sequence(F.lit(0), F.floor((F.size(gaps) - 1) / RUN).cast("int")), lambda b: with_value(
        F.slice(gaps, b * RUN + 1, F.lit(RUN)), texts
    ))
    rest = F.substring(text, F.array_max("_spans.end") + 1, F.char_length(text))
    cut = F.array_join(F.concat(F.flatten(with_value(between, blocks)), F.array(rest)), mark)
    joined = keyed.join(rekeyed(spans, "text_key").hint("shuffle_hash"), "text_key", "left")
    return joined.withColumn(text_col, F.when(F.col("_spans").isNull(), text).otherwise(cut)).select(*df.columns)
