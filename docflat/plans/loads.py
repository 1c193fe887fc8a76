"""Batch loads: full, incremental and single-document runs of the 16 form
or 6 submission tables.

Every run follows the same steps:

1. parse and classify every export line in one pass; rejected lines go to
   ``<target>/_errors``;
2. choose the documents to load (all current ones, the changed ones, or one
   id) and keep their typed documents, so every table is built from one
   materialised, columnar input;
3. write each table's rows for the chosen documents, the header table
   (``form_meta`` / ``submission_meta``) last; any write error fails the run;
4. record the loaded documents and commit the run.

See :mod:`docflat.sinks.tables` for how reloaded documents replace their old
rows without deleting anything.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.config import Collection, collection_for, fresh_dir, work_dir
from docflat.operators import errors, forms, incremental, submissions, versions
from docflat.plans.typed_store import staged, with_chosen
from docflat.sinks import commits, tables
from docflat.sinks.erased import erased_ids, without_documents, without_errors
from docflat.sources import exports

MANIFEST_SCHEMA = "destination_table string, rows_written bigint, status string"
# Table writes of one run submitted to Spark at the same time.
WRITE_THREADS = 8


def table_names(collection: Collection) -> tuple[str, ...]:
    """Destination tables of a collection in write order: the header table last."""
    names = forms.FORM_TABLES if collection.code == "f" else submissions.SUBMISSION_TABLES
    header = names[0]
    return tuple(n for n in names if n != header) + (header,)


def document_key(collection: Collection) -> str:
    return "form_id" if collection.code == "f" else "submission_id"


def parse(current: DataFrame, collection: Collection) -> DataFrame:
    """Typed nested documents of current lines, with their envelope columns carried."""
    carry = ("doc_id", "version", "line_no", "exported_at")
    if collection.code == "f":
        return forms.parse_forms(current, carry)
    return submissions.parse_submissions(current, carry)


def build_table(parsed: DataFrame, collection: Collection, name: str) -> DataFrame:
    return (forms.BUILDERS if collection.code == "f" else submissions.BUILDERS)[name](parsed)


def build_from_parsed(parsed: DataFrame, collection: Collection) -> dict[str, DataFrame]:
    return {name: build_table(parsed, collection, name) for name in table_names(collection)}


def table_schema(spark: SparkSession, collection: Collection, name: str):
    """Output schema of a table, taken from its plan over an empty input."""
    empty = spark.createDataFrame([], "doc_id string, version timestamp, line_no bigint, exported_at timestamp, raw_json string")
    return build_table(parse(empty, collection), collection, name).schema


def quarantine(staged: DataFrame, target: str, run_id: str) -> None:
    """Append the rejected ones of classified lines, with reasons, to the error table."""
    rejected = staged.where("rejected").select(*errors.ERROR_COLUMNS, "batch_no")
    rejected = without_errors(rejected, erased_ids(staged.sparkSession, target))
    tables.write_rows(rejected, target, tables.ERRORS, run_id)


def chosen_documents(staged: DataFrame, chosen: DataFrame) -> DataFrame:
    """The staged lines whose number ``row`` was chosen, with their typed documents."""
    return with_chosen(staged, chosen).where("chosen").drop("chosen")


def latest_by_text(staged: DataFrame) -> DataFrame:
    """The number ``row`` of every document's valid line with the greatest version, then the greatest text.

    Only lines that share their document's greatest version with another one have their texts compared;
    all other texts stay where they are. The numbers are kept in the work folder.
    """
    lines = staged.where("valid").select("doc_id", "version", "row")
    counted = lines.groupBy("doc_id", "version").agg(F.count("*").alias("n"), F.max("row").alias("row"))
    best = counted.groupBy("doc_id").agg(F.max_by(F.struct("version", "n", "row"), F.struct("version")).alias("b")).select("doc_id", "b.*")
    shared = best.where("n > 1").select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
    tied = lines.join(shared, (F.col("doc_id") == F.col("_id")) & F.col("version").eqNullSafe(F.col("_version")), "left_semi")
    greatest = chosen_documents(staged, tied).groupBy("doc_id").agg(F.max_by("row", F.struct("raw_json", "row")).alias("row"))
    path = fresh_dir(staged.sparkSession, "latest-rows")
    best.where("n = 1").select("row").union(greatest.select("row")).write.parquet(path)
    return staged.sparkSession.read.parquet(path)


def load_documents(
    chosen: DataFrame,
    collection: Collection,
    target: str,
    run_id: str,
    jdbc: tables.Jdbc | None = None,
    origin: str | None = None,
    after: int | None = None,
    copy: bool = True,
) -> DataFrame:
    """Write all tables of the chosen current lines and commit the run.

    The lines hold their typed documents, or texts that are parsed once here. Documents
    that were erased from the target are left out. See
    :func:`docflat.sinks.tables.commit_run` for ``origin`` and ``after``. Pass ``copy``
    false for typed documents that lie among few others: every table then reads them
    where they are. Returns
    the manifest: one row per destination table with the number of rows written
    and status 'ok'. Empty tables are written too.
    """
    spark = chosen.sparkSession
    chosen = without_documents(chosen, erased_ids(spark, target), collection.name)
    parsed = parse(chosen, collection)
    if copy:
        # Every table reads columns of the same typed documents instead of parsing JSON text again.
        documents = fresh_dir(spark, "load-documents")
        parsed.write.parquet(documents)
        parsed = spark.read.parquet(documents)
    built = build_from_parsed(parsed, collection)
    names = table_names(collection)
    children, header = names[:-1], names[-1]
    # The child tables are independent jobs over the same materialised input;
    # submitting them together keeps the cluster busy while small tables
    # finish. The header table is written only after all of them succeeded.
    with ThreadPoolExecutor(max_workers=min(len(children), WRITE_THREADS)) as pool:
        futures = {n: pool.submit(tables.write_rows, built[n], target, n, run_id, jdbc) for n in children}
        receipts = [(n, futures[n].result(), "ok") for n in children]
    receipts.append((header, tables.write_rows(built[header], target, header, run_id, jdbc), "ok"))
    loaded = parsed.select(
        F.lit(collection.name).alias("collection"), F.col(document_key(collection)).alias("doc_id"), "version", "line_no", "exported_at"
    )
    tables.commit_run(loaded, target, run_id, origin, after, jdbc)
    order = {n: i for i, n in enumerate(forms.FORM_TABLES + submissions.SUBMISSION_TABLES)}
    receipts.sort(key=lambda r: order[r[0]])
    return spark.createDataFrame(receipts, MANIFEST_SCHEMA)


def full_load(
    spark: SparkSession, root: str, collection: Collection, target: str, jdbc: tables.Jdbc | None = None
) -> DataFrame:
    """Load every current document of a collection; bad lines go to the error table."""
    return load_lines(exports.read_export(spark, root, collection), collection, target, jdbc)


def load_lines(lines: DataFrame, collection: Collection, target: str, jdbc: tables.Jdbc | None = None) -> DataFrame:
    """Load the current document of every valid id among export lines."""
    run_id = tables.new_run_id()
    read = staged(lines, collection, texts=False)
    quarantine(read, target, run_id)
    current = versions.latest_per_document(read, ("row",))
    return load_documents(chosen_documents(read, current), collection, target, run_id, jdbc)


def load_json_lines(
    spark: SparkSession, path: str, collection: Collection, target: str, jdbc: tables.Jdbc | None = None
) -> DataFrame:
    """Load a collection from plain JSON Lines files, which carry documents only.

    Of a document's lines the greatest version wins, then the greatest text, so the
    order of lines and files does not matter. Bad lines go to the error table. Returns
    the winning lines: ``collection, doc_id, version, raw_json``.
    """
    run_id = tables.new_run_id()
    read = staged(exports.read_json_lines(spark, path, collection), collection)
    quarantine(read, target, run_id)
    current = chosen_documents(read, latest_by_text(read))
    load_documents(current, collection, target, run_id, jdbc)
    return current.select(F.lit(collection.name).alias("collection"), "doc_id", "version", "raw_json")


def incremental_load(
    spark: SparkSession,
    root: str,
    collection: Collection,
    load_state: DataFrame,
    target: str,
    run_time: dt.datetime | None = None,
    jdbc: tables.Jdbc | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load only new or changed documents and record their versions.

    Returns ``(actions, manifest)``: one row per current document with its
    action ('new', 'changed' or 'unchanged') and version, and the receipts.
    The merged load state is written to ``<target>/load_state`` and the run's line
    counts to ``<target>/_run_summary``; both count once the run has committed. If
    another run loaded newer versions meanwhile, the load fails and can be run again.
    """
    lines = exports.read_export(spark, root, collection)
    return incremental_load_lines(lines, collection, load_state, target, run_time, jdbc)


def incremental_load_lines(
    lines: DataFrame,
    collection: Collection,
    load_state: DataFrame,
    target: str,
    run_time: dt.datetime | None = None,
    jdbc: tables.Jdbc | None = None,
) -> tuple[DataFrame, DataFrame]:
    """:func:`incremental_load` over a DataFrame of export lines."""
    spark, run_id = lines.sparkSession, tables.new_run_id()
    known = commits.history(spark, target)
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    read = staged(lines, collection, texts=False)
    quarantine(read, target, run_id)
    current = versions.latest_per_document(read, ("version", "line_no", "row"))
    documents = fresh_dir(spark, "load-actions")
    incremental.classify_documents(current, load_state, collection).write.parquet(documents)
    classified = spark.read.parquet(documents)
    chosen = classified.where("chosen")
    merged = incremental.merge_load_state(load_state, chosen.select("doc_id", F.lit(collection.label).alias("source"), "version"), run_time)
    merged.write.mode("errorifexists").parquet(f"{target}/{tables.LOAD_STATE}/{tables.RUN_COLUMN}={run_id}")
    summary = incremental.run_summary(read.select("collection", F.col("row").alias("line_no"), "rejected"), chosen.select(
        "collection", F.col("row").alias("line_no")))
    summary.write.mode("errorifexists").parquet(f"{target}/{tables.RUN_SUMMARY}/{tables.RUN_COLUMN}={run_id}")
    manifest = load_documents(
        chosen_documents(read, chosen), collection, target, run_id, jdbc, after=known[-1].number if known else 0
    )
    return classified.select("doc_id", "action", "version"), manifest


def latest_load_state(spark: SparkSession, target: str) -> DataFrame:
    """The load state that the last committed incremental run wrote into a target."""
    states = spark.read.parquet(f"{target}/{tables.LOAD_STATE}")
    runs = states.select(tables.RUN_COLUMN).distinct().join(tables.all_commits(spark, target), tables.RUN_COLUMN)
    last = runs.agg(F.max_by(tables.RUN_COLUMN, "number")).first()[0]
    return states.where(F.col(tables.RUN_COLUMN) == last).drop(tables.RUN_COLUMN)


def load_single_document(
    spark: SparkSession, root: str, code: str, doc_id: str, target: str, jdbc: tables.Jdbc | None = None
) -> DataFrame:
    """Rebuild one document's rows in every table of its collection.

    Fails on an unknown collection code, or when no current document has the
    id; in both cases nothing is written.
    """
    collection = collection_for(code)
    work_dir(spark)
    current = versions.current_documents(spark, root, collection).where(F.col("doc_id") == doc_id).checkpoint(eager=True)
    if current.isEmpty():
        raise LookupError(f"no current {collection.name} document has id {doc_id!r}")
    return load_documents(current, collection, target, tables.new_run_id(), jdbc)


def read_table(spark: SparkSession, target: str, collection: Collection, name: str) -> DataFrame:
    """Current content of a loaded table."""
    return tables.read_current(spark, target, name, document_key(collection), table_schema(spark, collection, name))


def new_target(spark: SparkSession, purpose: str) -> str:
    """A fresh target folder under the shared work folder."""
    return fresh_dir(spark, purpose)
