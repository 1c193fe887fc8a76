"""Loads: full, incremental and single-document runs, and replacement of reloaded documents."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from docflat.config import SUBMISSIONS
from docflat.operators import incremental
from docflat.plans import loads

from .helpers import date, lines, oid

SUB_51 = {
    "_id": oid("51"), "formUiniqueId": oid("f1"), "formId": 7, "modifiedAt": date("2024-02-01T00:00:00Z"),
    "references": [{"responseId": oid("52"), "formId": 7}],
    "question": [
        {"_id": oid("61"), "answer": [{"_id": oid("72"), "value": "yes"}, {"_id": oid("73"), "value": "maybe"}]},
        {"_id": oid("62"), "answer": []},
    ],
}
SUB_52 = {"_id": oid("52"), "formUiniqueId": oid("f1"), "formId": 7}
EMPTY_STATE = "doc_id string, source string, loaded_version timestamp, loaded_at timestamp"


def fresh_target() -> str:
    return tempfile.mkdtemp(prefix="docflat-load-")


def table(spark, target, name):
    return loads.read_table(spark, target, SUBMISSIONS, name)


def test_full_load_writes_every_table_even_empty(spark):
    target = fresh_target()
    manifest = loads.load_lines(lines(spark, [SUB_51, SUB_52], SUBMISSIONS.label), SUBMISSIONS, target)
    got = {r["destination_table"]: (r["rows_written"], r["status"]) for r in manifest.collect()}
    assert got == {
        "submission_meta": (2, "ok"), "submission_question": (2, "ok"), "submission_answer": (2, "ok"),
        "submission_initial_answer": (0, "ok"), "submission_reference": (1, "ok"), "submission_location": (2, "ok"),
    }
    assert table(spark, target, "submission_initial_answer").count() == 0
    assert table(spark, target, "submission_answer").count() == 2


def test_reloaded_document_with_fewer_children_leaves_no_old_rows(spark):
    target = fresh_target()
    state = spark.createDataFrame([], EMPTY_STATE)
    first = lines(spark, [SUB_51, SUB_52], SUBMISSIONS.label)
    _, _ = loads.incremental_load_lines(first, SUBMISSIONS, state, target)
    state = loads.latest_load_state(spark, target)
    # The documented scenario: 51 changes and loses its questions, 52 repeats,
    # 53 is new, plus a made-up truncated line and a document without an id.
    newer_51 = {"_id": oid("51"), "formUiniqueId": oid("f1"), "modifiedAt": date("2024-03-01T00:00:00Z")}
    offered = lines(
        spark,
        [newer_51, SUB_52, {"_id": oid("53"), "formUiniqueId": oid("f1")},
         '{"_id": {"$oid": "54"}, "question": [', {"id": oid("55")}],
        SUBMISSIONS.label,
        start_line=10,
    )
    actions, manifest = loads.incremental_load_lines(offered, SUBMISSIONS, state, target)
    assert {r["doc_id"]: r["action"] for r in actions.collect()} == {"51": "changed", "52": "unchanged", "53": "new"}
    assert table(spark, target, "submission_answer").where(F.col("submission_id") == "51").count() == 0
    assert table(spark, target, "submission_question").count() == 0
    assert {r["submission_id"] for r in table(spark, target, "submission_meta").collect()} == {"51", "52", "53"}
    written = {r["destination_table"]: r["rows_written"] for r in manifest.collect()}
    assert written["submission_meta"] == 2
    # A second run against the updated state changes nothing.
    again, _ = loads.incremental_load_lines(offered, SUBMISSIONS, loads.latest_load_state(spark, target), target)
    assert {r["action"] for r in again.collect()} == {"unchanged"}


def test_single_document_load_rejects_unknown_code_and_id(spark, root_tiny):
    with pytest.raises(ValueError):
        loads.load_single_document(spark, root_tiny, "x", "abc", fresh_target())
    with pytest.raises(LookupError):
        loads.load_single_document(spark, root_tiny, "cf", "000000000000000000000000", fresh_target())


def test_merge_load_state_is_idempotent(spark):
    state = spark.createDataFrame(
        [("a", "fieldsurvey-forms", None, dt.datetime(2024, 1, 1)), ("z", "fieldsurvey-forms", None, dt.datetime(2024, 1, 1))],
        EMPTY_STATE,
    )
    chosen = spark.createDataFrame(
        [("a", "fieldsurvey-forms", dt.datetime(2024, 5, 1)), ("b", "fieldsurvey-forms", None)],
        "doc_id string, source string, version timestamp",
    )
    run = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    once = incremental.merge_load_state(state, chosen, run)
    twice = incremental.merge_load_state(once, chosen, run)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r["doc_id"] for r in once.collect()} == {"a", "b", "z"}


def test_latest_line_by_version_then_text(spark, tmp_path):
    day = [None, *(dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2))]
    rows = [
        (0, "a", day[1], "z", True), (1, "a", day[2], "b", True), (2, "a", day[2], "c", True), (3, "a", day[2], "c", False),
        (4, "b", day[0], "y", True), (5, "b", day[0], "x", True), (6, "c", day[0], "z", True), (7, "c", day[1], "a", True),
        (8, None, day[2], "z", False),
    ]
    spark.createDataFrame(rows, "row bigint, doc_id string, version timestamp, raw_json string, valid boolean").write.parquet(f"{tmp_path}/lines")
    assert sorted(r.row for r in loads.latest_by_text(spark.read.parquet(f"{tmp_path}/lines")).collect()) == [2, 4, 7]
