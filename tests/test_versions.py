"""Choosing the current line of each document, and what makes a line valid."""

from __future__ import annotations

import random

from docflat.config import FORMS, SUBMISSIONS
from docflat.operators import versions
from docflat.sources.exports import with_envelope

from .helpers import date, lines, oid


def current(spark, docs, collection=SUBMISSIONS):
    df = versions.latest_per_document(with_envelope(lines(spark, docs, collection.label), collection))
    return {r["doc_id"]: r for r in df.collect()}


def test_greatest_version_wins_then_later_export_then_line(spark):
    docs = [
        ({"_id": oid("a"), "modifiedAt": date("2024-01-05T00:00:00Z"), "v": 1}, 1),
        ({"_id": oid("a"), "modifiedAt": date(1704412800000 + 1000), "v": 2}, 0),  # later version, earlier export
        ({"_id": oid("a"), "modifiedAt": date("2024-01-05T05:30:01+05:30"), "v": 3}, 2),  # same instant as v2
        ({"_id": oid("b"), "v": 1}, 5),  # no version at all
        ({"_id": oid("b"), "createdAt": date({"$numberLong": "0"}), "v": 2}, 1),
    ]
    got = current(spark, docs)
    assert '"v": 3' in got["a"]["raw_json"]  # equal versions: the later export wins
    assert '"v": 2' in got["b"]["raw_json"]  # any version beats a null one


def test_null_versions_tie_on_export_time_then_line(spark):
    docs = [({"_id": oid("c"), "v": 1}, 3), ({"_id": oid("c"), "v": 2}, 3), ({"_id": oid("c"), "v": 3}, 1)]
    got = current(spark, docs)
    assert '"v": 2' in got["c"]["raw_json"]  # same export time: larger line number
    assert got["c"]["version"] is None


def test_result_does_not_depend_on_row_order(spark):
    docs = [({"_id": oid(f"d{i % 7}"), "modifiedAt": date(1704067200000 + (i * 37) % 11 * 1000), "n": i}, i % 5)
            for i in range(60)]
    base = {k: v["line_no"] for k, v in current(spark, docs).items()}
    df = lines(spark, docs, SUBMISSIONS.label)
    rows = df.collect()
    random.Random(3).shuffle(rows)
    shuffled = spark.createDataFrame(rows, df.schema).repartition(5)
    again = versions.latest_per_document(with_envelope(shuffled, SUBMISSIONS))
    assert {r["doc_id"]: r["line_no"] for r in again.collect()} == base


def test_invalid_lines_never_win(spark):
    docs = [
        ({"_id": oid("e"), "modifiedAt": date("2024-01-01T00:00:00Z")}, 0),
        ({"_id": oid("e"), "modifiedAt": date("2025-01-01T00:00:00Z")}, 1, "fieldsurvey-clientformdata"),
        ('{"_id": {"$oid": "e"}, "modifiedAt": {"$date": "2026-01-01T00:00:00Z"}', 2),  # made-up truncated line
        ({"_id": {"$oid": 5}}, 3),  # a number is not an id
        ({"_id": oid("")}, 4),
        ({"_id": oid("g")}, 5, "  FieldSurvey-ClientFormDatas "),  # padded label still matches
    ]
    got = current(spark, docs)
    assert set(got) == {"e", "g"}
    assert got["e"]["line_no"] == 1
