"""Commits of loads: order without clocks, conflicts, replays, and how little a batch reads."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from docflat.config import FORMS, SUBMISSIONS
from docflat.plans import compaction, loads
from docflat.streaming import jobs as streaming

from .helpers import date, lines, oid


def submission(id_: str, day: int, answers: int) -> dict:
    given = [{"_id": oid(f"a{i}"), "value": f"made up {i}"} for i in range(answers)]
    return {"_id": oid(id_), "formUiniqueId": oid("f"), "modifiedAt": date(f"2024-01-{day:02d}T00:00:00Z"), "question": [{"_id": oid("q"), "answer": given}]}


def offered(spark, *docs, start_line=1):
    return lines(spark, docs, SUBMISSIONS.label, start_line)


def answers(spark, target) -> dict[str, int]:
    rows = loads.read_table(spark, target, SUBMISSIONS, "submission_answer").groupBy("submission_id").count()
    return {r[0]: r[1] for r in rows.collect()}


def test_closed_windows_use_utc_days(spark, monkeypatch):
    """A window that closed must be emitted where the local day is still the one before."""
    monkeypatch.setenv("TZ", "America/Los_Angeles")
    time.tzset()
    try:
        out = os.path.join(tempfile.mkdtemp(prefix="hourly-"), "out")
        made = lambda id_, at: submission(id_, 1, 0) | {"createdAt": date(at)}
        batch = lines(spark, [made("a", "2024-01-02T01:00:00Z")], SUBMISSIONS.label).union(
            lines(spark, [(made("b", "2024-01-04T03:00:00Z"), 30)], SUBMISSIONS.label)
        )
        streaming.count_micro_batch(batch, out, "1")
        assert [r.submissions for r in streaming.closed_windows(spark, out).collect()] == [1]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_form_loads_compact_alone(spark):
    target = tempfile.mkdtemp(prefix="target-")
    loads.load_lines(lines(spark, [{"_id": oid("f1")}], FORMS.label), FORMS, target)
    report = compaction.compact(spark, target, f"{target}-compacted").collect()
    assert {r.destination_table for r in report} == set(loads.table_names(FORMS))
