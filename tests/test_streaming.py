"""Streaming jobs: restarts neither lose nor repeat lines, late lines never win."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from docflat.config import SUBMISSIONS
from docflat.operators import versions
from docflat.plans import loads
from docflat.sources.exports import with_envelope
from docflat.streaming import jobs as streaming

from .helpers import EXPORT_DDL, date, oid

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def arrivals(batches, folder, first_batch=0):
    """Write each batch of (line_no, doc-or-text, exported hour) as one file, in arrival order."""
    import json

    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema([("line_no", pa.int64()), ("batch_no", pa.int32()), ("exported_at", pa.timestamp("us", tz="UTC")),
                        ("source", pa.string()), ("raw_json", pa.string())])
    for b, batch in enumerate(batches, start=first_batch):
        rows = {
            "line_no": [ln for ln, _, _ in batch],
            "batch_no": [b] * len(batch),
            "exported_at": [T0 + dt.timedelta(hours=h) for _, _, h in batch],
            "source": [SUBMISSIONS.label] * len(batch),
            "raw_json": [d if isinstance(d, str) else json.dumps(d) for _, d, _ in batch],
        }
        path = os.path.join(folder, f"batch_{b:04d}.parquet")
        pq.write_table(pa.table(rows, schema=schema), path)
        stamp = 1_600_000_000 + b * 60
        os.utime(path, (stamp, stamp))
    return folder


def sub(i, modified_ms, answers=1, created_ms=None, form="f1"):
    doc = {"_id": oid(i), "formUiniqueId": oid(form), "modifiedAt": date(modified_ms),
           "question": [{"_id": oid("q1"), "answer": [{"_id": oid(f"a{k}"), "value": f"v{k}"} for k in range(answers)]}]}
    if created_ms is not None:
        doc["createdAt"] = date(created_ms)
    return doc


BASE = 1_704_067_200_000  # 2024-01-01T00:00:00Z in milliseconds

# Made-up arrivals: versions of three submissions, one arriving late with an
# older version, one exact repeat, and a broken line.
BATCHES = [
    [(1, sub("s1", BASE + 1000, answers=3), 0), (2, sub("s2", BASE + 1000), 0)],
    [(3, sub("s1", BASE + 5000, answers=1), 30), (4, '{"_id": {"$oid": "s9"}', 30)],
    [(5, sub("s1", BASE + 2000, answers=2), 60), (6, sub("s3", BASE), 60)],
    [(7, sub("s2", BASE + 1000), 90), (8, {"no_id": 1}, 90)],
]


def all_lines(spark):
    import json

    rows = [(ln, b, T0 + dt.timedelta(hours=h), SUBMISSIONS.label, d if isinstance(d, str) else json.dumps(d))
            for b, batch in enumerate(BATCHES) for ln, d, h in batch]
    return spark.createDataFrame(rows, EXPORT_DDL)


def test_stream_load_survives_restart(spark):
    source = tempfile.mkdtemp(prefix="arrive-")
    target, ck = tempfile.mkdtemp(prefix="target-"), tempfile.mkdtemp(prefix="ck-")
    arrivals(BATCHES[:2], source)
    streaming.start_stream_load(spark, source, SUBMISSIONS, target, ck, files_per_batch=1).awaitTermination()
    arrivals(BATCHES[2:], source, first_batch=2)
    streaming.start_stream_load(spark, source, SUBMISSIONS, target, ck, files_per_batch=1).awaitTermination()
    state = {r["doc_id"]: r["line_no"] for r in streaming.loaded_state(spark, target).collect()}
    expected = versions.latest_per_document(with_envelope(all_lines(spark), SUBMISSIONS))
    assert state == {r["doc_id"]: r["line_no"] for r in expected.collect()}
    # s1's newest version has one answer; the late, older line 5 must not overwrite it.
    answers = loads.read_table(spark, target, SUBMISSIONS, "submission_answer")
    assert answers.where(F.col("submission_id") == "s1").count() == 1
    assert answers.count() == 3


def test_hourly_counts_drop_late_lines(spark):
    hour = 3_600_000
    batches = [
        [(1, sub("a", BASE, created_ms=BASE + 10 * hour), 0), (2, sub("b", BASE, created_ms=BASE + 10 * hour + 5), 0)],
        # More than 48 hours behind the newest creation time of earlier batches: dropped.
        [(3, sub("c", BASE, created_ms=BASE + 100 * hour), 1), (4, sub("d", BASE, created_ms=BASE + 1 * hour), 1)],
        [(5, sub("e", BASE, created_ms=BASE + 50 * hour), 2), (6, sub("f", BASE, created_ms=BASE + 53 * hour), 2),
         (7, sub("a", BASE + 9, created_ms=BASE + 10 * hour), 2)],
        # Exactly 48 hours behind is still in time; a repeat of c counts once.
        [(8, sub("g", BASE, created_ms=BASE + 52 * hour), 3), (9, sub("c", BASE + 1, created_ms=BASE + 100 * hour), 3)],
    ]
    source = tempfile.mkdtemp(prefix="arrive-")
    out, ck = tempfile.mkdtemp(prefix="hourly-"), tempfile.mkdtemp(prefix="ck-")
    os.rmdir(out)
    arrivals(batches, source)
    streaming.start_hourly_counts(spark, source, out, ck).awaitTermination()
    got = {(r["window_start"].astimezone(dt.timezone.utc), r["submissions"]) for r in streaming.hourly_counts(spark, out).collect()}

    def at(h):
        return T0 + dt.timedelta(hours=h)

    # Batch 2: the watermark is 100h - 48h = 52h, so e (50h) is late and f (53h) kept;
    # the repeat of a (10h) is late. Batch 3: g at exactly 52h is kept.
    assert got == {(at(10), 2), (at(1), 1), (at(100), 1), (at(53), 1), (at(52), 1)}


def test_hourly_counts_same_after_restart(spark):
    hour = 3_600_000
    batches = [
        [(1, sub("a", BASE, created_ms=BASE + 10 * hour), 0)],
        [(2, sub("b", BASE, created_ms=BASE + 70 * hour), 1), (3, sub("c", BASE, created_ms=BASE + 5 * hour), 1)],
        [(4, sub("d", BASE, created_ms=BASE + 20 * hour), 2), (5, sub("e", BASE, created_ms=BASE + 69 * hour), 2)],
        [(6, sub("f", BASE, created_ms=BASE + 21 * hour), 3)],
    ]
    results = []
    for split in (4, 2):
        source = tempfile.mkdtemp(prefix="arrive-")
        out, ck = tempfile.mkdtemp(prefix="hourly-"), tempfile.mkdtemp(prefix="ck-")
        os.rmdir(out)
        arrivals(batches[:split], source)
        streaming.start_hourly_counts(spark, source, out, ck, files_per_batch=1).awaitTermination()
        if split < len(batches):
            arrivals(batches[split:], source, first_batch=split)
            streaming.start_hourly_counts(spark, source, out, ck, files_per_batch=3).awaitTermination()
        results.append(sorted(tuple(r) for r in streaming.hourly_counts(spark, out).collect()))
    assert results[0] == results[1]
    # d (20h) is more than 48 hours behind b (70h) from an earlier batch; f (21h) too.
    assert len(results[0]) == 4


def test_closed_windows_are_emitted_with_final_counts(spark):
    hour = 3_600_000
    batches = [
        [(1, sub("a", BASE, created_ms=BASE + 1 * hour), 0), (2, sub("b", BASE, created_ms=BASE + 1 * hour + 9), 0)],
        [(3, sub("c", BASE, created_ms=BASE + 30 * hour), 1)],
        [(4, sub("d", BASE, created_ms=BASE + 60 * hour), 2)],
        [(5, sub("e", BASE, created_ms=BASE + 120 * hour), 3)],
    ]
    source = tempfile.mkdtemp(prefix="arrive-")
    out, ck = tempfile.mkdtemp(prefix="hourly-"), tempfile.mkdtemp(prefix="ck-")
    os.rmdir(out)
    arrivals(batches, source)
    streaming.start_hourly_counts(spark, source, out, ck, files_per_batch=1).awaitTermination()
    final = {(r["window_start"], r["submissions"]) for r in streaming.hourly_counts(spark, out).collect()}
    closed = {(r["window_start"], r["submissions"]) for r in streaming.closed_windows(spark, out).collect()}
    # Newest creation time is 120h, so windows ending by 72h are closed: 1h, 30h and 60h.
    assert closed <= final
    assert len(closed) == 3 and len(final) == 4


def test_closed_windows_survive_a_failure_before_they_are_written(spark, monkeypatch):
    hour = 3_600_000
    source, out = tempfile.mkdtemp(prefix="arrive-"), os.path.join(tempfile.mkdtemp(prefix="hourly-"), "out")
    arrivals([[(1, sub("a", BASE, created_ms=BASE + hour), 0)], [(2, sub("b", BASE, created_ms=BASE + 120 * hour), 1)]], source)
    lines = spark.read.schema(streaming.EXPORT_SCHEMA).parquet(source)
    with monkeypatch.context() as patch:
        patch.setattr(streaming, "emit_closed_windows", lambda *_: None)
        streaming.count_micro_batch(lines, out, "1")
    streaming.count_micro_batch(lines, out, "2")
    assert [r["submissions"] for r in streaming.closed_windows(spark, out).collect()] == [1]
