"""Collections through other data sources give the same rows as the exports."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from docflat.config import SUBMISSIONS, table_path
from docflat.sources.connectors import id_ranges, read_collection
from docflat.sources.exports import EXPORT_COLUMNS, envelope_lines, read_export


def test_ranges_hold_every_id_once():
    ranges = id_ranges(dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1), 7)
    assert len(ranges) == 7 and ranges[0][0] is None and ranges[-1][1] is None
    assert all(a[1] == b[0] and len(a[1]) == 24 for a, b in zip(ranges, ranges[1:]))


def test_another_source_gives_the_exported_rows(spark, root_tiny, tmp_path):
    exported = read_export(spark, root_tiny, SUBMISSIONS)
    kept = {c: F.col(c) for c in EXPORT_COLUMNS[:-1]}
    found = read_collection(spark, SUBMISSIONS, "parquet", {"path": table_path(root_tiny, SUBMISSIONS.table)}, "raw_json", columns=kept)
    assert found.schema == exported.schema and Counter(found.collect()) == Counter(exported.collect())


def test_scans_by_id_range(spark, root_tiny, tmp_path):
    """Folders by range stand in for a store that filters by id."""
    lines = envelope_lines(spark, root_tiny, SUBMISSIONS).where("valid").select("doc_id", "raw_json")
    ranges = id_ranges(dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1), 4)
    for i, (low, high) in enumerate(ranges):
        part = lines.where((F.lit(low is None) | (F.col("doc_id") >= low)) & (F.lit(high is None) | (F.col("doc_id") < high)))
        part.select(F.regexp_replace("raw_json", "[\\r\\n]", " ")).write.text(str(tmp_path / str(low)))
    found = read_collection(spark, SUBMISSIONS, "text", {}, ranges=ranges, range_options=lambda low, high: {"path": str(tmp_path / str(low))})
    assert found.count() == lines.count() and found.columns == list(EXPORT_COLUMNS)
