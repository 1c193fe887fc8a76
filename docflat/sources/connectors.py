"""Collections read through any Spark data source, such as a document store's own connector.

The source must deliver each document as Extended JSON text. Loads take the
result like export lines: ``loads.load_lines(read_collection(...), ...)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.config import Collection

Range = tuple[str | None, str | None]


def id_ranges(start: dt.datetime, end: dt.datetime, parts: int) -> list[Range]:
    """Ranges of document ids, from the first of each up to the next one's, that together hold every id.

    Ids begin with the second of their creation, so documents made evenly between
    ``start`` and ``end`` fall evenly into the ranges.
    """
    first, last = int(start.timestamp()), int(end.timestamp())
    cuts = sorted({first + (last - first) * i // parts for i in range(1, parts)})
    edges = [None, *(f"{cut:08x}{0:016x}" for cut in cuts), None]
    return list(zip(edges, edges[1:]))


def read_collection(
    spark: SparkSession,
    collection: Collection,
    source: str,
    options: Mapping[str, str],
    text: Column | str = "value",
    ranges: Sequence[Range] = ((None, None),),
    range_options: Callable[[str | None, str | None], Mapping[str, str]] = lambda low, high: {},
    columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """A collection's documents as export lines, from the Spark data source ``source``.

    ``text`` is the column or expression with the document's text. A source that
    reads in one task is read in ``ranges`` of ids instead, each by a scan of its own:
    ``range_options`` turns the first id and the one after the last into the
    source's options, such as a filter. ``columns`` gives ``line_no``, ``batch_no``,
    ``exported_at`` or ``source`` where the source has them; otherwise they are
    null, and the label is the collection's.
    """
    given = {
        "line_no": F.lit(None).cast("bigint"), "batch_no": F.lit(None).cast("int"), "exported_at": F.lit(None).cast("timestamp"),
        "source": F.lit(collection.label), **(columns or {}), "raw_json": F.col(text) if isinstance(text, str) else text,
    }
    scans = [spark.read.format(source).options(**options, **range_options(*r)).load() for r in ranges]
    return reduce(DataFrame.unionAll, [scan.select(*(c.alias(name) for name, c in given.items())) for scan in scans])
