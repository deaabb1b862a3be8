"""Ledger file deliveries.

A delivery is the set of line rows sharing ``file_name`` and ``arrived_at``.
A file may be delivered more than once; the latest delivery replaces the
earlier ones.  Rows equal in (file_name, arrived_at, line_no) are copies of
one physical line and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = ["file_name", "arrived_at", "line_no"]
DELIVERY_KEY = ["file_name", "arrived_at"]


def latest_delivery_keys(lines: DataFrame) -> DataFrame:
    """(file_name, arrived_at) of each file's latest delivery: one small
    row per file, computed with a map-side partial maximum."""
    return lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))


def latest_deliveries(rows: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Only the rows of each file's latest delivery.

    ``keys`` is the latest-delivery table (``latest_delivery_keys``), by
    default computed from ``rows``; pass it when ``rows`` are already
    narrowed from the lines.  It has one row per file, not per line.  The
    semi join lets adaptive execution measure it at run time and broadcast
    it when it is under the broadcast threshold, else fall back to a
    sort-merge join whose skewed partitions adaptive execution splits.
    """
    if keys is None:
        keys = latest_delivery_keys(rows)
    return rows.join(keys, DELIVERY_KEY, "left_semi")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop copies of a physical line (same file, delivery and line number).

    Every column must be the line key or derived from the line itself, so
    copies are equal in all columns and a plain ``distinct`` removes them:
    a hash aggregate on all columns, with a map-side partial step, and
    filters on any column can still move below it.  Call it after
    projecting to the columns a job needs, so the shuffle carries narrow
    rows."""
    return lines.distinct()
