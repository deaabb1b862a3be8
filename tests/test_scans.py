"""Blocked scans give the same answers as a plain sequential pass."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from recordflow.operators.scan import last_marker, previous_row, two_state_scan


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_two_state_scan_matches_sequential(spark, seed):
    rnd = random.Random(seed)
    rows, want = [], {}
    for g in ("a", "b", "c"):
        state = False
        for i in range(1, rnd.randint(1, 60) + 1):
            f_out, f_in = rnd.random() < 0.5, rnd.random() < 0.5
            rows.append((g, i, f_out, f_in))
            want[(g, i)] = state
            state = f_in if state else f_out
    df = spark.createDataFrame(rows, "g string, i long, fo boolean, fi boolean")
    for block in (1, 4, 7, 1000):
        got = {(r.g, r.i): r.start for r in two_state_scan(df, "g", "i", "fo", "fi", block_rows=block).collect()}
        assert got == want


@pytest.mark.parametrize("seed", [1, 2])
def test_last_marker_matches_sequential(spark, seed):
    rnd = random.Random(seed)
    rows, want = [], {}
    for g in ("a", "b"):
        last = None
        for i in range(1, 50):
            m = i == 1 or rnd.random() < 0.2
            rows.append((g, i, m))
            last = i if m else last
            want[(g, i)] = last
    df = spark.createDataFrame(rows, "g string, i long, m boolean")
    for block in (1, 3, 64):
        got = {(r.g, r.i): r.first for r in last_marker(df, "g", "i", "m", out="first", block_rows=block).collect()}
        assert got == want


def test_previous_row_across_blocks(spark):
    rnd = random.Random(5)
    rows = [(g, i, rnd.randint(0, 9)) for g in ("a", "b") for i in range(40)]
    df = spark.createDataFrame(rows, "g string, i long, v long")
    got = {(r.g, r.i): r.previous for r in
           previous_row(df, "g", F.col("i"), F.floor(F.col("i") / 6), F.col("v")).collect()}
    want = {(g, i): (None if i == 0 else next(v for gg, ii, v in rows if gg == g and ii == i - 1))
            for g, i, _ in rows}
    assert got == want


def test_radix_and_window_medians_agree(spark):
    from recordflow.operators.selection import lower_medians

    rnd = random.Random(11)
    rows = []
    for g, spread in (("hot", 10 ** 15), ("neg", 50), ("one", 0), ("wide", 2 ** 62)):
        for _ in range(400 if g == "hot" else 60):
            v = rnd.randint(-spread, spread)
            rows.append((g, v, rnd.randint(1, 3)))
    rows.append(("edge", -(2 ** 63), 1))
    rows.append(("edge", 2 ** 63 - 1, 1))
    rows.append(("edge", 0, 1))
    counts = (spark.createDataFrame(rows, "g string, v long, c long")
              .groupBy("g", "v").agg(F.sum("c").alias("c")))
    by_window = {r.g: r.median for r in lower_medians(counts, "g", "v", "c").collect()}
    by_radix = {r.g: r.median for r in lower_medians(counts, "g", "v", "c", window_values=0).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        values = sorted(v for gg, v, c in rows for _ in range(c) if gg == g)
        expected[g] = values[(len(values) + 1) // 2 - 1]
    assert by_window == expected
    assert by_radix == expected
