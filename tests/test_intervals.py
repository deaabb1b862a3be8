"""Overlap and as-of joins against plain loops, with one hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from recordflow.operators import intervals


def test_overlapping_pairs_by_brute_force(spark):
    draw = random.Random(1)
    periods = [("hot" if i % 3 else f"k{i % 7}", i, first := draw.randint(-3000, 3000), first + int(draw.paretovariate(0.4)) % 30_000)
               for i in range(250)]
    odd = [("hot", 900, 5, 4), ("hot", None, 1, 9), ("hot", 901, None, 9), (None, 902, 1, 9), (None, 903, 1, 9)]
    table = spark.createDataFrame(periods + odd, "k string, item int, low int, high int")
    found = [tuple(r) for r in intervals.overlapping_pairs(table, "k", "item", "low", "high").collect()]
    assert sorted(found) == sorted(
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3])) for a in periods for b in periods
        if a[0] == b[0] and a[1] < b[1] and max(a[2], b[2]) <= min(a[3], b[3]))


def test_long_periods_take_few_blocks(spark):
    period = spark.range(1).select(F.lit(1).cast("bigint").alias("a"), F.lit(4000).cast("bigint").alias("b"))
    blocks = period.select(F.inline(intervals._blocks_of_period(F.col("a"), F.col("b")))).collect()
    assert len(blocks) <= 2 * intervals.LEVELS
    assert sorted(n for b in blocks for n in range(b.block << b.level, (b.block + 1) << b.level)) == list(range(1, 4001))


def test_as_of_by_brute_force(spark):
    draw = random.Random(2)
    key = lambda: draw.choice(["hot"] * 8 + ["a", None])
    versions = [(key(), draw.randint(0, 400), n, f"v{n}") for n in range(300)] + [("hot", None, 999, "never")]
    events = [(key(), draw.randint(-5, 450), n) for n in range(300)] + [("hot", None, 999), ("unknown", 7, 998)]
    found = intervals.as_of(
        spark.createDataFrame(events, "k string, at int, event int"),
        spark.createDataFrame(versions, "k string, at int, n int, value string"), ["k"], "at", "n", "value", bucket=20).collect()
    wanted = {event: max(((v[1], v[2], v[3]) for v in versions if v[0] == k and None not in (at, v[1]) and v[1] <= at),
                         default=(None,))[-1] for k, at, event in events}
    assert len(found) == len(events) and {r.event: r.value for r in found} == wanted
