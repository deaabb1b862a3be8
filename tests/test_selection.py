"""Sampling by hash against a plain loop, on made-up rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from recordflow.operators import selection
from recordflow.operators.selection import smallest_k_by_hash
from tests.shuffles import shuffled_joins, shuffled_rows


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(3)
    # A group with most of the rows, small ones, an empty name, and rows of no group.
    groups = ["large"] * 3000 + [f"g{draw.randrange(60)}" for _ in range(900)] + ["", "single", None, None]
    keys = [(group, draw.choice(["a", "b", None]), n) for n, group in enumerate(groups)]
    return spark.createDataFrame(keys, "grp string, part string, n long").repartition(5).cache()


@pytest.mark.parametrize("rate", [0.0, 0.00001, 0.01, 0.3, 1.0])
def test_smallest_hashes_of_each_group(spark, rows, rate):
    groups: dict = {}
    for r in rows.withColumn("h", F.xxhash64(F.lit(9), "part", "n").bitwiseAND(F.lit(2 ** 63 - 1))).collect():
        groups.setdefault(r.grp, []).append((r.h, r.n))
    del groups[None]
    wanted = sorted(n for own in groups.values() for _, n in sorted(own)[:math.ceil(round(rate * len(own), 9))])
    found = smallest_k_by_hash(rows, "grp", ["part", "n"], rate, 9)
    assert found.columns == rows.columns and sorted(r.n for r in found.collect()) == wanted
    assert smallest_k_by_hash(rows.limit(0), "grp", ["part", "n"], rate, 9).collect() == []


def test_sampling_moves_each_row_once(spark, rows, monkeypatch):
    monkeypatch.setattr(selection, "checkpointed", lambda df: df, raising=False)
    with shuffled_joins(spark):
        assert shuffled_rows(smallest_k_by_hash(rows, "grp", ["part", "n"], 0.01, 9)) < 2 * rows.count()
