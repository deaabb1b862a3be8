"""Frequent tag sets and active accounts against plain loops."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from recordflow.functions.items import ITEM_TABLE_SCHEMA
from recordflow.plans.activity import SUMMARY_SCHEMA, active_accounts, add_activity
from recordflow.plans.tag_sets import frequent_sets
from tests.edge_rows import ledger_line


def test_tag_sets_by_brute_force(spark):
    draw = random.Random(1)
    texts = [", ".join(draw.choices("abcdeF", [6, 5, 4, 3, 2, 1], k=draw.randint(1, 5))) for _ in range(200)] + ["", " ; ", None]
    items = spark.createDataFrame([(str(n), {"tags": (text, None)}) for n, text in enumerate(texts)], ITEM_TABLE_SCHEMA)
    carried = [set(text.split(", ")) for text in texts[:200]]
    held = lambda tags: sum(set(tags) <= own for own in carried)
    wanted = {}
    for size in range(2, 7):
        for tags in itertools.combinations(sorted("abcdeF"), size):
            if held(tags) >= 10:
                chance = 1.0
                for tag in tags:
                    chance *= held(tag) / 200
                wanted["; ".join(tags)] = (size, held(tags), pytest.approx(held(tags) / 200 / chance))
    found = frequent_sets(items, 0.05).collect()
    assert len(found) == len(wanted) > 5 and {r.tag_set: tuple(r)[1:] for r in found} == wanted
    assert frequent_sets(items.limit(0)).collect() == []


def test_active_accounts_from_files_taken_in_one_by_one(spark, scratch):
    draw = random.Random(2)
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=n) for n in (0, 1, 2, 6, 7, 40, 95, 96)]
    entries = [(draw.choice(days), f"{draw.randint(0, 3000)}", f"{draw.randint(0, 3000)}") for _ in range(6000)]
    rows = [(n % 3, ledger_line(f"DTL{'':5}{day:%Y%m%d}", debit, credit, "x", 140)) for n, (day, debit, credit) in enumerate(entries)]
    rows += [(0, ledger_line("DTL     20241350", "1", "2", "3", 140)), (0, ledger_line("DTL     20250101", "", " ", "3", 140)), (1, "")]
    lines = spark.createDataFrame(rows, "file int, line string")
    for file in (2, 0, 1, 0):
        add_activity(lines.filter(F.col("file") == file), f"{scratch}/s")
    found = {r.posting_date: r for r in active_accounts(spark.read.schema(SUMMARY_SCHEMA).parquet(f"{scratch}/s")).collect()}
    assert sorted(found) == days
    for end, period in itertools.product(days, (7, 30, 90)):
        exact = {a for day, *pair in entries if 0 <= (end - day).days < period for a in pair}
        assert found[end][f"active_{period}"] == pytest.approx(len(exact), rel=0.05)
