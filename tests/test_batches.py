"""Streams that come in other pieces, or again, end with the same tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from recordflow.sources.batches import BatchTable
from recordflow.streaming.landings import LandingWatch, landings
from recordflow.streaming.ledger import DailyTotalsStream, IncrementalTotals
from tests.compare import rows_of
from tests.edge_rows import ledger_line


def test_a_half_written_batch_is_completed(spark, scratch):
    table = BatchTable(spark, f"{scratch}/t", "k string, n bigint")
    assert table.read().collect() == []
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], table.schema.rsplit(",", 1)[0])
    table.append(rows.limit(1), 0)
    table.append(rows, 0)
    table.append(rows.limit(2), 1)
    assert sorted(r.n for r in table.read(before=1).collect()) == [1, 2, 3]
    assert table.read().count() == 5


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up files: on time, late, delivered again on time and too late, with bad amounts."""
    day = lambda n: dt.datetime(2024, 5, n, 12)
    files = {("L_E_20240501_1.DAT", day(2)): ["5", "7", "x"], ("L_E_20240501_1.DAT", day(20)): ["5", "1"],
             ("L_E_20240502_2.DAT", day(3)): ["1", "2.5"], ("L_E_20240502_2.DAT", day(4)): ["2"],
             ("L_E_20240503_3.DAT", day(29)): ["9"]}
    rows = [(name, at, n, ledger_line("DTL", "A" if n % 2 else "B", "C", amount, 140))
            for (name, at), amounts in files.items() for n, amount in enumerate(amounts, 1)]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, line_no bigint, line string").cache()


@pytest.mark.parametrize("kind", [DailyTotalsStream, IncrementalTotals])
def test_totals_do_not_depend_on_batches(spark, scratch, lines, kind):
    deliveries = [F.col("arrived_at") == row[0] for row in lines.select("arrived_at").distinct().orderBy("arrived_at").collect()]
    cuts = {"one": [F.lit(True)], "deliveries": deliveries, "lines": [F.col("line_no") == n for n in (2, 1, 3)]}
    found = {}
    for name, cut in cuts.items():
        tables = kind(spark, f"{scratch}/{name}")
        for batch, part in enumerate(cut):
            tables.apply(lines.filter(part), batch)
            tables.apply(lines.filter(part), batch)
        late = rows_of(tables.late_deliveries()) if kind is DailyTotalsStream else None
        found[name] = rows_of(tables.result()), rows_of(tables.malformed.read().drop("batch_id")), late
    assert found["one"] == found["deliveries"] == found["lines"]
    totals, malformed, late = found["one"]
    assert sum(malformed.values()) == 2
    if kind is DailyTotalsStream:
        assert {row[1:] for row in totals} == {("A", 5, 1), ("B", 7, 1), ("A", 1, 1)} and sum(late.values()) == 2
    else:
        assert set(totals) == {("A", "C", 16, 3), ("B", "C", 1, 1)}


def landed(spark, rows):
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(name, "R", start + dt.timedelta(hours=hour)) for name, hour in rows],
                                 "source_file string, accession_no string, ingested_at timestamp")


def test_landings_do_not_depend_on_batches(spark, scratch):
    draw = random.Random(3)
    rows = sorted([(draw.choice("aab"), draw.randint(0, 900)) for _ in range(60)] + [("a", 24), ("a", 48), ("a", 48)], key=lambda r: r[1])
    wanted, last = [], {}
    for name, hour in rows:
        if name in last and hour - last[name][1] <= 24:
            last[name][1:] = [hour, last[name][2] + 1]
        else:
            last[name] = [hour, hour, 1]
            wanted.append((name, last[name]))
    hours = lambda at: (at - dt.datetime(2024, 1, 1)).total_seconds() / 3600
    found = lambda table: sorted((r.source_file, [hours(r.started_at), hours(r.ended_at), r.n_rows]) for r in table.collect())
    assert found(landings(landed(spark, rows))) == sorted(wanted)
    watch = LandingWatch(spark, f"{scratch}/w")
    for batch, start in enumerate(range(0, len(rows), 16)):
        watch.apply(landed(spark, rows[start:start + 16]), batch)
        if batch == 1:
            watch.apply(landed(spark, rows[start:start + 16]), batch)
    assert found(watch.result()) == sorted(wanted) and watch.late.read().count() == 0
    assert watch._kept().count() <= 4 < watch.reported.read().count()


def test_late_rows_reach_a_side_output(spark, scratch):
    watch = LandingWatch(spark, f"{scratch}/w")
    watch.apply(landed(spark, [("a", 0), ("b", 0), ("b", 20), ("b", 40)]), 0)
    # b goes on; a was reported, so its rows are late, but one that makes a landing of its own is not.
    watch.apply(landed(spark, [("a", 5), ("a", 5), ("b", 3), ("a", 30)]), 1)
    watch.apply(landed(spark, [("c", 500)]), 2)
    watch.apply(landed(spark, [("a", 6), ("c", 490)]), 3)
    assert sorted((r.source_file, r.ingested_at.hour, r.n_rows) for r in watch.late.read().collect()) == [("a", 5, 2), ("a", 6, 1)]
    assert sorted((r.source_file, r.n_rows) for r in watch.result().collect()) == [("a", 1), ("a", 1), ("b", 4), ("c", 2)]
