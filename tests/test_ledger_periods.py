"""Jobs that compare deliveries, on made-up files that are delivered again with
changes, late and in part; the reference SQL says what they return."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recordflow.plans import ledger_periods
from recordflow.plans.reference_sql import reference_sql
from tests.compare import assert_same, duck_rows
from tests.edge_rows import ledger_line
from tests.shuffles import shuffled_joins, shuffled_rows

JOBS = ["ledger_redelivery_changes", "ledger_monthly_statement", "ledger_restated_months", "ledger_double_bookings",
        "ledger_file_overlaps", "ledger_reversal_sources"]


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    draw = random.Random(5)
    rows = []
    for number in range(12):
        first = dt.date(2024, 1, 28) + dt.timedelta(days=3 * number)
        name = f"LEDGER_E{number % 3}_{first:%Y%m%d}_{number}.DAT" if number else "nameless"
        entries = [(first + dt.timedelta(days=draw.randint(0, 9)), draw.choice("AB "), draw.choice("CD"),
                    draw.choice(["7", "-7", "8", "+9", "0", "1.5", ""])) for _ in range(25)]
        for again in range(draw.randint(1, 4)):
            arrived = dt.datetime(2024, 2, 5, tzinfo=dt.timezone.utc) + dt.timedelta(days=4 * number + 11 * again)
            lines = ["FHA000000"] + [ledger_line(f"DTL{'':5}{day:%Y%m%d}", debit, credit, amount, 140)
                                     for day, debit, credit, amount in entries] + [""]
            rows += [(name, arrived, n, line) for n, line in enumerate(lines, 1)]
            # The next delivery changes, drops or repeats an entry, or all of them.
            change = draw.randrange(4)
            entries = ([] if number == 5 else entries[1:] if change == 1 else entries + entries[:1] if change == 2
                       else [(entries[0][0], "B", "C", "70"), *entries[1:]] if change == 3 else entries)
    rows += rows[:40]
    folder = tmp_path_factory.mktemp("deliveries")
    columns = dict(zip(["file_name", "arrived_at", "line_no", "line"], map(list, zip(*rows))))
    pq.write_table(pa.table(columns), folder / "ledger_file_lines.parquet")
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_changed_deliveries(spark, deliveries, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW ledger_file_lines AS SELECT * FROM '{deliveries}/ledger_file_lines.parquet'")
    assert duck_rows(con, reference_sql()[name])
    assert_same(getattr(ledger_periods, name)(spark, deliveries), con, reference_sql()[name])


LINES = "file_name string, arrived_at timestamp, line_no long, line string"


def payment(file_name: str, line_no: int | None, day: int, amount: str = "7", debit: str = "A") -> tuple:
    """A made-up payment, posted on the given day of the year."""
    date = dt.date(2024, 1, 1) + dt.timedelta(days=day)
    return file_name, dt.datetime(2025, 1, 1), line_no, ledger_line(f"DTL{'':5}{date:%Y%m%d}", debit, "C", amount, 140)


def test_double_bookings_by_hand(spark):
    rows = [
        # Three days apart at most: one group over the turn of the month, the file of its first day comes again.
        payment("f", 1, 29), payment("g", 1, 32), payment("f", 2, 35, "+7"), payment("f", 3, 35, "007"),
        # Four days later another group, and one of a single file after it.
        payment("g", 2, 39), payment("h", 1, 39), payment("h", 2, 50), payment("h", 3, 51),
        # Equal payments far apart, other amounts and accounts.
        payment("f", 4, 80), payment("g", 3, 90), payment("f", 5, 29, "8"), payment("g", 4, 29, "9"),
        # Blank accounts are equal; lines without a number are told apart by what they say.
        payment("f", None, 5, debit=""), payment("g", None, 5, debit=""), payment("g", None, 6, debit=""),
        # No whole amount, no line.
        payment("f", 6, 5, "1.5"), payment("g", 5, 5, "1.5"), ("f", dt.datetime(2025, 1, 1), 7, None)]
    lines = spark.createDataFrame(rows + rows[:5], LINES)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    found = lambda days: {(r.debitAccount, r.first_date, r.last_date, r.n_entries, r.n_files)
                          for r in ledger_periods.double_bookings(lines, days).collect()}
    assert found(3) == {("A", day(29), day(35), 4, 2), ("A", day(39), day(39), 2, 2), ("", day(5), day(6), 3, 2)}
    assert found(0) == found(-1) == {("A", day(39), day(39), 2, 2), ("", day(5), day(5), 2, 2)}
    assert ledger_periods.double_bookings(lines.limit(0)).collect() == []


def test_double_bookings_move_each_entry_few_times(spark, monkeypatch):
    monkeypatch.setattr(ledger_periods, "checkpointed", lambda df: df)
    rows = [payment(f"f{n % 5}", n, n % 300, str(n)) for n in range(1000)]
    with shuffled_joins(spark):
        # To drop copies, to find the latest delivery, to count entries and to put their dates in order.
        assert shuffled_rows(ledger_periods.double_bookings(spark.createDataFrame(rows, LINES))) < 4.1 * len(rows)
