"""Tables that are folders of part files, and ledger files delivered anew."""

from __future__ import annotations

import datetime as dt

import pytest

from recordflow.plans.ledger import account_summary
from recordflow.streaming.citations import citation_csv_stream_ingest, citation_stream_load, title_word_count_stream_job
from recordflow.streaming.landings import citation_landing_stream
from recordflow.streaming.ledger import ledger_incremental_totals, ledger_stream_daily_totals
from tests.compare import rows_of
from tests.conftest import data_root


@pytest.mark.parametrize("job, table", [
    (title_word_count_stream_job, "citation_items"),
    (ledger_stream_daily_totals, "ledger_file_lines"),
    (ledger_incremental_totals, "ledger_file_lines"),
    (citation_stream_load, "citation_records"),
    (citation_csv_stream_ingest, "citation_export_lines"),
    (citation_landing_stream, "citation_records"),
])
def test_stream_reads_a_folder_like_a_file(spark, scratch, job, table):
    one_file = f"{data_root()}/sf0.001"
    rows = spark.read.parquet(f"{one_file}/{table}.parquet")
    # Files of whole deliveries, so that batches may hold any of them.
    key = next(name for name in ("file_name", "citation_code", "source_file") if name in rows.columns)
    rows.repartition(3, key).write.parquet(f"{scratch}/{table}.parquet")
    found = rows_of(job(spark, scratch))
    assert found and found == rows_of(job(spark, one_file))


def entry(account: str, amount: str) -> str:
    """A made-up entry line: debit account at 37, credit at 68, amount at 116."""
    return ("DTL".ljust(37) + account.ljust(31) + "77".ljust(48) + amount.rjust(14)).ljust(140, "x")


def deliveries(spark, amounts: list[str]):
    return spark.createDataFrame(
        [("A.DAT", dt.datetime(2024, 1, day), 1, entry("21611017", amount)) for day, amount in enumerate(amounts, 1)],
        "file_name string, arrived_at timestamp, line_no bigint, line string")


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_only_the_latest_delivery_can_fail_a_summary(spark, threshold):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        good = account_summary(deliveries(spark, ["12.50", "7"]), "A.DAT").collect()
        assert [int(row.total_value) for row in good] == [7]
        with pytest.raises(Exception, match="malformed amount"):
            account_summary(deliveries(spark, ["7", "12.50"]), "A.DAT").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
