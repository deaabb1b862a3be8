"""Streaming jobs: files land in several rounds, the stream is stopped and
restarted between rounds, and the final tables equal the batch jobs."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from recordflow.plans import ledger, words
from recordflow.sources.csv_records import parse_exports
from recordflow.streaming import citations as citation_streams
from recordflow.streaming import ledger as ledger_streams
from tests.compare import norm
from tests.conftest import data_root



def tables_dir() -> str:
    return f"{data_root()}/sf0.01"


def land(df, folder: str, name: str) -> None:
    """Write ``df`` as one Parquet file ``name`` in ``folder``."""
    staging = tempfile.mkdtemp(prefix="landing-")
    df.coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    part = glob.glob(staging + "/out/part-*.parquet")[0]
    os.makedirs(folder, exist_ok=True)
    os.replace(part, f"{folder}/{name}.parquet")


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_ledger_streams_across_restarts(spark, scratch):
    lines = spark.read.parquet(f"{tables_dir()}/ledger_file_lines.parquet")
    deliveries = [(r.file_name, r.arrived_at) for r in
                  lines.select("file_name", "arrived_at").distinct().orderBy("arrived_at").collect()]
    source = f"{scratch}/landing"
    half = len(deliveries) // 2
    rounds = [deliveries[:half], deliveries[half:]]
    for k, batch in enumerate(rounds):
        for i, (name, at) in enumerate(batch):
            one = lines.filter((F.col("file_name") == name) & (F.col("arrived_at") == F.lit(at)))
            land(one, source, f"r{k}_{i:04d}")
        totals = ledger_streams.incremental_totals(spark, source, "*.parquet", f"{scratch}/inc", f"{scratch}/inc_ck",
                                                   max_files_per_trigger=3)
        daily = ledger_streams.daily_totals_stream(spark, source, "*.parquet", f"{scratch}/day", f"{scratch}/day_ck",
                                                   max_files_per_trigger=3)
    assert rows(totals.result()) == rows(ledger.totals_all_accounts(lines))
    # Batch form of the daily totals: each file's first delivery, unless late.
    firsts = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    late = ledger.late_files(lines).select("file_name", "arrived_at")
    on_time = firsts.join(late, ["file_name", "arrived_at"], "left_anti")
    kept = lines.join(on_time, ["file_name", "arrived_at"], "left_semi")
    entries = ledger.parse_entries(kept, ("debitAccount",)).filter(F.col("value").isNotNull())
    want = (entries.groupBy(F.expr("to_date(substr(split_part(file_name, '_', 3), 1, 8), 'yyyyMMdd')")
                            .alias("business_date"), "debitAccount")
            .agg(F.sum("value").cast("decimal(38,0)").alias("total_value"), F.count("*").alias("n_entries")))
    assert rows(daily.result()) == rows(want)
    assert rows(daily.late_deliveries().select("file_name", "arrived_at")) == rows(late)
    # Running once more over the same files changes nothing.
    again = ledger_streams.incremental_totals(spark, source, "*.parquet", f"{scratch}/inc", f"{scratch}/inc_ck")
    assert rows(again.result()) == rows(ledger.totals_all_accounts(lines))


def test_redelivery_replaces_earlier_contribution(spark, scratch):
    lines = spark.read.parquet(f"{tables_dir()}/ledger_file_lines.parquet")
    name = lines.agg(F.min("file_name")).first()[0]
    first = lines.filter(F.col("file_name") == name)
    at = first.agg(F.max("arrived_at")).first()[0]
    first = first.filter(F.col("arrived_at") == F.lit(at))
    source = f"{scratch}/landing"
    land(first, source, "a")
    ledger_streams.incremental_totals(spark, source, "*.parquet", f"{scratch}/t", f"{scratch}/ck")
    # A later delivery of the same file holding only its first 20 lines.
    later = first.filter(F.col("line_no") <= 20).withColumn("arrived_at", F.col("arrived_at") + F.expr("INTERVAL 1 DAY"))
    land(later, source, "b")
    result = ledger_streams.incremental_totals(spark, source, "*.parquet", f"{scratch}/t", f"{scratch}/ck")
    assert rows(result.result()) == rows(ledger.totals_all_accounts(later))


def test_word_count_stream_counts_each_item_once(spark, scratch):
    items = spark.read.parquet(f"{tables_dir()}/citation_items.parquet")
    source = f"{scratch}/items"
    land(items.filter(F.col("citation_code") < "8"), source, "first")
    citation_streams.title_word_count_stream(spark, source, "*.parquet", f"{scratch}/wc", f"{scratch}/wc_ck")
    land(items.filter(F.col("citation_code") >= "8"), source, "second")
    # Items seen before arrive again in a later file.
    land(items.filter(F.col("citation_code") < "4"), source, "third")
    counts = citation_streams.title_word_count_stream(spark, source, "*.parquet", f"{scratch}/wc",
                                                      f"{scratch}/wc_ck")
    assert rows(counts.result()) == rows(words.title_word_counts(items, 2020))


def test_csv_stream_ingests_each_file_once(spark, scratch):
    lines = spark.read.parquet(f"{tables_dir()}/citation_export_lines.parquet")
    names = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    source = f"{scratch}/exports"
    for i, name in enumerate(names):
        land(lines.filter(F.col("file_name") == name), source, f"file_{i}")
        ingest = citation_streams.ingest_export_stream(spark, source, "*.parquet", f"{scratch}/csv",
                                                       f"{scratch}/csv_ck", max_files_per_trigger=1)
    # The first file lands again, altered: it adds no rows.
    land(lines.filter(F.col("file_name") == names[0]).filter(F.col("line_no") < 5), source, "again")
    ingest = citation_streams.ingest_export_stream(spark, source, "*.parquet", f"{scratch}/csv", f"{scratch}/csv_ck")
    accepted, quarantined = parse_exports(lines)
    assert rows(ingest.result().select(*accepted.columns)) == rows(accepted)
    assert rows(ingest.quarantine.read().select(*quarantined.columns)) == rows(quarantined)


def test_streams_over_an_empty_folder(spark, scratch):
    source = f"{scratch}/empty"
    os.makedirs(source)
    lines = spark.createDataFrame([], ledger_streams.LINE_SCHEMA)
    land(lines, source, "nothing")
    totals = ledger_streams.incremental_totals(spark, source, "*.parquet", f"{scratch}/t", f"{scratch}/ck")
    assert totals.result().count() == 0
    daily = ledger_streams.daily_totals_stream(spark, source, "*.parquet", f"{scratch}/d", f"{scratch}/dck")
    assert daily.result().count() == 0
    records = spark.createDataFrame([], citation_streams.RECORD_SCHEMA)
    land(records, f"{scratch}/records", "nothing")
    load = citation_streams.load_citation_stream(spark, f"{scratch}/records", "*.parquet", f"{scratch}/l",
                                                 f"{scratch}/lck")
    assert load.result().count() == 0
    exports = spark.createDataFrame([], citation_streams.EXPORT_LINE_SCHEMA)
    land(exports, f"{scratch}/exports", "nothing")
    ingest = citation_streams.ingest_export_stream(spark, f"{scratch}/exports", "*.parquet", f"{scratch}/c",
                                                   f"{scratch}/cck")
    assert ingest.result().count() == 0


def test_daily_totals_replay(spark, scratch):
    lines = spark.read.parquet(f"{tables_dir()}/ledger_file_lines.parquet")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    once = ledger_streams.DailyTotalsStream(spark, f"{scratch}/once")
    twice = ledger_streams.DailyTotalsStream(spark, f"{scratch}/twice")
    for k, part in enumerate([names[:5], names[5:]]):
        batch = lines.filter(F.col("file_name").isin(part))
        once.apply(batch, k)
        twice.apply(batch, k)
        twice.apply(batch, k)
    assert rows(twice.result()) == rows(once.result())
