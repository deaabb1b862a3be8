"""Streaming and incremental ledger jobs.

Both read ledger line files as they land and keep, for every delivery (the lines
sharing file_name and arrived_at), its totals by account.  Which delivery of a
file counts is decided when the totals are read, so a delivery may come in
several batches, and in any order.  Each of its lines comes in one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.fixed_width import file_business_date
from recordflow.operators.deliveries import DELIVERY_KEY, LINE_KEY
from recordflow.plans.ledger import MICROS_PER_DAY, TOTAL_TYPE, parse_entries
from recordflow.session import checkpointed, work_dir
from recordflow.sources.batches import BatchTable
from recordflow.streaming.common import read_stream, run_batches

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


class DeliveryTotals:
    """Totals of every delivery by ``accounts``, below ``table_dir``.

    deliveries: those seen, also without entries; contributions: their totals;
    malformed: entry lines whose amount is not a whole number, of all
    deliveries.
    """

    accounts: list[str]

    def __init__(self, spark: SparkSession, table_dir: str):
        keys = "file_name string, arrived_at timestamp"
        self.deliveries = BatchTable(spark, f"{table_dir}/deliveries", keys)
        self.contributions = BatchTable(spark, f"{table_dir}/contributions", ", ".join(
            [keys, *[f"{name} string" for name in self.accounts], f"total_value {TOTAL_TYPE}", "n_entries bigint"]))
        self.malformed = BatchTable(spark, f"{table_dir}/malformed_entries",
                                    f"{keys}, line_no bigint, debitAccount string, amount_text string")

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Add the lines of one batch; adding it again changes nothing."""
        entries = checkpointed(parse_entries(lines, tuple(self.accounts)))
        bad = F.col("value").isNull()
        self.malformed.append(entries.filter(bad).select(*LINE_KEY, "debitAccount", "amount_text"), batch_id)
        self.contributions.append(
            entries.filter(~bad).groupBy(*DELIVERY_KEY, *self.accounts)
            .agg(F.sum("value").cast(TOTAL_TYPE).alias("total_value"), F.count(F.lit(1)).alias("n_entries")), batch_id)
        self.deliveries.append(lines.select(*DELIVERY_KEY).distinct(), batch_id)

    def totals_of(self, deliveries: DataFrame, *keys: str) -> DataFrame:
        """Totals of the chosen deliveries by ``keys``."""
        return (self.contributions.read().join(deliveries, DELIVERY_KEY).groupBy(*keys)
                .agg(F.sum("total_value").cast(TOTAL_TYPE).alias("total_value"),
                     F.sum("n_entries").cast("bigint").alias("n_entries")))


class DailyTotalsStream(DeliveryTotals):
    """Totals by business date of each file's first delivery, unless it came
    later than ``allowance_days`` after that date."""

    accounts = ["debitAccount"]

    def __init__(self, spark: SparkSession, table_dir: str, allowance_days: int = 7):
        super().__init__(spark, table_dir)
        self.allowance_days = allowance_days

    def dated_deliveries(self) -> DataFrame:
        """Every delivery with its business date, whether it is its file's
        first, and whether it is late."""
        after = F.unix_micros("arrived_at") - F.unix_date("business_date").cast("bigint") * MICROS_PER_DAY
        first = F.min("arrived_at").over(Window.partitionBy("file_name"))
        return (self.deliveries.read().select(*DELIVERY_KEY).distinct()
                .withColumn("business_date", file_business_date("file_name"))
                .withColumn("first", F.col("arrived_at") == first)
                .withColumn("late", F.coalesce(after > self.allowance_days * MICROS_PER_DAY, F.lit(False))))

    def late_deliveries(self) -> DataFrame:
        """The side output of deliveries, first or not, that came too late."""
        return self.dated_deliveries().filter("late").select(*DELIVERY_KEY, "business_date")

    def result(self) -> DataFrame:
        counted = self.dated_deliveries().filter("first and not late").select(*DELIVERY_KEY, "business_date")
        return self.totals_of(counted, "business_date", "debitAccount")


class IncrementalTotals(DeliveryTotals):
    """Totals by account pair of each file's latest delivery."""

    accounts = ["debitAccount", "creditAccount"]

    def result(self) -> DataFrame:
        latest = self.deliveries.read().groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
        return self.totals_of(latest, *self.accounts)


def daily_totals_stream(spark: SparkSession, source_dir: str, file_glob: str, table_dir: str,
                        checkpoint_dir: str, allowance_days: int = 7,
                        max_files_per_trigger: int | None = None) -> DailyTotalsStream:
    tables = DailyTotalsStream(spark, table_dir, allowance_days)
    stream = read_stream(spark, source_dir, file_glob, LINE_SCHEMA, max_files_per_trigger)
    run_batches(stream, tables.apply, checkpoint_dir)
    return tables


def incremental_totals(spark: SparkSession, source_dir: str, file_glob: str, table_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None) -> IncrementalTotals:
    tables = IncrementalTotals(spark, table_dir)
    stream = read_stream(spark, source_dir, file_glob, LINE_SCHEMA, max_files_per_trigger)
    run_batches(stream, tables.apply, checkpoint_dir)
    return tables


# ---------------------------------------------------------------------------
# Jobs over a folder of tables: each reads its table as a stream and runs
# until it has caught up.


def ledger_stream_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "ledger_stream_daily_totals")
    return daily_totals_stream(spark, tables_dir, "ledger_file_lines.parquet", f"{out}/tables", f"{out}/checkpoint").result()


def ledger_incremental_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "ledger_incremental_totals")
    return incremental_totals(spark, tables_dir, "ledger_file_lines.parquet", f"{out}/tables", f"{out}/checkpoint").result()
