"""Active accounts of any period, from small summaries that are kept.

A summary is a sketch of the accounts named on one posting date.  Sketches of the
same account twice are no different from once, so files may be taken in again, in
any order, and a period of days needs only the sketches of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.fixed_width import is_entry_line, ledger_field, yyyymmdd
from recordflow.plans.ledger import ledger_lines
from recordflow.session import work_dir

#: Binary logarithm of a sketch's size: counts are off by about 1.2% on average.
SKETCH_SIZE = 13
SUMMARY_SCHEMA = "posting_date date, accounts binary"


def add_activity(lines: DataFrame, summary_path: str) -> None:
    """Add a summary of the accounts in these lines to the stored ones.
    Earlier lines are not read again."""
    entries = lines.filter(is_entry_line("line")).select(
        yyyymmdd(ledger_field("line", "posting_date")).alias("posting_date"),
        F.explode(F.array(ledger_field("line", "debitAccount"), ledger_field("line", "creditAccount"))).alias("account"))
    (entries.filter(F.col("posting_date").isNotNull() & (F.col("account") != ""))
     .groupBy("posting_date").agg(F.hll_sketch_agg("account", SKETCH_SIZE).alias("accounts"))
     .write.mode("append").parquet(summary_path))


def active_accounts(summaries: DataFrame, periods: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """For every stored date, the estimated number of different accounts active
    in the last so many days, the date included: active_7 and so on."""
    days = summaries.groupBy("posting_date").agg(F.hll_union_agg("accounts").alias("accounts"))
    ends = days.select(F.col("posting_date").alias("end"))
    offsets = F.sequence(F.lit(0), F.lit(max(periods) - 1))
    # Each day counts for the stored dates that follow it within the longest period.
    spread = (days.select("accounts", F.posexplode(offsets).alias("age", "_"), "posting_date")
              .select("accounts", "age", F.date_add("posting_date", F.col("age")).alias("end")).join(ends, "end"))
    within = lambda n: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("accounts"))))
    return spread.groupBy(F.col("end").alias("posting_date")).agg(
        *[within(n).cast("double").alias(f"active_{n}") for n in periods])


def ledger_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the summaries of all ledger files to a new folder under the
    shared folder, and count from there."""
    path = f"{work_dir(spark, 'ledger_active_accounts')}/summaries"
    add_activity(ledger_lines(spark, tables_dir), path)
    return active_accounts(spark.read.schema(SUMMARY_SCHEMA).parquet(path))
