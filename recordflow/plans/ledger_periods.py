"""Ledger jobs that compare deliveries, months and days with each other.

They read the same lines as ``recordflow.plans.ledger`` and follow its rules for
entry lines, amounts and repeated rows.  Entries are first summed to small rows
per delivery, month or day; only those meet in windows and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.fixed_width import is_entry_line, ledger_field, yyyymmdd
from recordflow.operators.deliveries import DELIVERY_KEY, LINE_KEY, latest_deliveries, latest_delivery_keys
from recordflow.operators.intervals import as_of, overlapping_pairs
from recordflow.plans.ledger import (
    AMOUNT_TYPE, MICROS_PER_DAY, TOTAL_TYPE, good_entries, ledger_lines, parse_entries)
from recordflow.session import checkpointed

PAIR = ["debitAccount", "creditAccount"]


def delivery_order(lines: DataFrame) -> DataFrame:
    """Each delivery with the arrivals of the one before and after it."""
    by_arrival = Window.partitionBy("file_name").orderBy("arrived_at")
    return (lines.select(*DELIVERY_KEY).distinct()
            .withColumn("previous_at", F.lag("arrived_at").over(by_arrival))
            .withColumn("next_at", F.lead("arrived_at").over(by_arrival)))


def redelivery_changes(lines: DataFrame) -> DataFrame:
    """Account pairs whose total or entry count differs between a delivery and
    the one of the same file that it replaces.

    A total counts once for its own delivery and once, as the previous total,
    for the next one; so one aggregation compares all neighbours, also where a
    pair is missing on either side.
    """
    totals = (parse_entries(lines).filter(F.col("value").isNotNull()).groupBy(*DELIVERY_KEY, *PAIR)
              .agg(F.sum("value").cast(TOTAL_TYPE).alias("total"), F.count(F.lit(1)).alias("n")))
    none, no_entries = F.lit(0).cast(TOTAL_TYPE), F.lit(0).cast("bigint")
    side = lambda at, prev_total, total, prev_n, n: F.struct(
        at.alias("arrived_at"), prev_total.alias("prev_total"), total.alias("total"), prev_n.alias("prev_entries"),
        n.alias("n_entries"))
    own = F.when(F.col("previous_at").isNotNull(), side(F.col("arrived_at"), none, F.col("total"), no_entries, F.col("n")))
    later = F.when(F.col("next_at").isNotNull(), side(F.col("next_at"), F.col("total"), none, F.col("n"), no_entries))
    sums = ["prev_total", "total", "prev_entries", "n_entries"]
    compared = (totals.join(delivery_order(lines), DELIVERY_KEY)
                .select("file_name", *PAIR, F.inline(F.array_compact(F.array(own, later))))
                .groupBy("file_name", "arrived_at", *PAIR)
                .agg(*[F.sum(c).cast(TOTAL_TYPE if "total" in c else "bigint").alias(c) for c in sums]))
    return compared.filter((F.col("prev_total") != F.col("total")) | (F.col("prev_entries") != F.col("n_entries")))


def monthly_statement(lines: DataFrame) -> DataFrame:
    """Opening balance, debits, credits and closing balance of every account
    for each month in which it has an entry."""
    entries = (good_entries(lines, (*PAIR, "posting_date"))
               .withColumn("month", F.trunc(yyyymmdd("posting_date"), "month")).filter(F.col("month").isNotNull()))
    none = F.lit(0).cast(AMOUNT_TYPE)
    sides = entries.select("month", F.inline(F.array(
        F.struct(F.col("debitAccount").alias("account"), F.col("value").alias("debit"), none.alias("credit")),
        F.struct(F.col("creditAccount").alias("account"), none.alias("debit"), F.col("value").alias("credit")))))
    months = sides.groupBy("account", "month").agg(F.sum("debit").cast(TOTAL_TYPE).alias("debit_total"),
                                                   F.sum("credit").cast(TOTAL_TYPE).alias("credit_total"))
    earlier = Window.partitionBy("account").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    moved = F.col("debit_total") - F.col("credit_total")
    opening = F.coalesce(F.sum(moved.cast(TOTAL_TYPE)).over(earlier), F.lit(0)).cast(TOTAL_TYPE)
    return (months.withColumn("opening_balance", opening)
            .select("account", "month", "opening_balance", "debit_total", "credit_total",
                    (F.col("opening_balance") + moved).cast(TOTAL_TYPE).alias("closing_balance")))


def restated_months(lines: DataFrame, days: int = 5) -> DataFrame:
    """Debit accounts whose total or entry count of a posting month changed
    after the month was closed, ``days`` days into the next month.

    A delivery counted at the close if it had landed by then and its successor
    had not; today the last delivery counts.  Both sums come from one pass.
    """
    entries = (parse_entries(lines, ("debitAccount", "posting_date")).filter(F.col("value").isNotNull())
               .withColumn("month", F.trunc(yyyymmdd("posting_date"), "month")).filter(F.col("month").isNotNull()))
    per_delivery = (entries.groupBy(*DELIVERY_KEY, "month", "debitAccount")
                    .agg(F.sum("value").cast(TOTAL_TYPE).alias("value"), F.count(F.lit(1)).alias("n")))
    close = F.unix_date(F.date_add(F.add_months("month", 1), days)).cast("bigint") * MICROS_PER_DAY
    closed = (F.unix_micros("arrived_at") <= close) & (F.col("next_at").isNull() | (F.unix_micros("next_at") > close))
    now = F.col("next_at").isNull()
    total = lambda when, c, kind: F.sum(F.when(when, F.col(c)).otherwise(0)).cast(kind)
    return (per_delivery.join(delivery_order(lines), DELIVERY_KEY).groupBy("month", "debitAccount")
            .agg(total(closed, "value", TOTAL_TYPE).alias("closed_total"), total(now, "value", TOTAL_TYPE).alias("total"),
                 total(closed, "n", "bigint").alias("closed_entries"), total(now, "n", "bigint").alias("n_entries"))
            .filter((F.col("closed_total") != F.col("total")) | (F.col("closed_entries") != F.col("n_entries"))))


def double_bookings(lines: DataFrame, days: int = 3) -> DataFrame:
    """Entries of equal accounts, currency and amount from different files,
    each posted at most ``days`` days after the one before.

    Entries are counted per file and date first, so a frequent payment brings
    few rows to the task that puts its dates in order.  Those far from any other
    date or file of their payment are left out there.
    """
    same = [*PAIR, "currency", "amount"]
    entries = good_entries(lines, (*PAIR, "currency", "posting_date")).select(
        *PAIR, "currency", F.col("value").alias("amount"), yyyymmdd("posting_date").alias("date"), "file_name")
    booked = (entries.filter(F.col("date").isNotNull()).groupBy(*same, "date", "file_name")
              .agg(F.count(F.lit(1)).alias("n")))
    by_date = Window.partitionBy(*same).orderBy("date")
    near = lambda other: F.coalesce(F.abs(F.date_diff("date", other)) <= max(days, 0), F.lit(False))
    close = (booked.withColumn("follows", near(F.lag("date").over(by_date)))
             .withColumn("followed", near(F.lead("date").over(by_date)))
             .filter(F.col("follows") | F.col("followed")))
    first_date = F.max(F.when(~F.col("follows"), F.col("date"))).over(by_date)
    by_file = Window.partitionBy(*same, "first_date").orderBy("file_name")
    groups = (close.withColumn("first_date", first_date).withColumn("file", F.dense_rank().over(by_file))
              .groupBy(*same, "first_date")
              .agg(F.max("date").alias("last_date"), F.sum("n").cast("bigint").alias("n_entries"),
                   F.max("file").cast("bigint").alias("n_files")))
    # Only the groups found are kept, so reading them again doesn't repeat the search.
    return checkpointed(groups.filter(F.col("n_files") > 1)
                        .select(*same, "first_date", "last_date", "n_entries", "n_files"))


def file_overlaps(lines: DataFrame) -> DataFrame:
    """Pairs of files of one entity whose posting periods share a day.  A
    period runs from a file's first posting date to its last."""
    date = yyyymmdd(ledger_field("line", "posting_date"))
    entity = F.regexp_extract("file_name", r"\A[^_]*_([^_]*)_", 1)
    named = lines.filter(F.col("file_name").rlike(r"\A[^_]*_[^_]*_"))
    dated = named.filter(is_entry_line("line")).select(*DELIVERY_KEY, date.alias("date")).filter(F.col("date").isNotNull())
    periods = (latest_deliveries(dated, latest_delivery_keys(named)).groupBy("file_name")
               .agg(F.unix_date(F.min("date")).alias("first"), F.unix_date(F.max("date")).alias("last")))
    day = lambda name: F.date_from_unix_date(F.col(name).cast("int")).alias(name)
    return (overlapping_pairs(periods.withColumn("entity", entity), "entity", "file_name", "first", "last")
            .select("entity", F.col("item_a").alias("file_a"), F.col("item_b").alias("file_b"), day("overlap_from"),
                    day("overlap_to")))


def reversal_sources(lines: DataFrame) -> DataFrame:
    """Every negative entry with the booking that it may take back: the latest
    positive entry of the same accounts and amount up to its posting date, of
    that date the last one by file name and line number; null if there is none.

    Entries without a valid posting date are left out.
    """
    entries = (good_entries(lines, (*PAIR, "posting_date"))
               .withColumn("posting_date", yyyymmdd("posting_date")).filter(F.col("posting_date").isNotNull())
               .select(*LINE_KEY, *PAIR, F.abs("value").alias("amount"), "posting_date", (F.col("value") < 0).alias("negative"),
                       F.unix_date("posting_date").alias("day")))
    entries = checkpointed(entries.filter(F.col("amount") != 0))
    place = F.struct("file_name", "line_no")
    booked = entries.filter(~F.col("negative")).select(*PAIR, "amount", "day", place.alias("place"), F.struct(
        "posting_date", "file_name", "line_no").alias("source"))
    found = as_of(entries.filter("negative"), booked, [*PAIR, "amount"], "day", "place", "source", bucket=32)
    return found.select("file_name", "line_no", *PAIR, F.col("amount").cast(AMOUNT_TYPE).alias("amount"), "posting_date",
                        F.col("source.posting_date").alias("source_date"), F.col("source.file_name").alias("source_file"),
                        F.col("source.line_no").alias("source_line"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def ledger_redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivery_changes(ledger_lines(spark, tables_dir))


def ledger_monthly_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_statement(ledger_lines(spark, tables_dir))


def ledger_restated_months(spark: SparkSession, tables_dir: str, *, days: int = 5) -> DataFrame:
    return restated_months(ledger_lines(spark, tables_dir), days)


def ledger_double_bookings(spark: SparkSession, tables_dir: str, *, days: int = 3) -> DataFrame:
    return double_bookings(ledger_lines(spark, tables_dir), days)


def ledger_file_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_overlaps(ledger_lines(spark, tables_dir))


def ledger_reversal_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reversal_sources(ledger_lines(spark, tables_dir))
