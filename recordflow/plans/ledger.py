"""Ledger jobs over raw fixed-width ledger lines.

Input rows are (file_name, arrived_at, line_no, line): one row per physical
line of one delivery of a ledger file.  An entry line does not start with
the header marker and is longer than 130 characters; debit account, credit
account and amount sit at fixed character positions (see
``recordflow.functions.fixed_width``).

Every job reads only the columns it needs, parses the fields it needs with
built-in expressions, and aggregates with map-side partial aggregation, so
the shuffles carry a few narrow columns.  Jobs that count a file once use
the latest delivery of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.fixed_width import (
    HEADER_PREFIX,
    MIN_ENTRY_LENGTH,
    file_business_date,
    file_entity,
    is_entry_line,
    is_header_line,
    ledger_field,
    yyyymmdd,
)
from recordflow.functions.numbers import parse_int64, whole_amount
from recordflow.operators.deliveries import (
    LINE_KEY,
    distinct_lines,
    latest_deliveries,
    latest_delivery_keys,
)
from recordflow.operators.ranking import top_k
from recordflow.operators.selection import lower_medians
from recordflow.session import checkpointed
from recordflow.sources.tables import read_table

DEFAULT_ACCOUNT = "21611017"
LINES_TABLE = "ledger_file_lines"

TOTAL_TYPE = "decimal(38,0)"
AMOUNT_TYPE = "decimal(28,0)"

MICROS_PER_DAY = 86_400_000_000


# ---------------------------------------------------------------------------
# Entry parsing


def parse_entries(lines: DataFrame, fields: tuple[str, ...] = ("debitAccount", "creditAccount")) -> DataFrame:
    """Entry lines with their parsed fields, one row per physical line.

    Columns: file_name, arrived_at, line_no, the requested layout fields,
    amount_text (the stripped amount field) and value (``decimal(28,0)``,
    null when the amount is malformed).  Copies of a physical line are
    dropped after the projection, so that shuffle carries narrow rows.
    """
    line = F.col("line")
    amount_text = ledger_field(line, "amount")
    cols = [F.col(c) for c in LINE_KEY]
    cols += [ledger_field(line, name).alias(name) for name in fields]
    cols += [amount_text.alias("amount_text"), whole_amount(amount_text).alias("value")]
    return distinct_lines(lines.filter(is_entry_line(line)).select(*cols))


def latest_entries(lines: DataFrame, fields: tuple[str, ...] = ("debitAccount", "creditAccount")) -> DataFrame:
    """Parsed entries (see ``parse_entries``) of the latest delivery of
    each file.

    Lines are parsed and narrowed before they meet the latest-delivery
    table, so whatever join strategy runs, it moves parsed fields rather
    than whole lines."""
    return latest_deliveries(parse_entries(lines, fields), latest_delivery_keys(lines))


def good_entries(lines: DataFrame, fields: tuple[str, ...] = ("debitAccount", "creditAccount")) -> DataFrame:
    """Entries of the latest delivery of each file whose amount is a whole
    number; malformed amounts are left out."""
    return latest_entries(lines, fields).filter(F.col("value").isNotNull())


def malformed_amounts(lines: DataFrame) -> DataFrame:
    """Entry lines, of every delivery, whose amount is not a whole 64-bit
    number: file_name, arrived_at, line_no, debitAccount, amount_text."""
    return (parse_entries(lines, ("debitAccount",))
            .filter(F.col("value").isNull())
            .select(*LINE_KEY, "debitAccount", "amount_text"))


# ---------------------------------------------------------------------------
# Account totals


def account_summary(lines: DataFrame, file_name: str, account: str = DEFAULT_ACCOUNT) -> DataFrame:
    """Totals of one file's latest delivery for one debit account, by credit
    account.  A malformed amount on any entry line of the file, whatever its
    account, fails the job.

    Delivery, amount and account are tested in this order by one conditional.
    The optimizer may move a filter, but not parts of it, so a bad line of a
    replaced delivery never fails the job.
    """
    one_file = lines.filter(F.col("file_name") == F.lit(file_name))
    latest = latest_delivery_keys(one_file).withColumnRenamed("arrived_at", "latest_at")
    entries = parse_entries(one_file, ("debitAccount", "creditAccount")).join(latest, "file_name")
    checked = entries.filter(
        F.when(F.col("arrived_at") != F.col("latest_at"), F.lit(False))
        .when(F.col("value").isNull(),
               F.raise_error(F.concat(F.lit("malformed amount in "), F.col("file_name"),
                                      F.lit(" line "), F.col("line_no").cast("string"),
                                      F.lit(": '"), F.col("amount_text"), F.lit("'"))))
        .otherwise(F.col("debitAccount") == F.lit(str(account))))
    return (checked.groupBy("debitAccount", "creditAccount")
            .agg(F.sum("value").cast(TOTAL_TYPE).alias("total_value")))


def pair_totals(entries: DataFrame) -> DataFrame:
    """Exact totals and entry counts per (debitAccount, creditAccount)."""
    return (entries.groupBy("debitAccount", "creditAccount")
            .agg(F.sum("value").cast(TOTAL_TYPE).alias("total_value"),
                 F.count(F.lit(1)).alias("n_entries")))


def account_summary_all_files(lines: DataFrame, account: str = DEFAULT_ACCOUNT) -> DataFrame:
    """Totals of one debit account by credit account over the latest
    delivery of every file; malformed amounts are set aside."""
    entries = good_entries(lines).filter(F.col("debitAccount") == F.lit(str(account)))
    return pair_totals(entries)


def totals_all_accounts(lines: DataFrame) -> DataFrame:
    """Totals of every (debit, credit) pair over the latest deliveries."""
    return pair_totals(good_entries(lines))


def currency_totals(lines: DataFrame) -> DataFrame:
    """Totals and entry counts per (debitAccount, currency) over the latest
    deliveries, so amounts in different currencies are never added
    together.  The currency is positions 98-101, stripped."""
    entries = good_entries(lines, ("debitAccount", "currency"))
    return (entries.groupBy("debitAccount", "currency")
            .agg(F.sum("value").cast(TOTAL_TYPE).alias("total_value"),
                 F.count(F.lit(1)).alias("n_entries")))


def trial_balance(lines: DataFrame) -> DataFrame:
    """Debit total, credit total and balance of every account.

    Each entry becomes a debit row and a credit row, so one aggregation
    (one shuffle) gives both sides without a join."""
    entries = good_entries(lines)
    zero = F.lit(0).cast(AMOUNT_TYPE)
    sides = entries.select(F.inline(F.array(
        F.struct(F.col("debitAccount").alias("account"), F.col("value").alias("dr"), zero.alias("cr")),
        F.struct(F.col("creditAccount").alias("account"), zero.alias("dr"), F.col("value").alias("cr")))))
    totals = sides.groupBy("account").agg(F.sum("dr").cast(TOTAL_TYPE).alias("debit_total"),
                                          F.sum("cr").cast(TOTAL_TYPE).alias("credit_total"))
    return totals.withColumn("balance", (F.col("debit_total") - F.col("credit_total")).cast(TOTAL_TYPE))


def top_credit_accounts(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` credit accounts with the largest totals of each debit
    account, ties by credit account."""
    totals = pair_totals(good_entries(lines))
    ranked = top_k(totals, ["debitAccount"],
                   [F.col("total_value").desc(), F.col("creditAccount").asc()], k)
    return ranked.select("debitAccount", "rank", "creditAccount", "total_value")


def daily_totals(lines: DataFrame) -> DataFrame:
    """Total and entry count per (posting date, debit account); invalid
    posting dates form one null-date group per account."""
    entries = good_entries(lines, ("debitAccount", "posting_date"))
    return (entries.withColumn("posting_date", yyyymmdd("posting_date"))
            .groupBy("posting_date", "debitAccount")
            .agg(F.sum("value").cast(TOTAL_TYPE).alias("total_value"),
                 F.count(F.lit(1)).alias("n_entries")))


def running_balance(lines: DataFrame) -> DataFrame:
    """Each debit account's daily total and running total over posting
    dates.  The window runs over daily totals, one row per account and
    day, not over entries."""
    days = (daily_totals(lines).filter(F.col("posting_date").isNotNull())
            .select("debitAccount", "posting_date", F.col("total_value").alias("day_total")))
    w = (Window.partitionBy("debitAccount").orderBy("posting_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.withColumn("running_total", F.sum("day_total").over(w).cast(TOTAL_TYPE))


def entity_day_over_day(lines: DataFrame) -> DataFrame:
    """Each entity's total per business date, beside the total of its
    previous business date with entries."""
    entries = good_entries(lines, ())
    days = (entries.select(file_entity("file_name").alias("entity"),
                           file_business_date("file_name").alias("business_date"), "value")
            .filter(F.col("business_date").isNotNull())
            .groupBy("entity", "business_date")
            .agg(F.sum("value").cast(TOTAL_TYPE).alias("total_value")))
    w = Window.partitionBy("entity").orderBy("business_date")
    return (days.withColumn("prev_date", F.lag("business_date").over(w))
            .withColumn("prev_total", F.lag("total_value").over(w))
            .withColumn("change", (F.col("total_value") - F.col("prev_total")).cast(TOTAL_TYPE)))


def reversal_matching(lines: DataFrame) -> DataFrame:
    """Negative (reversal) entries against positive entries of the same
    accounts and absolute amount; zero amounts count as neither."""
    entries = good_entries(lines)
    groups = (entries.groupBy("debitAccount", "creditAccount", F.abs("value").alias("amount"))
              .agg(F.count(F.when(F.col("value") > 0, 1)).alias("n_positive"),
                   F.count(F.when(F.col("value") < 0, 1)).alias("n_negative")))
    return (groups.filter(F.col("n_negative") > 0)
            .withColumn("amount", F.col("amount").cast(AMOUNT_TYPE))
            .withColumn("unmatched", F.greatest(F.lit(0).cast("bigint"),
                                                F.col("n_negative") - F.col("n_positive"))))


# ---------------------------------------------------------------------------
# Amount distributions


def amount_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact entry count and approximate 50th, 90th and 99th percentiles of
    the amounts of each debit account.  The percentile sketch merges
    partial sketches, so a hot account does not gather its rows in one
    task; its rank error is at most ``1 / accuracy`` of the count."""
    entries = good_entries(lines, ("debitAccount",))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (entries.groupBy("debitAccount")
            .agg(F.count(F.lit(1)).alias("n_entries"), q.alias("q"))
            .select("debitAccount", "n_entries",
                    *[F.col("q")[i].cast(AMOUNT_TYPE).alias(name)
                      for i, name in enumerate(["p50", "p90", "p99"])]))


def amount_outliers(lines: DataFrame, min_entries: int = 20, threshold: float = 10.0) -> DataFrame:
    """Entries far from their debit account's typical amount.

    For accounts with at least ``min_entries`` entries, m is the lower
    median of the amounts and mad the lower median of the absolute
    deviations from m; an entry is an outlier when its deviation exceeds
    ``threshold * mad`` (accounts with mad 0 have none).

    Both medians are exact and come from one table of amount counts per
    (account, amount), checkpointed once: it is far smaller than the
    entries, and its running counts sort distinct amounts, not rows.  The
    entries are read again only for the final comparison, against one row
    of (m, mad) per account.
    """
    entries = good_entries(lines, ("debitAccount",)).select(*LINE_KEY, "debitAccount", "value")
    counts = checkpointed(entries.groupBy("debitAccount", "value").agg(F.count(F.lit(1)).alias("c")))
    big = (counts.groupBy("debitAccount").agg(F.sum("c").alias("n"))
           .filter(F.col("n") >= min_entries).select("debitAccount"))
    counted = counts.join(big, "debitAccount", "left_semi")
    medians = lower_medians(counted, "debitAccount", "value", "c").withColumnRenamed("median", "m")
    deviations = (counted.join(medians, "debitAccount")
                  .groupBy("debitAccount", F.abs(F.col("value") - F.col("m")).alias("dev"))
                  .agg(F.sum("c").alias("c")))
    mads = lower_medians(deviations, "debitAccount", "dev", "c").withColumnRenamed("median", "mad")
    params = medians.join(mads.filter(F.col("mad") > 0), "debitAccount")
    deviation = F.abs(F.col("value") - F.col("m"))
    return (entries.join(params, "debitAccount")
            .filter(deviation > F.col("mad") * F.lit(threshold))
            .select(*LINE_KEY, "debitAccount",
                    F.col("value").cast(AMOUNT_TYPE).alias("amount"),
                    (deviation.cast("double") / F.col("mad").cast("double")).alias("deviation")))


# ---------------------------------------------------------------------------
# Line and file checks


def amount_quarantine(lines: DataFrame) -> DataFrame:
    """Every entry line, of every delivery, with a malformed amount."""
    return malformed_amounts(lines)


def account_format_check(lines: DataFrame, width: int = 8) -> DataFrame:
    """Ill-formed debit and credit account values (not exactly ``width``
    ASCII digits) with the number of entry lines carrying each."""
    entries = parse_entries(lines)
    sides = entries.select(F.inline(F.array(
        F.struct(F.lit("debit").alias("side"), F.col("debitAccount").alias("account")),
        F.struct(F.lit("credit").alias("side"), F.col("creditAccount").alias("account")))))
    well_formed = F.col("account").rlike(rf"\A[0-9]{{{width}}}\z")
    return sides.filter(~well_formed).groupBy("side", "account").agg(F.count(F.lit(1)).alias("n"))


def file_check(lines: DataFrame) -> DataFrame:
    """Per delivery: counts of line kinds and malformed amounts, the total of
    the well-formed amounts and whether the delivery is fit to load."""
    line = F.col("line")
    header = is_header_line(line)
    entry = is_entry_line(line)
    value = whole_amount(ledger_field(line, "amount"))
    flags = lines.select(
        *LINE_KEY,
        (line == "").alias("blank"),
        header.alias("header"),
        (~header & (line != "") & ~entry).alias("short"),
        entry.alias("entry"),
        (entry & value.isNull()).alias("bad"),
        F.when(entry, value).alias("value"),
        F.when(F.col("line_no") == 1, header).alias("first_is_header"))
    per_line = distinct_lines(flags)
    def n_if(flag: str):
        return F.count(F.when(F.col(flag), 1))

    checked = per_line.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("n_lines"), n_if("blank").alias("n_blank"),
        n_if("header").alias("n_headers"), n_if("short").alias("n_short"),
        n_if("entry").alias("n_entries"), n_if("bad").alias("n_bad_amount"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(TOTAL_TYPE).alias("total_value"),
        F.coalesce(F.max("first_is_header"), F.lit(False)).alias("first_is_header"))
    return (checked.withColumn("valid", (F.col("n_bad_amount") == 0) & F.col("first_is_header"))
            .drop("first_is_header"))


TRAILER_PREFIX = "FTA999999"


def trailer_check(lines: DataFrame) -> DataFrame:
    """Per delivery, the line count its trailer declares against the lines
    actually between the first header and the trailer.

    The trailer is the last line starting with ``FTA999999``; its amount
    positions hold the declared count.  ``long_trailer`` flags trailers
    longer than 130 characters, which the entry rule reads as entries.
    ``ok`` holds when a trailer exists, is the last line, and its count
    matches.
    """
    line = F.col("line")
    is_trailer = line.startswith(TRAILER_PREFIX)
    per_line = distinct_lines(lines.select(
        *LINE_KEY,
        F.when(line.startswith(HEADER_PREFIX), F.col("line_no")).alias("header_no"),
        F.when(is_trailer, F.struct(F.col("line_no").alias("no"),
                                    F.length(line).alias("len"),
                                    ledger_field(line, "amount").alias("count_text"))).alias("trailer")))
    per_delivery = per_line.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("line_no").alias("_last"),
        F.min("header_no").alias("header_line_no"),
        F.max("trailer").alias("_t"))
    declared = parse_int64(F.col("_t.count_text"))
    actual = F.col("_t.no") - F.col("header_line_no") - 1
    return per_delivery.select(
        "file_name", "arrived_at", "n_lines", "header_line_no",
        F.col("_t.no").alias("trailer_line_no"),
        declared.alias("declared_lines"),
        actual.alias("actual_lines"),
        F.coalesce(F.col("_t.no") == F.col("_last"), F.lit(False)).alias("trailer_is_last"),
        F.coalesce(F.col("_t.len") > MIN_ENTRY_LENGTH, F.lit(False)).alias("long_trailer"),
        F.coalesce((declared == actual) & (F.col("_t.no") == F.col("_last")), F.lit(False)).alias("ok"))


def late_files(lines: DataFrame, allowance_days: int = 7) -> DataFrame:
    """Deliveries that arrived more than ``allowance_days`` after their
    business date at 00:00 UTC, with the whole days late."""
    deliveries = lines.select("file_name", "arrived_at").distinct()
    bd = file_business_date("file_name")
    late_micros = F.unix_micros(F.col("arrived_at")) - F.unix_date(F.col("business_date")).cast("bigint") * MICROS_PER_DAY
    return (deliveries.withColumn("business_date", bd)
            .withColumn("late_micros", late_micros)
            .filter(F.col("late_micros") > F.lit(allowance_days * MICROS_PER_DAY))
            .select("file_name", "arrived_at", "business_date",
                    (F.col("late_micros") / F.lit(MICROS_PER_DAY)).cast("int").alias("days_late")))


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether all their deliveries hold
    exactly the same (line_no, line) pairs.

    Exact without gathering a file in one task: a file's deliveries are
    identical when every (line_no, line) pair of the file occurs in all of
    them, so the lines are grouped by (file_name, line_no, line), which
    spreads a large file over many tasks.
    """
    deliveries = lines.select("file_name", "arrived_at").distinct()
    files = (deliveries.groupBy("file_name")
             .agg(F.count(F.lit(1)).alias("n_deliveries"),
                  F.min("arrived_at").alias("first_arrived_at"),
                  F.max("arrived_at").alias("last_arrived_at"))
             .filter(F.col("n_deliveries") >= 2))
    repeated = distinct_lines(lines.select(*LINE_KEY, "line").join(files.select("file_name"), "file_name", "left_semi"))
    pairs = repeated.groupBy("file_name", "line_no", "line").agg(F.count(F.lit(1)).alias("k"))
    agreement = (pairs.join(files.select("file_name", "n_deliveries"), "file_name")
                 .groupBy("file_name")
                 .agg(F.min(F.col("k") == F.col("n_deliveries")).alias("identical")))
    return (files.join(agreement, "file_name", "left")
            .withColumn("identical", F.coalesce(F.col("identical"), F.lit(True))))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Entry lines occurring more than once within one delivery."""
    entries = distinct_lines(lines.filter(is_entry_line("line")).select(*LINE_KEY, "line"))
    return (entries.groupBy("file_name", "arrived_at", "line").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= 2))


# ---------------------------------------------------------------------------
# Entry table


def entry_table(lines: DataFrame) -> DataFrame:
    """Typed entries of every delivery with a well-formed amount:
    file_name, arrived_at, line_no, business_date, debitAccount,
    creditAccount, value."""
    entries = parse_entries(lines).filter(F.col("value").isNotNull())
    return entries.select("file_name", "arrived_at", "line_no",
                          file_business_date("file_name").alias("business_date"),
                          "debitAccount", "creditAccount", "value")


def write_entry_table(lines: DataFrame, out_dir: str, quarantine_dir: str) -> None:
    """Write the entry table partitioned by business date, and the entry
    lines with malformed amounts to a quarantine table.  Adaptive execution
    splits a large date over several tasks and files."""
    (entry_table(lines).hint("rebalance", "business_date")
     .write.partitionBy("business_date").parquet(out_dir))
    malformed_amounts(lines).write.parquet(quarantine_dir)


ENTRY_TABLE_SCHEMA = ("file_name string, arrived_at timestamp, line_no bigint, debitAccount string, "
                      "creditAccount string, value decimal(28,0), business_date date")


def read_entry_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The entry table written by ``write_entry_table``, with its explicit
    schema (an empty table has no files to infer one from)."""
    return (spark.read.schema(ENTRY_TABLE_SCHEMA).option("basePath", out_dir).parquet(out_dir)
            .select("file_name", "arrived_at", "line_no", "business_date",
                    "debitAccount", "creditAccount", "value"))


# ---------------------------------------------------------------------------
# Sampling


def sample_audit(lines: DataFrame, rate: float = 0.01, seed: int = 0) -> DataFrame:
    """A stratified sample: exactly ceil(rate * n) distinct entries of each
    debit account with n entries, the same for the same seed and input."""
    from recordflow.operators.selection import smallest_k_by_hash

    # The selection reads the entries twice (histogram, then rows); a
    # checkpoint keeps the parse, copy removal and join from running twice.
    entries = checkpointed(good_entries(lines))
    sample = smallest_k_by_hash(entries, "debitAccount", LINE_KEY, rate, seed)
    return sample.select(*LINE_KEY, "debitAccount", "creditAccount",
                         F.col("value").cast(AMOUNT_TYPE).alias("value"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES_TABLE)


def first_file_name(lines: DataFrame) -> str:
    """The first file name in code-point order (one small aggregate)."""
    return lines.agg(F.min("file_name")).first()[0]


def ledger_summary(spark: SparkSession, tables_dir: str, *, file_name: str | None = None,
                   account: str = DEFAULT_ACCOUNT) -> DataFrame:
    """Summary of one ledger file (by default the first file name in
    code-point order) for one debit account; fails when that file holds a
    malformed amount."""
    lines = ledger_lines(spark, tables_dir)
    return account_summary(lines, file_name or first_file_name(lines), account)


def ledger_summary_all_files(spark: SparkSession, tables_dir: str, *, account: str = DEFAULT_ACCOUNT) -> DataFrame:
    """Write the malformed entry lines of the latest deliveries to a
    quarantine table under the shared folder, and return the totals."""
    from recordflow.session import work_dir

    lines = ledger_lines(spark, tables_dir)
    quarantine = (latest_entries(lines, ("debitAccount",)).filter(F.col("value").isNull())
                  .select(*LINE_KEY, "debitAccount", "amount_text"))
    quarantine.write.parquet(f"{work_dir(spark, 'ledger_summary_all_files')}/quarantine")
    return account_summary_all_files(lines, account)


def ledger_totals_all_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals_all_accounts(ledger_lines(spark, tables_dir))


def ledger_currency_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency_totals(ledger_lines(spark, tables_dir))


def ledger_trial_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trial_balance(ledger_lines(spark, tables_dir))


def ledger_top_credit_accounts(spark: SparkSession, tables_dir: str, *, k: int = 5) -> DataFrame:
    return top_credit_accounts(ledger_lines(spark, tables_dir), k)


def ledger_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_totals(ledger_lines(spark, tables_dir))


def ledger_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_balance(ledger_lines(spark, tables_dir))


def ledger_entity_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_day_over_day(ledger_lines(spark, tables_dir))


def ledger_reversal_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reversal_matching(ledger_lines(spark, tables_dir))


def ledger_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_quantiles(ledger_lines(spark, tables_dir))


def ledger_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_outliers(ledger_lines(spark, tables_dir))


def ledger_amount_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_quarantine(ledger_lines(spark, tables_dir))


def ledger_account_format_check(spark: SparkSession, tables_dir: str, *, width: int = 8) -> DataFrame:
    return account_format_check(ledger_lines(spark, tables_dir), width)


def ledger_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_check(ledger_lines(spark, tables_dir))


def ledger_trailer_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailer_check(ledger_lines(spark, tables_dir))


def ledger_late_files(spark: SparkSession, tables_dir: str, *, allowance_days: int = 7) -> DataFrame:
    return late_files(ledger_lines(spark, tables_dir), allowance_days)


def ledger_duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_deliveries(ledger_lines(spark, tables_dir))


def ledger_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_lines(ledger_lines(spark, tables_dir))


def ledger_sample_audit(spark: SparkSession, tables_dir: str, *, rate: float = 0.01, seed: int = 42) -> DataFrame:
    return sample_audit(ledger_lines(spark, tables_dir), rate=rate, seed=seed)


def ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the partitioned entry table and its quarantine to a new folder
    under the shared folder, and return the entry table read back."""
    from recordflow.session import work_dir

    out = work_dir(spark, "ledger_entries")
    write_entry_table(ledger_lines(spark, tables_dir), f"{out}/entries", f"{out}/quarantine")
    return read_entry_table(spark, f"{out}/entries")


def account_components(lines: DataFrame) -> DataFrame:
    """Accounts grouped into connected sets by the entries between them:
    (account, component, size), component being the smallest account."""
    from recordflow.operators.components import connected_components

    entries = parse_entries(lines)
    pairs = (entries.select(F.col("debitAccount").alias("src"), F.col("creditAccount").alias("dst"))
             .distinct())
    vertices = (pairs.select(F.col("src").alias("id"))
                .unionByName(pairs.select(F.col("dst").alias("id")))
                .filter(F.col("id") != "").distinct())
    edges = pairs.filter((F.col("src") != "") & (F.col("dst") != ""))
    return (connected_components(vertices, edges)
            .select(F.col("id").alias("account"), "component", "size"))


def ledger_account_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_components(ledger_lines(spark, tables_dir))
