"""Exact order-statistic selection per group.

Both operators avoid sorting a whole group in one task: they first count
rows per (group, value) or per (group, range of hashes), which map-side
partial aggregation shrinks, and order only those counts; a group with too
many distinct values is narrowed digit by digit instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import checkpointed, shared_dir

_POSITIVE_63 = 0x7FFFFFFFFFFFFFFF

# Groups with at most this many distinct values are ordered in one window;
# wider ones go through the radix selection.
WINDOW_VALUES = 1 << 20
DIGIT_BITS = 16
_SIGN_BIT = -(1 << 63)


def lower_medians(counts: DataFrame, group: str, value: str, count: str,
                  window_values: int = WINDOW_VALUES) -> DataFrame:
    """The lower median of ``value`` per ``group``: the element at position
    ceil(n / 2) of the group's values in ascending order.

    ``counts`` holds one row per (group, value) with its multiplicity in
    ``count``; ``value`` is a whole number that fits 64 bits.  Returns
    (group, median).  When every group has at most ``window_values``
    distinct values (one small aggregate checks), each group's values are
    ordered in one window; otherwise the exact radix selection runs, which
    never orders more than 65,536 rows of one group in a task.
    """
    widest = counts.groupBy(group).agg(F.count(F.lit(1)).alias("w")).agg(F.max("w")).first()[0] or 0
    if widest <= window_values:
        return _window_medians(counts, group, value, count)
    return _radix_medians(counts, group, value, count)


def _window_medians(counts: DataFrame, group: str, value: str, count: str) -> DataFrame:
    running = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    ranked = (counts.withColumn("_cum", F.sum(count).over(running))
              .withColumn("_n", F.sum(count).over(whole)))
    return (ranked.filter(F.col("_cum") >= F.expr("(_n + 1) div 2"))
            .groupBy(group).agg(F.min(value).alias("median")))


def _radix_medians(counts: DataFrame, group: str, value: str, count: str) -> DataFrame:
    """Exact selection by 16-bit digits, most significant first.

    Values are mapped to unsigned order (sign bit flipped).  Each pass
    counts the remaining candidates of every group by their next digit (at
    most 65,536 rows per group), finds the digit holding the wanted rank,
    and keeps only the candidates with that digit, so the candidates shrink
    each pass and no pass orders more than one digit's histogram.
    """
    shared_dir(counts.sparkSession)
    keyed = counts.select(group, F.col(value).cast("bigint").alias("_v"), F.col(count).alias("_c"),
                          F.col(value).cast("bigint").bitwiseXOR(F.lit(_SIGN_BIT)).alias("_u"))
    wanted = (keyed.groupBy(group).agg(F.sum("_c").alias("_n"))
              .select(group, F.expr("(_n + 1) div 2").alias("_r")))
    candidates = keyed
    for shift in (48, 32, 16, 0):
        digit = F.shiftrightunsigned(F.col("_u"), shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
        hist = (candidates.groupBy(group, digit.alias("_d"))
                .agg(F.sum("_c").alias("_dc"), F.min("_v").alias("_dv")))
        running = Window.partitionBy(group).orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        placed = (hist.withColumn("_cum", F.sum("_dc").over(running)).join(wanted, group)
                  .filter(F.col("_cum") >= F.col("_r")))
        chosen = (placed.groupBy(group)
                  .agg(F.min(F.struct("_d", (F.col("_r") - (F.col("_cum") - F.col("_dc"))).alias("_r2"),
                                      "_dv")).alias("_pick"))
                  .select(group, F.col("_pick._d").alias("_d"), F.col("_pick._r2").alias("_r"),
                          F.col("_pick._dv").alias("_dv"))
                  .checkpoint(eager=True))
        if shift == 0:
            return chosen.select(group, F.col("_dv").alias("median"))
        candidates = (candidates.withColumn("_d", digit)
                      .join(chosen.select(group, "_d"), [group, "_d"], "left_semi").drop("_d")
                      .checkpoint(eager=True))
        wanted = chosen.select(group, "_r")
    raise AssertionError("unreachable")


def hash_bounds(rate: float) -> list[int]:
    """Bounds between the ranges in which the hashes of a group are counted.

    The hashes to take from a large group end close to the share ``rate`` of
    all hashes, the closer the larger the group.  The ranges get narrower
    towards that point, so the one where they end holds few rows of any group.
    """
    shares = [1.0, *[1 + side * 4.0 ** -k for k in range(1, 9) for side in (1, -1)], *[1 + 4.0 ** k for k in range(20)]]
    return sorted({bound for share in shares if 0 < (bound := int(rate * share * 2 ** 63)) < 2 ** 63})


def smallest_k_by_hash(df: DataFrame, group: str, key_cols: list[str], rate: float, seed: int) -> DataFrame:
    """Exactly ceil(rate * n) rows of each group of n rows: those with the
    smallest seeded hash of ``key_cols`` (ties by the key itself).

    The hash gives every row the same chance and the same seed gives the
    same rows.  Counts per group and range of hashes (see ``hash_bounds``)
    find the range holding the cut; rows below it are taken whole and only
    that range is ranked row by row.
    """
    row_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]).bitwiseAND(F.lit(_POSITIVE_63))
    place = sum(((F.col("_h") >= F.lit(bound)).cast("int") for bound in hash_bounds(rate)), F.lit(0))
    counts = (df.select(group, row_hash.alias("_h")).groupBy(group, place.alias("_range"))
              .agg(F.count(F.lit(1)).alias("_c"), F.min("_h").alias("_low"), F.max("_h").alias("_high")))
    running = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_rows = F.sum("_c").over(Window.partitionBy(group))
    # One row per group.  Written first, it joins as a table of its own, where
    # adaptive execution can split the rows of a large group.
    cut = checkpointed(
        counts.withColumn("_before", F.sum("_c").over(running) - F.col("_c")).withColumn("_n", all_rows)
        .withColumn("_left", F.expr(f"CAST(ceil(CAST('{rate:.12f}' AS DECIMAL(20, 12)) * _n) AS BIGINT) - _before"))
        .filter((F.col("_left") > 0) & (F.col("_left") <= F.col("_c"))).select(group, "_low", "_high", "_left"))
    placed = df.join(cut, group).withColumn("_h", row_hash).filter(F.col("_h") <= F.col("_high"))
    # Rows below the range need no rank, and each is dealt out by its own hash.
    below = F.col("_h") < F.col("_low")
    placed = placed.withColumn("_own", F.when(below, F.col("_h"))).repartition(group, "_own")
    rank = F.row_number().over(Window.partitionBy(group, "_own").orderBy("_h", *key_cols))
    return placed.withColumn("_r", rank).filter(below | (F.col("_r") <= F.col("_left"))).select(*df.columns)
