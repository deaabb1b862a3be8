"""Ordered scans within groups that stay parallel when a group is huge.

A running state over the rows of one file (in line order) is usually a
window partitioned by file, which puts a whole file in one task.  Here the
rows are cut into blocks of consecutive line numbers: each block is scanned
on its own, the per-block summaries (one row per block) are scanned per
file, and the two are combined.  No task sees more than one block or more
than one file's block summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16


def _apply(state: Column, from_out: Column, from_in: Column) -> Column:
    """Apply a two-state transition (given by its results for start False
    and start True) to ``state``."""
    return F.when(state, from_in).otherwise(from_out)


def _local_starts(df: DataFrame, partition: list[str], order: str, from_out: str, from_in: str) -> DataFrame:
    """Add ``_s_out`` and ``_s_in``: the state at the start of each row when
    its partition starts in state False and True respectively.

    A transition on two states is the identity, a swap, or a constant.  The
    state before a row is the value of the last constant transition before
    it, flipped once per swap since then; with no constant before it, the
    initial state flipped once per swap.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_const = F.col(from_out) == F.col(from_in)
    is_swap = F.col(from_out) & ~F.col(from_in)
    df = df.withColumn("_swaps", F.sum(F.when(is_swap, 1).otherwise(0)).over(upto))
    last_const = F.last(F.when(is_const, F.struct(F.col(from_out).alias("c"), F.col("_swaps").alias("k"))),
                        ignorenulls=True).over(before)
    swaps_before = F.coalesce(F.sum(F.when(is_swap, 1).otherwise(0)).over(before), F.lit(0))
    df = df.withColumn("_lc", last_const).withColumn("_sb", swaps_before)
    flipped_since_const = ((F.col("_sb") - F.col("_lc.k")) % 2) == 1
    from_const = F.col("_lc.c") != flipped_since_const
    flips = (F.col("_sb") % 2) == 1
    return (df.withColumn("_s_out", F.when(F.col("_lc").isNotNull(), from_const).otherwise(flips))
            .withColumn("_s_in", F.when(F.col("_lc").isNotNull(), from_const).otherwise(~flips))
            .drop("_swaps", "_lc", "_sb"))


def two_state_scan(df: DataFrame, group: str, order: str, from_out: str, from_in: str,
                   out: str = "start", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out``: the state at the start of each row, when every group
    starts in state False and each row moves the state from s to
    ``from_in`` if s else ``from_out``."""
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_rows)))
    local = _local_starts(blocked, [group, "_blk"], order, from_out, from_in)
    end_out = _apply(F.col("_s_out"), F.col(from_out), F.col(from_in))
    end_in = _apply(F.col("_s_in"), F.col(from_out), F.col(from_in))
    blocks = (local.groupBy(group, "_blk")
              .agg(F.max_by(F.struct(end_out.alias("e_out"), end_in.alias("e_in")), F.col(order)).alias("_e"))
              .select(group, "_blk", F.col("_e.e_out").alias("_b_out"), F.col("_e.e_in").alias("_b_in")))
    block_starts = (_local_starts(blocks, [group], "_blk", "_b_out", "_b_in")
                    .select(group, "_blk", F.col("_s_out").alias("_blk_start")))
    joined = local.join(block_starts, [group, "_blk"])
    return (joined.withColumn(out, F.when(F.col("_blk_start"), F.col("_s_in")).otherwise(F.col("_s_out")))
            .drop("_blk", "_s_out", "_s_in", "_blk_start"))


def last_marker(df: DataFrame, group: str, order: str, marker: Column | str, out: str,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out``: the ``order`` value of the last row at or before each row
    (within its group) for which ``marker`` holds."""
    marker = F.col(marker) if isinstance(marker, str) else marker
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_rows)))
    w = (Window.partitionBy(group, "_blk").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = blocked.withColumn("_lm", F.max(F.when(marker, F.col(order))).over(w))
    per_block = local.groupBy(group, "_blk").agg(F.max("_lm").alias("_bm"))
    wb = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prev = per_block.select(group, "_blk", F.max("_bm").over(wb).alias("_pm"))
    return (local.join(prev, [group, "_blk"])
            .withColumn(out, F.coalesce(F.col("_lm"), F.col("_pm")))
            .drop("_blk", "_lm", "_pm"))


def previous_row(df: DataFrame, group: str, order: Column, block: Column, value: Column,
                 out: str = "previous") -> DataFrame:
    """Add ``out``: ``value`` of the row before each row within its group,
    in ``order`` (null for the first row).

    ``block`` must not decrease along ``order`` within a group (for
    example a day bucket of a timestamp that leads ``order``).  Rows are
    ordered within (group, block); each block's last value is looked up
    by a window over the blocks of the group, so a group with very many
    rows is spread over as many tasks as it has blocks.
    """
    staged = df.withColumn("_blk", block).withColumn("_ord", order).withColumn("_val", value)
    local = staged.withColumn("_local_prev", F.lag("_val").over(Window.partitionBy(group, "_blk").orderBy("_ord")))
    lasts = (staged.groupBy(group, "_blk")
             .agg(F.max_by("_val", "_ord").alias("_last")))
    before = (lasts.withColumn("_before", F.lag("_last").over(Window.partitionBy(group).orderBy("_blk")))
              .select(group, "_blk", "_before"))
    return (local.join(before, [group, "_blk"])
            .withColumn(out, F.coalesce(F.col("_local_prev"), F.col("_before")))
            .drop("_blk", "_ord", "_val", "_local_prev", "_before"))
