"""Joins on time: overlapping periods, and the version valid at a moment.

Both are equi-joins, so Spark deals them out by key and time and splits what is
too large.  Neither compares all rows of a key with each other, nor gathers them
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sizes of the blocks that periods are filled with: 1, 2, 4, ... up to 2**LEVELS.
LEVELS = 12


def _blocks_of_point(point: Column) -> Column:
    """The block of each size that holds the point."""
    return F.array(*[F.struct(F.lit(level).alias("level"), F.shiftright(point, level).alias("block"))
                     for level in range(LEVELS + 1)])


def _blocks_of_period(first: Column, last: Column) -> Column:
    """The fewest blocks that fill a period exactly: two at most of each size
    but the largest."""
    found = []
    for level in range(LEVELS + 1):
        # Whole blocks of this size inside the period: from ``low`` up to, not including, ``high``.
        low = F.ceil(first / (1 << level)).cast("bigint")
        high = F.floor((last + 1) / (1 << level)).cast("bigint")
        block = lambda number: F.struct(F.lit(level).alias("level"), number.alias("block"))
        if level == LEVELS:
            inner = F.transform(F.sequence(low, high - 1), lambda number: F.struct(F.lit(LEVELS).alias("level"), number.alias("block")))
            found.append(F.when(low < high, inner))
        else:
            # The next size takes all but an odd one at either end.
            found += [F.when((low < high) & (low % 2 != 0), F.array(block(low))),
                      F.when((low < high) & (high % 2 != 0), F.array(block(high - 1)))]
    return F.flatten(F.array_compact(F.array(*found)))


def overlapping_pairs(periods: DataFrame, key: str, item: str, first: str, last: str) -> DataFrame:
    """Pairs of periods of one ``key`` that share a moment.

    ``first`` and ``last`` are whole numbers, both inclusive, for example days;
    ``item`` is unique within its key.  Returns
    (key, item_a, item_b, overlap_from, overlap_to) with item_a < item_b, each
    pair once.  Rows with a null, and periods that end before they start, meet
    nothing.

    Of two overlapping periods, one starts within the other.  A period is filled
    with blocks of 1, 2, 4, ... moments, so a long one takes few, and a start lies
    in one block of each size; the two meet in exactly one of them.
    """
    rows = periods.select(F.col(key).alias("key"), F.col(item).alias("item"), F.col(first).cast("bigint").alias("first"),
                          F.col(last).cast("bigint").alias("last")).filter(
        F.col("item").isNotNull() & (F.col("first") <= F.col("last")))
    starts = rows.select("key", F.col("item").alias("b"), F.col("first").alias("from_b"), F.col("last").alias("to_b"),
                         F.inline(_blocks_of_point(F.col("first"))))
    filled = rows.select("key", F.col("item").alias("a"), F.col("first").alias("from_a"), F.col("last").alias("to_a"),
                         F.inline(_blocks_of_period(F.col("first"), F.col("last"))))
    # Periods that start together start within each other; one order is enough.
    once = (F.col("from_a") < F.col("from_b")) | ((F.col("from_a") == F.col("from_b")) & (F.col("a") < F.col("b")))
    met = filled.join(starts, ["key", "level", "block"]).filter(once)
    return met.select(F.col("key").alias(key), F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b"),
                      F.col("from_b").alias("overlap_from"), F.least("to_a", "to_b").alias("overlap_to"))


def as_of(events: DataFrame, versions: DataFrame, key: list[str], at: str, order: str, value: str, bucket: int) -> DataFrame:
    """Every event with the ``value`` of the latest version of its key at its
    time, null if there was none yet.

    ``at`` names the time in both tables, a whole number; a version counts from
    its own moment on.  Of versions of one moment the greatest ``order`` counts.
    ``bucket`` is the length of a stretch of time that fits into one task, even
    for the largest key: events and versions are merged within such buckets, and
    only the last version of each bucket is carried on to later ones.  Null keys
    match each other; rows without a time meet nothing.
    """
    stretch = F.floor(F.col(at) / F.lit(bucket)).alias("_bucket")
    keys = [F.col(name) for name in key]
    version = F.struct(F.col(at).alias("at"), F.col(order).alias("order"), F.col(value).alias("value"))
    known = versions.filter(F.col(at).isNotNull()).select(*keys, stretch, F.col(at).alias("_at"), version.alias("_version"))
    asked = events.select(*keys, stretch, F.col(at).alias("_at"), F.struct(*[F.col(c) for c in events.columns]).alias("_event"))
    merged = (known.withColumn("_event", F.lit(None).cast(asked.schema["_event"].dataType))
              .unionByName(asked.withColumn("_version", F.lit(None).cast(known.schema["_version"].dataType))))
    # At equal times, versions come before events.
    own = Window.partitionBy(*key, "_bucket").orderBy("_at", F.col("_event").isNotNull())
    found = (merged.withColumn("_own", F.max("_version").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .filter(F.col("_event").isNotNull()))
    lasts = merged.groupBy(*key, "_bucket").agg(F.max("_version").alias("_version"))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(*key, "_bucket", F.max("_version").over(earlier).alias("_carried"))
    same = [F.col(f"f.{name}").eqNullSafe(F.col(f"c.{name}")) for name in [*key, "_bucket"]]
    joined = found.alias("f").join(carried.alias("c"), same, "left")
    latest = F.coalesce("f._own", "c._carried")
    return joined.select("f._event.*", F.when(F.col("f._at").isNotNull(), latest["value"]).alias(value))
