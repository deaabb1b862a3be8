"""Mixing the sources of a corpus to target weights.

Every document has a fixed hash.  A histogram of words by source and hash
bucket shows where a source's budget runs out; only that bucket is split
again, by the next digits of the hash, until the threshold is exact to a few
documents.  The mix is then a plain filter on the hash: nothing is sorted,
and a smaller budget always takes a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.columns import WORD, named, packed, stored, unpacked
from recordflow.session import checkpointed
from recordflow.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
DIGIT_BITS = 12
DIGITS = 4


def word_count(text: Column) -> Column:
    """White-space separated words of the text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _source_key(source: Column) -> Column:
    """A join key that is never null: no source has the key of another."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Share the total size of all sources by weight.

    ``sizes`` has (source, source_size).  Sources in code-point order, null
    last, take the ``weights`` in turn.  No target exceeds ``most`` times its
    source's size; what that leaves is shared among the others by weight.
    Adds ``target``.

    The result is ``min(level * weight, cap)`` for one common level.  With the
    sources ordered by cap / weight, each gives the level that holds if all
    before it are capped; the highest that keeps its own source below its cap
    is the common one.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.select("source", "source_size", F.get(cycle, turn % len(weights)).alias("weight"),
                           (F.col("source_size") * most).cast("double").alias("cap"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    levels = weighed.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(reached * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often all its documents are taken and below which hash
    they are taken once more.  ``rows`` has (source_key, ticket, size)."""
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    found = stored(
        targets.withColumn("repeats", repeats.cast("bigint"))
        .select(_source_key(F.col("source")).alias("source_key"), "source_size", "target", "repeats",
                (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"),
                F.lit(0).cast("bigint").alias("threshold")), "mix-targets")
    for digit in range(1, DIGITS + 1):
        shift = (DIGITS - digit) * DIGIT_BITS
        inside = rows.join(found.select("source_key", "threshold"), "source_key").filter(
            F.shiftright("ticket", shift + DIGIT_BITS) == F.col("threshold"))
        buckets = (inside.groupBy("source_key", F.shiftright("ticket", shift).alias("bucket"))
                   .agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("source_key").orderBy("bucket"))
        # The boundary bucket is the first whose words don't all fit.
        boundary = (buckets.withColumn("upto", upto).join(found.select("source_key", "budget"), "source_key")
                    .filter(F.col("upto") > F.col("budget"))
                    .groupBy("source_key").agg(F.min(F.struct("bucket", "words", "upto")).alias("at")))
        after = F.shiftleft(F.col("threshold") + 1, DIGIT_BITS)
        left = F.col("budget") - (F.col("at.upto") - F.col("at.words"))
        last = digit == DIGITS
        nearest = F.when(left * 2 >= F.col("at.words"), 1).otherwise(0) if last else F.lit(0)
        found = stored(
            found.join(boundary, "source_key", "left")
            .select("source_key", "source_size", "target", "repeats",
                    F.coalesce(left, F.lit(0.0)).alias("budget"),
                    F.coalesce(F.col("at.bucket") + nearest, after).alias("threshold")), "mix-thresholds")
    return found


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS, *, key: str = "doc_id",
          source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns the rows with ``size`` (words), ``source_size``, ``target`` (both
    of its source) and ``copies`` (0 to ``most``); columns of these names are
    replaced.  A null source is a source of its own; null and empty texts have
    size 0; repeated rows are decided alike; an empty table gives no rows.
    The same table always gives the same mix.
    """
    ticket = F.shiftrightunsigned(F.xxhash64(F.lit(seed), named(key), named(text)), 64 - DIGITS * DIGIT_BITS)
    sized = docs.select(packed(docs), named(source).alias("source"), _source_key(named(source)).alias("source_key"),
                        word_count(named(text)).alias("size"), ticket.alias("ticket"))
    rows = checkpointed(sized.select("source", "source_key", "ticket", "size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    found = _thresholds(rows.drop("source"), source_targets(sizes, weights, most))
    once_more = (F.col("ticket") < F.col("threshold")) & (F.col("repeats") < most)
    return unpacked(
        sized.drop("source").join(found, "source_key")
        .withColumn("copies", F.col("repeats") + once_more.cast("int")),
        docs.columns, "size", "source_size", "target", "copies")


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS, *, key: str = "doc_id",
            source: str = "source", text: str = "text") -> DataFrame:
    """The rows of the mix, each as often as the mix takes the document."""
    rows = docs.select(packed(docs), named(key).alias("key"), named(source).alias("source"), named(text).alias("text"))
    taken = mixed(rows, weights, most, key="key")
    return unpacked(taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))), docs.columns)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mixed(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
