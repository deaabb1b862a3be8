"""Random sharding of a corpus by a two-pass external shuffle.

The first pass scatters the rows into buckets that fit in memory, by seeded
hashes; the second shuffles each bucket by itself (Spark's ``shuffle`` is the
Fisher-Yates algorithm) and lays the buckets of a shard end to end.  No step
sorts the corpus, and no bucket grows with it: their number does.

A row's shard depends only on its key and the number of shards (the highest of
one hash per shard wins), so adding a shard moves rows into the new shard and
nowhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.columns import named, packed, stored, unpacked, utf8_bytes
from recordflow.sources.tables import read_table

SHARDS = 24
BUCKET_BYTES = 8 << 20
#: Bytes a row takes in a shard beside its text.
ROW_BYTES = 8


def row_size(text: Column) -> Column:
    """Bytes a document takes in a shard."""
    return utf8_bytes(text) + ROW_BYTES


def _draw(key: Column, shard: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), shard.cast("int"), key)


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard with the highest hash for this key, from 0 to shards - 1."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                        lambda i: F.struct(_draw(key, i, seed).alias("draw"), i.alias("shard")))
    return F.array_max(draws)["shard"]


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, *, key: str = "doc_id", text: str = "text",
                    seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Deal every row into a shard and a random place in it.

    Returns the rows with ``shard``, ``slot`` (0, 1, 2, ... within the shard,
    in random order) and ``grown_shard`` (the shard if there were one more);
    columns of these names are replaced.  Rows with a null key share a shard;
    repeated rows each get a slot; null and empty texts are rows like others;
    an empty table gives no rows.
    """
    total = docs.agg(F.sum(row_size(named(text)))).first()[0] or 0
    buckets = 1 + int(total) // (shards * bucket_bytes)
    tie = F.xxhash64(F.lit(seed + 1), named(key), named(text))
    shard = shard_of(named(key), shards, seed)
    dealt = docs.select(packed(docs), shard.alias("shard"),
                        F.pmod(tie, F.lit(buckets)).cast("int").alias("bucket"), tie.alias("tie"))

    order = Window.partitionBy("shard").orderBy("bucket")
    offsets = stored(
        dealt.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "bucket", (F.sum("n").over(order) - F.col("n")).alias("offset")), "shard-offsets")

    # The sort makes the shuffle start from the same order when a task is rerun.
    by_tie = F.array_sort("rows", lambda a, b: F.when(a["tie"] < b["tie"], -1).when(a["tie"] > b["tie"], 1).otherwise(0))
    placed = (dealt.repartition("shard", "bucket")
              .groupBy("shard", "bucket").agg(F.collect_list(F.struct("tie", "row")).alias("rows"))
              .select("shard", "bucket", F.shuffle(by_tie, seed).alias("rows"))
              .select("shard", "bucket", F.posexplode("rows").alias("place", "item"))
              .join(offsets, ["shard", "bucket"])
              .select(F.col("item.row").alias("row"), "shard", (F.col("offset") + F.col("place")).alias("slot")))
    own = F.col("row")[key]
    grown = (F.when(_draw(own, F.lit(shards), seed) > _draw(own, F.col("shard"), seed), F.lit(shards))
             .otherwise(F.col("shard")))
    return unpacked(placed.withColumn("grown_shard", grown), docs.columns, "shard", "slot", "grown_shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in slot order, to a new ``path``.
    Slot ranges spread a large shard over several files."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in 24 shuffled shards, with its size and the
    checksum of its text as the shard holds it."""
    sharded = shuffled_shards(read_table(spark, tables_dir, "documents"))
    return sharded.select(
        "doc_id", row_size(F.col("text")).alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", "grown_shard")
