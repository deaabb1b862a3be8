"""From raw documents to shuffled training shards.

``run`` takes the ``documents`` of a folder of tables through all stages.  Each
stage writes its rows to the cluster's shared folder, and the next one starts
from there: a stage is planned for what its predecessor kept, and a lost
executor never reaches back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from recordflow.llm.columns import stored
from recordflow.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject."""
    return toxicity.without_toxic(docs, read_table(spark, tables_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_duplicates.deduplicated(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no item of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the source weights ask for."""
    return mixing.mixture(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the mixture into shuffled shards."""
    return sharding.shuffled_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are fit for training, with their shard and slot.

    Rows without an id are judged by their text in every stage but the search
    for near copies, which leaves them in.  Repeated rows of an id are one
    document.  Null and empty texts are neither toxic nor leaks; a mixture may
    leave them out, as they hold no words.  Empty tables give no rows.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
