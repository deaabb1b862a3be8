"""Parquet tables that grow batch by batch.

Every batch adds its rows, marked with its number, in a folder of its own.  What
counts in the end, such as the newest row of a key, is an ordinary aggregate over
all of them.  A batch that is repeated after a failure writes the same rows again,
whole or not, and readers take equal rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.sources.tables import read_parquet_or_none

BATCH = "batch_id"


class BatchTable:
    """Rows of the given ``schema`` (DDL text) below ``path``.  Two rows of one
    batch must differ, so rows that may repeat carry a count."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, f"{schema}, {BATCH} bigint"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy(BATCH).parquet(self.path))

    def read(self, before: int | None = None) -> DataFrame:
        """All rows, or those of the batches before the given one."""
        if read_parquet_or_none(self.spark, self.path) is None:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        return (rows if before is None else rows.filter(F.col(BATCH) < before)).distinct()
