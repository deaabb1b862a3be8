"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_stream(spark: SparkSession, source_dir: str, file_glob: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over the files of ``source_dir`` matching
    ``file_glob``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern of the path, the name may stand for a file or for a folder of part files.
    return reader.parquet(f"{source_dir}/{{{file_glob}}}")


def run_batches(stream: DataFrame, apply_batch: Callable[[DataFrame, int], None], checkpoint_dir: str,
                output_mode: str = "append", until_caught_up: bool = True):
    """Feed every micro-batch of ``stream`` to ``apply_batch(batch, id)``.

    With ``until_caught_up`` the query processes all input present now and
    stops; otherwise it keeps running and the handle is returned."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(apply_batch))
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
