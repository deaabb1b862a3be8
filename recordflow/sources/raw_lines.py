"""Raw text files as tables of numbered lines.

Spark cuts a large file into pieces and reads them in several tasks, so no task
knows how many lines stand before its own.  The lines are therefore stored once
in the order they were read, each with its piece.  Counting the lines of every
piece, one small row each, gives the number that each piece starts at.  No file
is sorted, and none has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.session import work_dir

BYTE_ORDER_MARK = "﻿"
MARK_BYTES = 3
#: How a delivery's folder names the moment it landed.
ARRIVAL_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSSX"


def numbered_lines(spark: SparkSession, folder: str, *, line_end: str | None = None) -> DataFrame:
    r"""All lines of the text files below ``folder``: (path, line_no, line).

    Lines count from 1 within their file, empty ones included.  They end at
    ``\n``, ``\r\n`` or ``\r``, and a byte-order mark that opens a file is no
    part of its first line.  With ``line_end`` only that text ends a line, and
    the mark stays, except in compressed files and in a file that holds nothing
    else.  A last line needs no end; nothing follows a final one.  Empty files
    have no lines, and files whose name starts with ``_`` or ``.`` are left out.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if line_end is not None:
        reader = reader.option("lineSep", line_end)
    source = F.col("_metadata")
    read = reader.text(folder).select(
        source.file_path.alias("path"), source.file_size.alias("size"), source.file_block_start.alias("piece"),
        F.monotonically_increasing_id().alias("at"), F.octet_length("value").alias("bytes"), F.col("value").alias("line"))
    stored = work_dir(spark, "raw_lines")
    read.write.parquet(stored)
    lines = spark.read.schema(read.schema).parquet(stored)

    # Within a piece, ``at`` counts up by one from line to line.
    pieces = lines.groupBy("path", "size", "piece").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    of_file = Window.partitionBy("path")
    before = F.coalesce(F.sum("n").over(of_file.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Spark skips the mark; what the file is larger than its lines tells whether there was one.
    ends = len((line_end or "").encode())
    missing = F.col("size") - F.sum(F.col("bytes") + F.col("n") * ends).over(of_file)
    marked = missing.isin(MARK_BYTES, MARK_BYTES - ends) if line_end is not None else F.lit(False)
    starts = pieces.select("path", "piece", (before + 1 - F.col("first")).alias("shift"), marked.alias("marked"))
    line_no = F.col("at") + F.col("shift")
    line = F.when(F.col("marked") & (line_no == 1), F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))
    return lines.join(starts, ["path", "piece"]).select("path", line_no.alias("line_no"), line.alias("line"))


def path_part(path: Column | str, place: int) -> Column:
    """A folder or file name of a path as Spark gives it, with special
    characters decoded; ``place`` counts from the end, -1 being the file."""
    part = F.element_at(F.split(path, "/"), place)
    return F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))


def load_ledger_files(spark: SparkSession, landing_dir: str, table_path: str) -> DataFrame:
    """Write the line table of all ledger files below ``landing_dir`` and
    return it: (file_name, arrived_at, line_no, line).

    Each delivery lies in a folder that names the moment it landed, for example
    ``20241227T101112.000000Z/LEDGER_E0007_20241227_00000008.DAT``.
    """
    lines = numbered_lines(spark, landing_dir).select(
        path_part("path", -1).alias("file_name"),
        F.to_timestamp(path_part("path", -2), ARRIVAL_FORMAT).alias("arrived_at"), "line_no", "line")
    lines.write.parquet(table_path)
    return spark.read.schema(lines.schema).parquet(table_path)


def load_export_files(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    r"""Write the line table of all CSV export files in ``folder`` and return
    it: (file_name, line_no, text).  Only ``\n`` ends a line; carriage returns
    and byte-order marks stay, since the file audit reports them."""
    lines = numbered_lines(spark, folder, line_end="\n").select(
        path_part("path", -1).alias("file_name"), "line_no", F.col("line").alias("text"))
    lines.write.parquet(table_path)
    return spark.read.schema(lines.schema).parquet(table_path)
