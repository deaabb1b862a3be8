"""Table and file access.

Tables are Parquet unless a caller asks otherwise.  Item tables are always
read with their explicit map schema: schema inference on JSON would turn the
sparse map into a struct of every key ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.functions.items import ITEM_TABLE_SCHEMA
from recordflow.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a header CSV as nullable strings, with Spark's default dialect
    unless options say otherwise (no type inference)."""
    reader = spark.read.option("header", True).option("inferSchema", False)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, in a column named ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_items(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an item table (``citation_code``, ``item``) in Parquet or JSON
    lines; corrupt JSON lines fail the read instead of becoming null items."""
    reader = spark.read.schema(ITEM_TABLE_SCHEMA).format(fmt)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    return reader.load(path)


def write_items(items: DataFrame, path: str, fmt: str = "parquet", mode: str = "append") -> None:
    """Write an item table.  Loads append by default: every load makes new
    keys, so it never replaces earlier items."""
    items.write.mode(mode).format(fmt).save(path)


def read_parquet_or_none(spark: SparkSession, path: str):
    """The Parquet table at ``path``, or None when nothing is there yet
    (no folder, or a folder without data files, as an append of no rows
    leaves).  Any other failure to read it is raised."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
