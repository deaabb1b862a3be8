"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.session import work_dir

#: Regular expression of one white-space separated word.
WORD = r"[^\x20\x09-\x0D]+"


def named(name: str) -> Column:
    """The column called exactly ``name``, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame, row: str = "row") -> Column:
    """All columns of ``df`` as one struct, so that working columns can never
    clash with them."""
    return F.struct(*[named(c) for c in df.columns]).alias(row)


def unpacked(df: DataFrame, columns: list[str], *added: str, row: str = "row") -> DataFrame:
    """The ``columns`` packed in ``row``, followed by the ``added`` columns,
    which replace packed columns of the same name."""
    new = {name.lower() for name in added}
    kept = [F.col(row)[name].alias(name) for name in columns if name.lower() not in new]
    return df.select(*kept, *[named(name) for name in added])


def with_columns(df: DataFrame, **new: Column) -> DataFrame:
    """``df`` with the ``new`` columns last, replacing those of the same name."""
    names = {name.lower() for name in new}
    return df.select(*[named(c) for c in df.columns if c.lower() not in names],
                     *[column.alias(name) for name, column in new.items()])


def utf8_bytes(text: Column) -> Column:
    """Bytes of the text in UTF-8; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.
    Spark then knows its size when it plans a join, and broadcasts it only if
    it is small enough."""
    path = work_dir(df.sparkSession, f"{name}-{uuid.uuid4().hex[:8]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
