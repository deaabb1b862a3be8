"""Rows that Spark moves between tasks to compute a result."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BROADCAST = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def shuffled_joins(spark: SparkSession):
    """Joins as large tables get them: small test tables would be broadcast."""
    before = spark.conf.get(BROADCAST)
    spark.conf.set(BROADCAST, "-1")
    try:
        yield
    finally:
        spark.conf.set(BROADCAST, before)


def shuffled_rows(df: DataFrame) -> int:
    """Compute ``df`` and count the rows that its shuffles wrote."""
    df.collect()

    def rows(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return rows(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return rows(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        children = node.children()
        return own + sum(rows(children.apply(i)) for i in range(children.size()))

    return rows(df._jdf.queryExecution().executedPlan())
