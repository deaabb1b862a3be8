"""Jobs over the raw lines of citation CSV export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.csv_records import audit_exports, parse_exports
from recordflow.sources.tables import read_table

LINES_TABLE = "citation_export_lines"


def ingest_exports(lines: DataFrame, out_dir: str, quarantine_dir: str) -> None:
    """Parse export lines and write the accepted citation rows and the
    quarantined records as two tables."""
    accepted, quarantined = parse_exports(lines)
    accepted.write.parquet(out_dir)
    quarantined.write.parquet(quarantine_dir)


def citation_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every export file into a new row table under the shared
    folder; return the accepted rows."""
    from recordflow.session import work_dir

    out = work_dir(spark, "citation_csv_ingest")
    ingest_exports(read_table(spark, tables_dir, LINES_TABLE), f"{out}/rows", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/rows")


def citation_export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_exports(read_table(spark, tables_dir, LINES_TABLE))
