"""Streaming citation jobs: CSV export ingest, item table load and the
running yearly title word count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.items import ITEM_TABLE_SCHEMA, number_of, text_of
from recordflow.functions.text import space_tokens
from recordflow.plans.citations import current_items, latest_records
from recordflow.sources.batches import BATCH, BatchTable
from recordflow.sources.csv_records import EXPORT_COLUMNS, parse_exports
from recordflow.streaming.common import read_stream, run_batches

EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

RECORD_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) for c in
      ["accession_no", "title", "authors", "abstract", "published_year", "journal", "study", "tags",
       "language", "source_file"]],
    T.StructField("ingested_at", T.TimestampType()),
])


# ---------------------------------------------------------------------------
# CSV export ingest


class ExportIngest:
    """Tables of the streaming CSV ingest below ``table_dir``."""

    def __init__(self, spark: SparkSession, table_dir: str):
        at = "file_name string, line_no bigint"
        columns = ", ".join(f"{name} string" for name, _ in EXPORT_COLUMNS)
        self.rows = BatchTable(spark, f"{table_dir}/rows", f"{at}, {columns}")
        self.quarantine = BatchTable(spark, f"{table_dir}/quarantine", f"{at}, reason string, text string")
        self.files = BatchTable(spark, f"{table_dir}/files", "file_name string")

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Ingest the files of one micro-batch that no earlier batch took."""
        new_lines = lines.join(self.files.read(before=batch_id), "file_name", "left_anti")
        accepted, quarantined = parse_exports(new_lines)
        self.rows.append(accepted, batch_id)
        self.quarantine.append(quarantined, batch_id)
        self.files.append(new_lines.select("file_name").distinct(), batch_id)

    def result(self) -> DataFrame:
        return self.rows.read().drop(BATCH)


def ingest_export_stream(spark: SparkSession, source_dir: str, file_glob: str, table_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None) -> ExportIngest:
    """Ingest export-line files as they land, each export file once."""
    tables = ExportIngest(spark, table_dir)
    stream = read_stream(spark, source_dir, file_glob, EXPORT_LINE_SCHEMA, max_files_per_trigger)
    run_batches(stream, tables.apply, checkpoint_dir)
    return tables


# ---------------------------------------------------------------------------
# Item table load by accession number


class CitationLoad:
    """The versions of every record that led a batch, below ``table_dir``."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.versions = BatchTable(spark, f"{table_dir}/versions", ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in RECORD_SCHEMA))

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Add the newest version of each record of one micro-batch."""
        self.versions.append(latest_records(rows), batch_id)

    def result(self) -> DataFrame:
        """The item table: one item per record whose newest version, of all
        batches, has a title."""
        return current_items(self.versions.read().drop(BATCH))[0]


def load_citation_stream(spark: SparkSession, source_dir: str, file_glob: str, table_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None) -> CitationLoad:
    """Keep the item table current as citation row files land."""
    tables = CitationLoad(spark, table_dir)
    stream = read_stream(spark, source_dir, file_glob, RECORD_SCHEMA, max_files_per_trigger)
    run_batches(stream, tables.apply, checkpoint_dir)
    return tables


# ---------------------------------------------------------------------------
# Running title word count


class WordCounts:
    """Word counts below ``table_dir`` as they stood after each batch that
    changed them."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.counts = BatchTable(spark, f"{table_dir}/counts", "word string, n bigint")

    def result(self) -> DataFrame:
        return self.counts.read().groupBy("word").agg(F.max_by("n", BATCH).alias("n"))


def title_word_count_stream(spark: SparkSession, source_dir: str, file_glob: str, table_dir: str,
                            checkpoint_dir: str, year: int = 2020,
                            max_files_per_trigger: int | None = None) -> WordCounts:
    """Running title word counts of one year's items as item files land.

    The year's items are deduplicated by key in the stream's state, so an item
    read again after a restart is counted once; the running counts live in the
    stateful aggregation, and each batch stores those that it changed."""
    tables = WordCounts(spark, table_dir)
    items = read_stream(spark, source_dir, file_glob, ITEM_TABLE_SCHEMA, max_files_per_trigger)
    words = (items.filter(number_of("item", "publishedYear") == F.lit(str(year)))
             .dropDuplicates(["citation_code"])
             .select(F.explode(space_tokens(text_of("item", "title"))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    run_batches(words, tables.counts.append, checkpoint_dir, output_mode="update")
    return tables


# ---------------------------------------------------------------------------
# Jobs over a folder of tables: each reads its table as a stream and runs
# until it has caught up.


def citation_csv_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from recordflow.session import work_dir

    out = work_dir(spark, "citation_csv_stream")
    tables = ingest_export_stream(spark, tables_dir, "citation_export_lines.parquet", f"{out}/tables",
                                  f"{out}/checkpoint")
    return tables.result()


def citation_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    from recordflow.session import work_dir

    out = work_dir(spark, "citation_stream_load")
    tables = load_citation_stream(spark, tables_dir, "citation_records.parquet", f"{out}/tables",
                                  f"{out}/checkpoint")
    return tables.result()


def title_word_count_stream_job(spark: SparkSession, tables_dir: str, *, year: int = 2020) -> DataFrame:
    from recordflow.session import work_dir

    out = work_dir(spark, "title_word_count_stream")
    return title_word_count_stream(spark, tables_dir, "citation_items.parquet", f"{out}/tables",
                                   f"{out}/checkpoint", year=year).result()
