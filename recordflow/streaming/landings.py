"""Landings of export files, watched as their rows land.

Rows of one file belong to the same landing while each follows the one before
within ``gap``.  A landing is over once rows of any file have landed later than
that; it is then reported.  What is kept from batch to batch is small: the
landings still open, and those reported within the last gap, so that their late
rows are known as such.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.session import checkpointed, work_dir
from recordflow.sources.batches import BATCH, BatchTable
from recordflow.streaming.citations import RECORD_SCHEMA
from recordflow.streaming.common import read_stream, run_batches

LANDING = ["source_file", "started_at", "ended_at", "n_rows"]
LANDING_SCHEMA = "source_file string, started_at timestamp, ended_at timestamp, n_rows bigint"
DAY_SECONDS = 86_400


def merged_landings(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Landings joined where one starts at most the gap after another ended."""
    in_order = Window.partitionBy("source_file").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = before.isNull() | (F.unix_micros("started_at") - F.unix_micros(before) > gap_seconds * 1_000_000)
    numbered = parts.withColumn("apart", apart).withColumn("landing", F.count_if("apart").over(in_order))
    return (numbered.groupBy("source_file", "landing")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_rows").alias("n_rows"))
            .select(*LANDING))


def landings(rows: DataFrame, gap_seconds: int = DAY_SECONDS) -> DataFrame:
    """Landings of a whole table with ``source_file`` and ``ingested_at``.

    Rows within one stretch of a gap's length always belong together, so they
    are summed up before the rows of a file meet."""
    stretch = F.floor(F.unix_micros("ingested_at") / F.lit(gap_seconds * 1_000_000))
    parts = rows.groupBy("source_file", stretch.alias("stretch")).agg(
        F.min("ingested_at").alias("started_at"), F.max("ingested_at").alias("ended_at"), F.count(F.lit(1)).alias("n_rows"))
    return merged_landings(parts.select(*LANDING), gap_seconds)


class LandingWatch:
    """Tables below ``table_dir``: the reported landings, the late rows, and
    after each batch what is needed for the next."""

    def __init__(self, spark: SparkSession, table_dir: str, gap_seconds: int = DAY_SECONDS):
        self.gap_seconds = gap_seconds
        self.reported = BatchTable(spark, f"{table_dir}/reported", LANDING_SCHEMA)
        self.late = BatchTable(spark, f"{table_dir}/late_rows",
                               "source_file string, accession_no string, ingested_at timestamp, n_rows bigint")
        self.kept = BatchTable(spark, f"{table_dir}/kept", f"{LANDING_SCHEMA}, over boolean")

    def _kept(self, before: int | None = None) -> DataFrame:
        """What the latest batch kept."""
        stored = self.kept.read(before)
        latest = stored.agg(F.max(BATCH)).first()[0]
        return stored.filter(F.col(BATCH) == (-1 if latest is None else latest)).drop(BATCH)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Add one micro-batch; adding it again changes nothing."""
        gap = F.make_dt_interval(secs=F.lit(self.gap_seconds))
        kept = checkpointed(self._kept(before=batch_id))
        clock = kept.agg(F.max("ended_at")).first()[0]
        landed = checkpointed(rows.groupBy("source_file", "accession_no", "ingested_at").agg(F.count(F.lit(1)).alias("n_rows")))

        def touching(known: DataFrame, margin: Column) -> Column:
            """Rows of the same file within a margin around a known landing."""
            known = known.select(F.col("source_file").alias("file"), "started_at", "ended_at")
            return landed.join(known, (F.col("source_file") == F.col("file")) & (
                F.col("ingested_at") >= F.col("started_at") - margin) & (F.col("ingested_at") <= F.col("ended_at") + margin), "left_semi")

        # A row is late if its landing was reported, or would have been so long ago that this is forgotten.
        late = touching(kept.filter("over"), gap)
        if clock is not None:
            old = landed.filter(F.col("ingested_at") < F.lit(clock) - gap)
            inside = touching(kept.filter("not over"), F.make_dt_interval())
            late = late.unionByName(old.join(inside, landed.columns, "left_anti")).distinct()
        late = checkpointed(late)
        on_time = landed.join(late, landed.columns, "left_anti").select(
            "source_file", F.col("ingested_at").alias("started_at"), F.col("ingested_at").alias("ended_at"), "n_rows")
        now = checkpointed(merged_landings(on_time.unionByName(kept.filter("not over").drop("over")), self.gap_seconds))
        clock = max(filter(None, [clock, now.agg(F.max("ended_at")).first()[0]]), default=None)
        over = F.col("ended_at") + gap < F.lit(clock)
        self.late.append(late, batch_id)
        self.reported.append(now.filter(over), batch_id)
        remembered = kept.filter("over").unionByName(now.withColumn("over", over))
        self.kept.append(remembered.filter(F.col("ended_at") + gap + gap >= F.lit(clock)), batch_id)

    def result(self) -> DataFrame:
        """All landings so far, those still open included."""
        return self.reported.read().drop(BATCH).unionByName(self._kept().filter("not over").drop("over"))


def watch_landings(spark: SparkSession, source_dir: str, file_glob: str, table_dir: str, checkpoint_dir: str,
                   gap_seconds: int = DAY_SECONDS, max_files_per_trigger: int | None = None) -> LandingWatch:
    """Watch citation row files land."""
    tables = LandingWatch(spark, table_dir, gap_seconds)
    stream = read_stream(spark, source_dir, file_glob, RECORD_SCHEMA, max_files_per_trigger)
    run_batches(stream.select("source_file", "accession_no", "ingested_at"), tables.apply, checkpoint_dir)
    return tables


def citation_landing_stream(spark: SparkSession, tables_dir: str, *, gap_seconds: int = DAY_SECONDS) -> DataFrame:
    """Read the citation rows as a stream until it has caught up, and return
    all landings."""
    out = work_dir(spark, "citation_landing_stream")
    return watch_landings(spark, tables_dir, "citation_records.parquet", f"{out}/tables", f"{out}/checkpoint", gap_seconds).result()
