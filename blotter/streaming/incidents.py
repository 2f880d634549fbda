"""Continuous cleaning and counting of arriving incident reports (Structured Streaming).

Reports arrive as Parquet files in a landing folder, in any order.  Exact
re-deliveries are found by a SHA-256 digest of the whole row: every batch stores
the digests of its new rows beside the checkpoint, by load month, and copies share
their month, so a batch is compared with the months that it holds and however
late a copy or a new report comes, none is missed.  Every other cleaning step is
row-local and reuses the batch expressions.

All writes are idempotent per micro-batch (each batch overwrites only its own
folders and reads only those of earlier batches), so a restart from the checkpoint
replays an unfinished batch without loss or double rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.cleaning import BROADCAST_HASHES, CLEAN_COLUMNS, annotate, canonical_rows, null_missing_tokens
from blotter.schema import REPORT_COLUMNS
from blotter.session import cut_lineage

DIGEST_SCHEMA = "digest string, batch_id bigint, load_month string"
REPORT_SCHEMA = ", ".join(
    f"{c} {'bigint' if c == 'feed_id' else 'timestamp_ntz' if c == 'loaded_at' else 'string'}" for c in REPORT_COLUMNS)


def read_report_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def _unseen(rows: DataFrame, seen: DataFrame | None) -> DataFrame:
    """One of each distinct row that is not among the ``seen`` digests."""
    keys = ["load_month", "digest"]
    distinct = rows.dropDuplicates(keys)
    return distinct if seen is None else distinct.join(seen, keys, "left_anti")


def _unseen_in_place(rows: DataFrame, seen: DataFrame | None, most: int = BROADCAST_HASHES) -> DataFrame:
    """The rows of :func:`_unseen`, moving only those whose short hash occurs more than once.

    With more than ``most`` such hashes, as when a whole large delivery comes again, all rows are compared.
    """
    short = F.xxhash64("load_month", "digest").alias("_short")
    found = rows.select(short, F.lit(1).alias("_new"))
    if seen is not None:
        found = found.unionByName(seen.select(short, F.lit(0).alias("_new")))
    counts = found.groupBy("_short").agg(F.count(F.lit(1)).alias("_n"), F.max("_new").alias("_new"))
    repeated = cut_lineage(counts.filter("_n > 1 AND _new = 1").select("_short"))
    if repeated.count() > most:
        return _unseen(rows, seen)

    def among(table: DataFrame, how: str) -> DataFrame:
        return table.withColumn("_short", short).join(F.broadcast(repeated), "_short", how).drop("_short")

    doubtful = _unseen(among(rows, "left_semi"), None if seen is None else among(seen, "left_semi"))
    return among(rows, "left_anti").unionByName(doubtful)


def new_reports(batch: DataFrame, batch_id: int, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """The batch's distinct rows that no earlier batch had, and the persisted batch they are read from.

    Their digests are stored for later batches.
    """
    folder = os.path.join(checkpoint, "digests")
    tokens = null_missing_tokens(batch)
    # As text a load time keeps its microseconds, which JSON would cut off.
    digest = F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in REPORT_COLUMNS])), 256)
    month = F.coalesce(F.date_format("loaded_at", "yyyy-MM"), F.lit("none"))
    held = tokens.withColumns({"digest": digest, "load_month": month}).persist()
    seen = None
    if batch_id:
        months = [r.load_month for r in held.select("load_month").distinct().collect()]
        seen = (batch.sparkSession.read.schema(DIGEST_SCHEMA).parquet(folder)
                .where((F.col("batch_id") < batch_id) & F.col("load_month").isin(months)).select("load_month", "digest"))
    fresh = _unseen_in_place(held, seen)
    # One task writes a month's digests unless they are many, so that a batch adds few files.
    fresh.select("digest", "load_month").hint("rebalance", "load_month").write.mode("overwrite").partitionBy("load_month").parquet(_batch_folder(folder, batch_id))
    return fresh, held


def start_clean_ingest(spark: SparkSession, landing: str, output: str, counts: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Clean arriving reports into ``output``; per-batch dropped-row counts go to ``counts``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh, held = new_reports(batch, batch_id, checkpoint)
        ann = annotate(fresh.drop("digest", "load_month"))
        canonical_rows(ann).write.mode("overwrite").parquet(_batch_folder(output, batch_id))
        ann.agg(
            (F.lit(held.count()) - F.count(F.lit(1))).alias("duplicates_removed"),
            F.count_if(~F.col("_date_ok")).alias("invalid_dates_removed"),
            F.count_if(F.col("_date_ok") & ~F.col("_coord_ok")).alias("invalid_coords_removed"),
            F.count_if(F.col("_date_ok") & F.col("_coord_ok")).alias("rows_kept"),
        ).write.mode("overwrite").parquet(_batch_folder(counts, batch_id))
        held.unpersist()

    return _start(read_report_stream(spark, landing, files_per_batch), write_batch, checkpoint, available_now)


def _start(reports: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = reports.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_clean_table(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*CLEAN_COLUMNS)


def read_drop_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Running totals of rows dropped per reason over all processed batches."""
    return spark.read.parquet(counts).agg(*[F.sum(c).alias(c) for c in (
        "duplicates_removed", "invalid_dates_removed", "invalid_coords_removed", "rows_kept")])


def start_daily_category_counts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                                files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Maintain incident counts per (occurrence date, category) as reports arrive.

    A report loaded months late still updates its day.  Each batch adds its counts
    to the last version of the table and writes the next one; the table has a row for
    each day and category, whatever the data volume.  Readers take the latest version.
    """
    def write_version(batch: DataFrame, batch_id: int) -> None:
        fresh, held = new_reports(batch, batch_id, checkpoint)
        rows = canonical_rows(annotate(fresh.drop("digest", "load_month")))
        counts = rows.groupBy("date", "crime_category").agg(F.count(F.lit(1)).alias("incident_count"))
        if batch_id:
            counts = counts.unionByName(read_latest_counts(spark, output, batch_id))
        counts.groupBy("date", "crime_category").agg(F.sum("incident_count").alias("incident_count")).write.mode("overwrite").parquet(
            os.path.join(output, f"version={batch_id}"))
        held.unpersist()

    return _start(read_report_stream(spark, landing, files_per_batch), write_version, checkpoint, available_now)


def read_latest_counts(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The counts after the last batch, or after the last one ``before`` a given batch."""
    versions = spark.read.parquet(output)
    if before is not None:
        versions = versions.where(F.col("version") < before)
    latest = versions.agg(F.max("version")).scalar()
    return versions.filter(F.col("version") == latest).select(
        "date", "crime_category", F.col("incident_count").cast("long"))
