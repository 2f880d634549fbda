"""Long-lived tables: stored incidents, data-quality log, forecast log, current versions, CSV exports.

All tables are Parquet folders under one root (the session's warehouse by
default).  The incident table is replaced as a whole and partitioned by the
year-month of the occurrence date, so month filters prune files; the logs are
append-only.  Writes raise on failure: a refresh never half-succeeds silently.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.operators.versions import latest_versions
from blotter.schema import STORED_COLUMNS
from blotter.sinks.versions import current_version, new_version

INCIDENTS = "incidents"
DATA_QUALITY = "data_quality"
FORECASTS = "forecasts"
CURRENT_VERSIONS = "current_versions"
DELIVERED_ROWS = "delivered_rows"
PARTITION = "year_month"

INCIDENTS_SCHEMA = ("incident_id string, date string, time string, crime_category string, area string, "
                    "latitude double, longitude double, location_type string, year_month string")
DATA_QUALITY_SCHEMA = "metric string, value double, logged_at timestamp, run_id string"
FORECASTS_SCHEMA = ("date date, area string, crime_category string, actual double, forecast double, "
                    "lower_bound double, upper_bound double, model string, created_at timestamp, run_id string")


def _path(root: str, name: str) -> str:
    return os.path.join(root, name)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def stored_rows(cleaned: DataFrame) -> DataFrame:
    """The eight stored columns of cleaned incidents; the date as yyyy-MM-dd text."""
    return cleaned.select(
        "incident_id", F.date_format("date", "yyyy-MM-dd").alias("date"), "time", "crime_category", "area",
        "latitude", "longitude", "location_type",
    )


def write_incidents(cleaned: DataFrame, root: str) -> str:
    """Replace the stored incident table with the cleaned rows (partitioned by year-month)."""
    path = new_version(_path(root, INCIDENTS))
    rows = stored_rows(cleaned).withColumn(PARTITION, F.substring("date", 1, 7))
    # Rebalance by day: a busy month spreads over many writer tasks, and AQE splits a
    # day that holds a large share of rows and merges small ones (no sampling pass).
    rows.hint("rebalance", "date").write.partitionBy(PARTITION).parquet(path)
    return path


def read_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The stored incident table with exactly its eight columns."""
    path = current_version(spark, _path(root, INCIDENTS))
    if path is None:
        raise FileNotFoundError(f"no incident table is stored under {root}")
    return spark.read.schema(INCIDENTS_SCHEMA).parquet(path).select(*STORED_COLUMNS)


def run_stamp() -> datetime:
    """One timestamp for all rows a run appends; it keeps its zone, so the host's does not matter."""
    return datetime.now(timezone.utc)


def append_quality(metrics: DataFrame, root: str, stamp: datetime) -> DataFrame:
    """Append (metric, value) rows stamped with the run time; return this run's rows from the log."""
    spark = metrics.sparkSession
    run_id = uuid.uuid4().hex
    rows = metrics.select("metric", F.col("value").cast("double"),
                          F.lit(stamp).cast("timestamp").alias("logged_at"), F.lit(run_id).alias("run_id"))
    path = _path(root, DATA_QUALITY)
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path).filter(F.col("run_id") == run_id).select("metric", "value", "logged_at")


FORECAST_COLUMNS = ["date", "area", "crime_category", "actual", "forecast", "lower_bound", "upper_bound", "created_at"]


def append_forecasts(records: DataFrame, root: str, stamp: datetime) -> DataFrame:
    """Append forecast records with default labels; return this run's rows from the log.

    Missing area / category become 'All Areas' / 'All Categories', a missing
    forecast 0.0; missing actuals and bounds stay null.
    """
    spark = records.sparkSession
    run_id = uuid.uuid4().hex

    def col(name: str, dtype: str):
        return F.col(name).cast(dtype) if name in records.columns else F.lit(None).cast(dtype)

    rows = records.select(
        F.coalesce(col("date", "date"), col("period", "date")).alias("date"),
        F.coalesce(col("area", "string"), F.lit("All Areas")).alias("area"),
        F.coalesce(col("crime_category", "string"), F.lit("All Categories")).alias("crime_category"),
        col("actual", "double").alias("actual"),
        F.coalesce(col("forecast", "double"), F.lit(0.0)).alias("forecast"),
        col("lower_bound", "double").alias("lower_bound"), col("upper_bound", "double").alias("upper_bound"), col("model", "string").alias("model"),
        F.lit(stamp).cast("timestamp").alias("created_at"), F.lit(run_id).alias("run_id"),
    )
    path = _path(root, FORECASTS)
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path).filter(F.col("run_id") == run_id).select(*FORECAST_COLUMNS)


def replace_table(df: DataFrame, root: str, name: str, partition_by: str | None = None) -> DataFrame:
    """Store ``df`` as the new version of table ``name`` under ``root`` and return the stored rows."""
    path = new_version(_path(root, name))
    df.write.partitionBy(*filter(None, [partition_by])).parquet(path)
    return df.sparkSession.read.parquet(path)


def initialize_tables(spark: SparkSession, root: str) -> list[str]:
    """Create the stored incident table and the two logs, empty, where they do not exist yet."""
    made = []
    for name, schema, parts in ((INCIDENTS, INCIDENTS_SCHEMA, [PARTITION]), (DATA_QUALITY, DATA_QUALITY_SCHEMA, []),
                                (FORECASTS, FORECASTS_SCHEMA, [])):
        path = _path(root, name)
        missing = current_version(spark, path) is None if name == INCIDENTS else not _exists(spark, path)
        if missing:
            path = new_version(path) if name == INCIDENTS else path
            spark.createDataFrame([], schema).write.partitionBy(*parts).parquet(path)
            made.append(name)
    return made


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the stored tables that exist as temporary views ``incidents``, ``data_quality``, ``forecasts``."""
    names = []
    if current_version(spark, _path(root, INCIDENTS)):
        read_incidents(spark, root).createOrReplaceTempView(INCIDENTS)
        names.append(INCIDENTS)
    for name, schema, cols in ((DATA_QUALITY, DATA_QUALITY_SCHEMA, ["metric", "value", "logged_at"]),
                               (FORECASTS, FORECASTS_SCHEMA, [*FORECAST_COLUMNS, "model"])):
        if _exists(spark, _path(root, name)):
            spark.read.schema(schema).parquet(_path(root, name)).select(*cols).createOrReplaceTempView(name)
            names.append(name)
    return names


def run_select(spark: SparkSession, root: str, statement: str) -> DataFrame:
    """Run an analyst's SELECT over the stored tables; anything but a query is refused."""
    text = statement.strip().rstrip(";").strip()
    try:  # Spark's grammar for queries has no statement that writes or changes anything
        spark._jsparkSession.sessionState().sqlParser().parseQuery(text)
    except ParseException as error:
        raise ValueError("only a single SELECT (or WITH ... SELECT) statement is allowed") from error
    register_views(spark, root)
    return spark.sql(text)


def export_csv(df: DataFrame, folder: str) -> int:
    """Write ``df`` as UTF-8 CSV files with a header; return the number of rows written.

    Quotes inside fields are doubled, nulls are empty fields, empty strings
    are written quoted.  Dates are yyyy-MM-dd and timestamps yyyy-MM-dd
    HH:mm:ss, with a fraction of a second only when the value has one, so the
    text reads back to exactly the exported values.
    """
    obs = Observation(f"csv_export_{uuid.uuid4().hex[:8]}")
    as_text = df.select([
        F.col(c).cast("string").alias(c) if t in ("date", "timestamp", "timestamp_ntz") else F.col(c)
        for c, t in df.dtypes
    ])
    (as_text.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
     .option("header", True).option("encoding", "UTF-8").option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(folder))
    return int(obs.get.get("rows", 0))


def upsert_versions(reports: DataFrame, root: str) -> DataFrame:
    """Merge newly delivered reports into the current-version table keyed by incident_id.

    Every distinct delivered row is kept in a delivery history (so version
    counts stay exact across runs); the current table is rebuilt from it.
    Re-running with the same input leaves both tables unchanged.
    """
    spark = reports.sparkSession
    hist_path = _path(root, DELIVERED_ROWS)
    incoming = reports.dropDuplicates()
    if _exists(spark, hist_path):
        known = spark.read.parquet(hist_path)
        fresh = incoming.join(known, [incoming[c].eqNullSafe(known[c]) for c in reports.columns], "left_anti")
        fresh.write.mode("append").parquet(hist_path)
    else:
        incoming.write.mode("overwrite").parquet(hist_path)
    history = spark.read.parquet(hist_path)
    return replace_table(latest_versions(history), root, CURRENT_VERSIONS)
