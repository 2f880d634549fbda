"""Query plans of the ingest-and-clean stage: tokens, dedup, imputation, parsing, audit, profiles.

Each plan takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same result in portable SQL over the raw
tables (see ``FEATURES_SQL``) and are used by the tests as an oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.operators import cleaning as C
from blotter.operators import profile as P
from blotter.operators import reliability as R
from blotter.operators.privacy import suppress_pii
from blotter.plans.common import FEATURES_SQL, cleaned, featured
from blotter.schema import REPORT_COLUMNS
from blotter.session import cut_lineage, warehouse_dir
from blotter.sinks import store as S
from blotter.sources.tables import read_reports

_RAW = ", ".join(REPORT_COLUMNS)


def na_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports with every missing-value spelling turned into a real null."""
    return C.null_missing_tokens(read_reports(spark, data_dir))


NA_TOKENS_SQL = FEATURES_SQL + f"SELECT {_RAW} FROM na"


def dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each exactly repeated report row (after token nulling)."""
    return C.deduplicate(C.null_missing_tokens(read_reports(spark, data_dir)))


DEDUP_SQL = FEATURES_SQL + f"SELECT {_RAW} FROM dedup"


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated reports with the five descriptive columns trimmed, title-cased and filled."""
    return C.impute_categorical(C.deduplicate(C.null_missing_tokens(read_reports(spark, data_dir))))


IMPUTE_CATEGORICAL_SQL = FEATURES_SQL + f"SELECT {_RAW} FROM ann"


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_dates(read_reports(spark, data_dir))


PARSE_DATES_SQL = FEATURES_SQL + "SELECT incident_id, loaded_at, date AS date_text, day AS date FROM ann WHERE date_ok"


def combine_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.combine_datetime(read_reports(spark, data_dir))


COMBINE_DATETIME_SQL = FEATURES_SQL + (
    "SELECT incident_id, loaded_at, time, day + make_time(hh, mi, ss) AS datetime, time_ok AS time_parsed "
    "FROM ann WHERE date_ok")


def validate_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.validate_coords(read_reports(spark, data_dir))


VALIDATE_COORDS_SQL = FEATURES_SQL + (
    "SELECT incident_id, loaded_at, lat AS latitude, lon AS longitude FROM ann WHERE date_ok AND coord_ok")


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the reports into the stored cleaned table, recording the run's audit row and step table.

    The audit counters are observed on the same job that writes the rows;
    the audit (``clean_audit``) and its six display rows (``clean_steps``)
    are stored beside the cleaned table.
    """
    root = warehouse_dir(spark)
    run = C.clean_reports(read_reports(spark, data_dir))
    observed, obs = C.observe_audit(run.annotated)
    rows = S.replace_table(C.canonical_rows(observed), root, "clean_incidents")
    audit = spark.createDataFrame([tuple(C.audit_row_from_metrics(obs.get).values())], _AUDIT_DDL)
    S.replace_table(audit, root, "clean_audit")
    S.replace_table(C.clean_steps(audit), root, "clean_steps")
    return rows


CLEAN_INCIDENTS_SQL = FEATURES_SQL + "SELECT * FROM clean"

_AUDIT_DDL = ", ".join(f"{c} {'double' if c == 'retention_rate_pct' else 'long'}" for c in C.AUDIT_COLUMNS)


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir).audit


CLEAN_AUDIT_SQL = FEATURES_SQL + """
SELECT sum(copies)::BIGINT AS initial_rows, (sum(copies) - count(*))::BIGINT AS duplicates_removed,
  sum(null_cats)::BIGINT AS imputed_categorical_cells,
  count_if(NOT date_ok)::BIGINT AS invalid_dates_removed,
  count_if(date_ok AND NOT coord_ok)::BIGINT AS invalid_coords_removed,
  count_if(date_ok AND coord_ok)::BIGINT AS final_rows,
  round(count_if(date_ok AND coord_ok) * 100.0 / sum(copies), 2)::DOUBLE AS retention_rate_pct
FROM ann"""


def clean_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_steps(cleaned(spark, data_dir).audit)


def incident_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned incidents with year, month, weekday, hour, quarter, weekend flag and time period.

    Served from the featured table materialised for this version of the reports.
    """
    return featured(spark, data_dir)


INCIDENT_FEATURES_SQL = FEATURES_SQL + "SELECT * FROM features"

ORDER_COLUMNS = [
    "datetime", "loaded_at", "feed_id", "crime_category", "area", "district", "latitude", "longitude",
    "location_type", "description", "time", "victim_name", "reporter_phone",
]


def number_rows(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_n`` = 1..n in the total order ``order`` (nulls first) without a single-partition window.

    The sorted rows are checkpointed so both passes see the same range
    partitions; per-partition row counts (one row per partition) give each
    partition's offset, and the position inside a partition comes from
    ``monotonically_increasing_id``.
    """
    sorted_rows = df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    })
    sorted_rows = cut_lineage(sorted_rows)
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset")
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (sorted_rows.join(F.broadcast(offsets), "_pid")
            .withColumn("_n", F.col("_offset") + within + 1)
            .drop("_pid", "_mid", "_offset"))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic ids INC-000001.. for cleaned rows in time order, as for a feed without an id column."""
    rows = featured(spark, data_dir).select(*ORDER_COLUMNS)
    numbered = number_rows(rows, ORDER_COLUMNS)
    return numbered.select(F.format_string("INC-%06d", F.col("_n")).alias("incident_id"), *ORDER_COLUMNS)


ASSIGN_IDS_SQL = FEATURES_SQL + f"""
SELECT printf('INC-%06d', row_number() OVER (ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in ORDER_COLUMNS)})) AS incident_id,
  {", ".join(ORDER_COLUMNS)}
FROM clean"""


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_missing(C.null_missing_tokens(read_reports(spark, data_dir)))


PROFILE_MISSING_SQL = FEATURES_SQL + """
, cells AS (
  SELECT name AS column_name, (SELECT count(*) FROM na)::BIGINT AS total_rows, missing_count
  FROM (UNPIVOT (SELECT """ + ", ".join(f"count_if({c} IS NULL)::BIGINT AS {c}" for c in REPORT_COLUMNS) + """ FROM na)
        ON COLUMNS(*) INTO NAME name VALUE missing_count)
)
SELECT column_name, total_rows, missing_count,
  CASE WHEN total_rows = 0 THEN 0.0 ELSE round(missing_count * 100.0 / total_rows, 2) END::DOUBLE AS missing_pct,
  CASE WHEN total_rows = 0 THEN 0.0 ELSE round(sum(missing_count) OVER () * 100.0 / (total_rows * 14), 2) END::DOUBLE
    AS overall_missing_pct
FROM cells"""


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_duplicates(C.count_copies(C.null_missing_tokens(read_reports(spark, data_dir))))


PROFILE_DUPLICATES_SQL = FEATURES_SQL + """
SELECT sum(copies)::BIGINT AS total_rows, count(*)::BIGINT AS distinct_rows,
  (sum(copies) - count(*))::BIGINT AS duplicate_rows FROM dedup"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.quality_scores(cleaned(spark, data_dir).annotated)


QUALITY_SCORES_SQL = FEATURES_SQL + """
, a AS (
  SELECT sum(copies) AS total, count(*) AS n_distinct,
    sum(copies * (null_cats + (incident_id IS NULL)::INT + (date IS NULL)::INT + (time IS NULL)::INT
        + (latitude IS NULL)::INT + (longitude IS NULL)::INT)) AS missing,
    count_if(date_ok AND coord_ok) AS valid,
    count_if(time IS NOT NULL AND time <> '') AS with_time,
    count_if(time IS NOT NULL AND time <> '' AND time_ok) AS time_ok,
    count(DISTINCT CASE WHEN date_ok AND coord_ok THEN day END) AS days,
    min(CASE WHEN date_ok AND coord_ok THEN day END) AS dmin,
    max(CASE WHEN date_ok AND coord_ok THEN day END) AS dmax
  FROM ann
), p AS (
  SELECT 100.0 - missing * 100.0 / (total * 10) AS completeness,
    100.0 * (1.0 - (total - n_distinct) / total) AS uniqueness,
    valid * 100.0 / n_distinct AS validity,
    CASE WHEN with_time = 0 THEN 100.0 ELSE time_ok * 100.0 / with_time END AS consistency,
    CASE WHEN days = 0 THEN 0.0 ELSE days * 100.0 / (dmax - dmin + 1) END AS coverage
  FROM a
)
SELECT metric, round(value, 2)::DOUBLE AS value FROM (
  SELECT 'completeness' AS metric, completeness AS value FROM p
  UNION ALL SELECT 'uniqueness', uniqueness FROM p
  UNION ALL SELECT 'validity', validity FROM p
  UNION ALL SELECT 'consistency', consistency FROM p
  UNION ALL SELECT 'coverage', coverage FROM p
  UNION ALL SELECT 'overall', 0.30 * completeness + 0.20 * uniqueness + 0.25 * validity + 0.15 * consistency
                              + 0.10 * coverage FROM p
)"""


def pii_suppress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports without the columns whose names denote personal data."""
    return suppress_pii(read_reports(spark, data_dir))


PII_SUPPRESS_SQL = "SELECT * EXCLUDE (victim_name) FROM incident_reports"


def feed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, geocoding faults, reporting delay and changed categories of every feed."""
    return R.feed_reliability(C.deduplicate(C.null_missing_tokens(read_reports(spark, data_dir))))


FEED_RELIABILITY_SQL = FEATURES_SQL + """
, totals AS (
  SELECT feed_id, count(*)::BIGINT AS reports,
    sum(null_cats + (incident_id IS NULL)::INT + (date IS NULL)::INT + (time IS NULL)::INT + (latitude IS NULL)::INT + (longitude IS NULL)::INT) * 10.0 / count(*) AS missing_pct,
    count_if(NOT coord_ok) * 100.0 / count(*) AS unlocated_pct,
    quantile_cont(date_diff('day', day, loaded_at::DATE), 0.5) AS median_delay_days, quantile_cont(date_diff('day', day, loaded_at::DATE), 0.9) AS p90_delay_days
  FROM ann GROUP BY feed_id
), spots AS (
  SELECT feed_id, max(n) * 100.0 / sum(n) AS top_location_pct FROM (SELECT feed_id, count(*) AS n FROM ann WHERE coord_ok GROUP BY feed_id, lat, lon) GROUP BY feed_id
), ids AS (
  SELECT feed_id, count_if(n > 1) * 100.0 / count(*) AS recategorised_pct
  FROM (SELECT feed_id, count(DISTINCT CASE WHEN crime_category <> 'Unknown' THEN crime_category END) AS n FROM ann WHERE incident_id IS NOT NULL GROUP BY feed_id, incident_id) GROUP BY feed_id
)
SELECT feed_id, reports, missing_pct::DOUBLE AS missing_pct, unlocated_pct::DOUBLE AS unlocated_pct, top_location_pct::DOUBLE AS top_location_pct,
  median_delay_days::DOUBLE AS median_delay_days, p90_delay_days::DOUBLE AS p90_delay_days, recategorised_pct::DOUBLE AS recategorised_pct
FROM totals LEFT JOIN spots USING (feed_id) LEFT JOIN ids USING (feed_id)"""
