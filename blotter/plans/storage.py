"""Query plans that persist: stored incident table and its SQL views, logs, exports, refresh, report."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.operators import aggregates as A
from blotter.operators import cleaning as C
from blotter.operators import forecast as FC
from blotter.operators import hotspots as H
from blotter.operators import profile as P
from blotter.operators.features import add_features
from blotter.operators.privacy import is_pii_name
from blotter.operators.series import zero_filled_counts
from blotter.plans import forecasting as PF
from blotter.plans.common import FEATURES_SQL, analysed, cleaned, featured
from blotter.plans.hotspots import labelled
from blotter.session import cut_lineage, run_folder, warehouse_dir
from blotter.sinks import store as S
from blotter.sinks.deliveries import add_deliveries
from blotter.schema import REPORT_COLUMNS
from blotter.sinks.materialized import input_fingerprint
from blotter.sinks.versions import current_version, new_version
from blotter.sources.tables import INCIDENT_REPORTS, read_reports, table_path

_RAW = ", ".join(REPORT_COLUMNS)


def _refresh_table(spark: SparkSession, data_dir: str) -> str:
    root = warehouse_dir(spark)
    S.write_incidents(cleaned(spark, data_dir, in_place=True).rows, root)
    return root


def ingest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored incident table with the cleaned rows; report the stored row count."""
    root = _refresh_table(spark, data_dir)
    return S.read_incidents(spark, root).agg(F.count(F.lit(1)).cast("long").alias("rows_written"))


# SQL the analysts' views run on the stored table (Spark SQL).
INCIDENTS_BY_CATEGORY = """
SELECT crime_category, COUNT(*) AS incident_count,
       ROUND(CAST(COUNT(*) AS DOUBLE) * 100 / (SELECT COUNT(*) FROM incidents), 2) AS pct
FROM incidents GROUP BY crime_category ORDER BY incident_count DESC"""

INCIDENTS_BY_AREA = """
SELECT area, COUNT(*) AS incident_count,
       ROUND(CAST(COUNT(*) AS DOUBLE) * 100 / (SELECT COUNT(*) FROM incidents), 2) AS pct
FROM incidents GROUP BY area ORDER BY incident_count DESC"""

INCIDENTS_BY_MONTH = """
SELECT SUBSTR(date, 1, 7) AS month, COUNT(*) AS incident_count FROM incidents GROUP BY SUBSTR(date, 1, 7) ORDER BY month"""

INCIDENTS_BY_YEAR = """
SELECT SUBSTR(date, 1, 4) AS year, COUNT(*) AS incident_count FROM incidents GROUP BY SUBSTR(date, 1, 4) ORDER BY year"""

# Hour from the raw time text read leniently: leading space, optional sign, leading digits, else 0.
INCIDENTS_BY_HOUR = """
SELECT COALESCE(TRY_CAST(REGEXP_EXTRACT(SUBSTR(time, 1, 2), '^\\\\s*([+-]?[0-9]+)', 1) AS INT), 0) AS hour,
       COUNT(*) AS incident_count
FROM incidents WHERE time IS NOT NULL AND time <> 'None' AND LENGTH(time) >= 2
GROUP BY 1 ORDER BY hour"""


def _stored_sql(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Answer from the incident table that belongs to the present reports; it is stored once for all questions."""
    reports = input_fingerprint(spark, table_path(data_dir, INCIDENT_REPORTS))
    root = os.path.join(warehouse_dir(spark), "stored", reports)
    if current_version(spark, os.path.join(root, S.INCIDENTS)) is None:
        S.write_incidents(cleaned(spark, data_dir, in_place=True).rows, root)
    S.register_views(spark, root)
    return spark.sql(sql)


def sql_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_sql(spark, data_dir, INCIDENTS_BY_CATEGORY)


def sql_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_sql(spark, data_dir, INCIDENTS_BY_AREA)


def sql_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_sql(spark, data_dir, INCIDENTS_BY_MONTH)


def sql_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_sql(spark, data_dir, INCIDENTS_BY_YEAR)


def sql_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_sql(spark, data_dir, INCIDENTS_BY_HOUR)


_STORED = FEATURES_SQL + ", st AS (SELECT strftime(date, '%Y-%m-%d') AS date, time, crime_category, area FROM clean)\n"
SQL_BY_CATEGORY_SQL = _STORED + """SELECT crime_category, count(*)::BIGINT AS incident_count,
  round(count(*) * 100.0 / (SELECT count(*) FROM st), 2)::DOUBLE AS pct FROM st GROUP BY crime_category"""
SQL_BY_AREA_SQL = _STORED + """SELECT area, count(*)::BIGINT AS incident_count,
  round(count(*) * 100.0 / (SELECT count(*) FROM st), 2)::DOUBLE AS pct FROM st GROUP BY area"""
SQL_MONTHLY_SQL = _STORED + "SELECT substr(date, 1, 7) AS month, count(*)::BIGINT AS incident_count FROM st GROUP BY 1"
SQL_YEARLY_SQL = _STORED + "SELECT substr(date, 1, 4) AS year, count(*)::BIGINT AS incident_count FROM st GROUP BY 1"
SQL_HOURLY_SQL = _STORED + """SELECT coalesce(TRY_CAST(NULLIF(regexp_extract(substr(time, 1, 2), '^\\s*([+-]?[0-9]+)', 1), '') AS INTEGER), 0) AS hour,
  count(*)::BIGINT AS incident_count FROM st WHERE time IS NOT NULL AND time <> 'None' AND length(time) >= 2 GROUP BY 1"""


def dq_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append this run's quality metrics to the data-quality log and return the appended rows."""
    metrics = P.quality_scores(cleaned(spark, data_dir).annotated)
    return S.append_quality(metrics, warehouse_dir(spark), S.run_stamp())


def forecast_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the seasonal-naive hold-out forecasts to the forecast log and return the appended rows."""
    records = FC.seasonal_naive(PF.split_panel(spark, data_dir))
    return S.append_forecasts(records, warehouse_dir(spark), S.run_stamp())


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the featured incidents as CSV files with a header to a fresh export folder."""
    folder = run_folder(spark, "csv_export")
    n = S.export_csv(featured(spark, data_dir), folder)
    return spark.createDataFrame([(n,)], "rows_written long")


ANALYST_EXAMPLE = """
SELECT area, crime_category, COUNT(*) AS incidents, MIN(date) AS first_date, MAX(date) AS last_date
FROM incidents GROUP BY area, crime_category ORDER BY incidents DESC, area, crime_category"""


def adhoc_sql(spark: SparkSession, data_dir: str, statement: str = ANALYST_EXAMPLE) -> DataFrame:
    """Refresh the stored tables from the reports, then run an analyst's SELECT over them."""
    root = _refresh_table(spark, data_dir)
    return S.run_select(spark, root, statement)


def incident_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports -> cleaned, featured, stored incidents plus appended quality metrics; returns the audit.

    The cleaning counters are observed on the same job that writes the table.
    Personal-data columns are never stored (the table keeps eight columns); their names
    are listed in ``incident_personal_data``.
    """
    root, reports = warehouse_dir(spark), read_reports(spark, data_dir)
    flagged = [(c,) for c in reports.columns if is_pii_name(c)]
    S.replace_table(spark.createDataFrame(flagged, "column_name string"), root, "incident_personal_data")
    run = C.clean_reports(reports)
    observed, obs = C.observe_audit(run.annotated)
    S.write_incidents(add_features(C.canonical_rows(observed)), root)
    audit = C.audit_row_from_metrics(obs.get)
    S.append_quality(P.quality_scores(run.annotated), root, S.run_stamp()).count()
    cols = ", ".join(f"{k} {'double' if k == 'retention_rate_pct' else 'long'}" for k in audit)
    return spark.createDataFrame([tuple(audit.values())], cols)


def delivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivered-incidents table anew from all deliveries and show how each month of occurrence filled up."""
    return add_deliveries(featured(spark, data_dir), new_version(os.path.join(warehouse_dir(spark), "delivered_incidents")))


DELIVERY_REFRESH_SQL = FEATURES_SQL + """
, added AS (
  SELECT date_trunc('month', loaded_at)::DATE AS delivery_month, date_trunc('month', date)::DATE AS month, count(*)::BIGINT AS rows_added
  FROM features GROUP BY ALL
), filled AS (
  SELECT *, (sum(rows_added) OVER (PARTITION BY month ORDER BY delivery_month))::BIGINT AS rows_after FROM added
)
SELECT delivery_month, month, rows_after - rows_added AS rows_before, rows_added, rows_after FROM filled"""


def _text(col) -> F.Column:
    return col.cast("string")


def _dec(col) -> F.Column:
    return F.format_string("%.2f", col.cast("double"))


def executive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows (section, rank, item, metric, value): KPIs, quality pillars, top categories, top hotspots."""
    run = cleaned(spark, data_dir, in_place=True)
    k = A.kpis(run.annotated)
    kpi = k.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in [
            ("total_incidents", _text(F.col("total_incidents"))), ("unique_categories", _text(F.col("unique_categories"))),
            ("areas_covered", _text(F.col("areas_covered"))), ("date_range", F.col("date_range")),
            ("missing_data_pct", _dec(F.col("missing_data_pct"))), ("duplicates_removed", _text(F.col("duplicates_removed")))]
    ]))).select(F.lit("kpi").alias("section"), F.lit(1).alias("rank"), F.lit(None).cast("string").alias("item"),
                "metric", "value")
    quality = P.quality_scores(run.annotated).select(
        F.lit("quality").alias("section"), F.lit(1).alias("rank"), F.lit(None).cast("string").alias("item"),
        "metric", _dec(F.col("value")).alias("value"))
    cats = A.category_counts(analysed(spark, data_dir), 5).select(
        F.lit("top_category").alias("section"), "rank", F.col("crime_category").alias("item"),
        F.inline(F.array(F.struct(F.lit("incident_count").alias("metric"), _text(F.col("incident_count")).alias("value")),
                         F.struct(F.lit("pct").alias("metric"), _dec(F.col("pct")).alias("value")))))
    summary = H.hotspot_summary(labelled(spark, data_dir))
    top = summary.orderBy(F.desc("incident_count"), "cluster_id").limit(4)
    # At most four rows: the ranking window runs over the top-k result only.
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("incident_count"), "cluster_id")))
    spots = top.select(
        F.lit("hotspot").alias("section"), F.col("rank").cast("int"), F.col("hotspot_label").alias("item"),
        F.inline(F.array(
            F.struct(F.lit("incident_count").alias("metric"), _text(F.col("incident_count")).alias("value")),
            F.struct(F.lit("pct_of_points").alias("metric"), _dec(F.col("pct_of_points")).alias("value")),
            F.struct(F.lit("top_area").alias("metric"), F.col("top_area").alias("value")),
            F.struct(F.lit("top_category").alias("metric"), F.col("top_category").alias("value")))))
    return (kpi.unionByName(quality).unionByName(cats.withColumn("rank", F.col("rank").cast("int")))
            .unionByName(spots))


def forecast_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the four models on every area's 14-day hold-out and log their forecasts.

    Returns one row per area and model with MAE, RMSE and MAPE; areas whose
    series is too short for a hold-out are left out of the split.
    """
    long = cut_lineage(PF.all_forecasts(spark, data_dir))  # logged and scored, but fitted once
    S.append_forecasts(long, warehouse_dir(spark), S.run_stamp()).count()
    return FC.metrics(long, ["area", "model"])


def forecast_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and log the 14 days after the data ends: all incidents, each area, each category and each pair of them."""
    area, category = F.col("area").alias("area"), F.col("crime_category").alias("crime_category")
    all_areas, all_categories = F.lit("All Areas").alias("area"), F.lit("All Categories").alias("crime_category")
    levels = {"total": (all_areas, all_categories), "area": (area, all_categories),
              "category": (all_areas, category), "area_category": (area, category)}
    # Four rows for each incident, which the count adds up before the shuffle.
    rows = analysed(spark, data_dir).select("date", F.inline(F.array(*(F.struct(F.lit(name).alias("level"), *names) for name, names in levels.items()))))
    keys = ["level", "area", "crime_category"]
    forecasts = cut_lineage(FC.future_ridge(zero_filled_counts(rows, keys), keys, PF.HORIZON))
    S.append_forecasts(forecasts.withColumn("model", F.lit("Ridge")), warehouse_dir(spark), S.run_stamp())
    return forecasts


def _version_root(spark: SparkSession, data_dir: str) -> str:
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(warehouse_dir(spark), "versions", tag)


def latest_incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reports into the current-version table of this source and return that table."""
    return S.upsert_versions(read_reports(spark, data_dir), _version_root(spark, data_dir))


LATEST_INCIDENT_VERSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT {_RAW} FROM incident_reports),
r AS (
  SELECT *, count(*) OVER (PARTITION BY incident_id) AS versions,
    row_number() OVER (PARTITION BY incident_id ORDER BY loaded_at DESC, crime_category ASC NULLS LAST,
                       date ASC NULLS LAST, time ASC NULLS LAST, area ASC NULLS LAST, district ASC NULLS LAST,
                       latitude ASC NULLS LAST, longitude ASC NULLS LAST, location_type ASC NULLS LAST,
                       description ASC NULLS LAST, victim_name ASC NULLS LAST, reporter_phone ASC NULLS LAST,
                       feed_id ASC NULLS LAST) AS rn
  FROM d
)
SELECT {_RAW}, versions::BIGINT AS versions FROM r WHERE rn = 1"""
