"""Query plans of the exploration views: headline figures, counts, trends, filters and maps.

Each plan takes ``(spark, data_dir)``; ``*_SQL`` constants restate the result
in portable SQL over the raw tables for the test-suite's cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.operators import aggregates as A
from blotter.operators import spatial as S
from blotter.operators.series import zero_filled_counts
from blotter.plans.common import FEATURES_SQL, analysed, cleaned, featured, featured_by_month

# Parameters of the standard dashboard filter (a date window, two categories, two areas,
# night and evening, Friday and Saturday; no district condition).
DASHBOARD_FILTER = A.IncidentFilter(
    date_from="2021-03-01", date_to="2022-08-31",
    categories=["Theft / Larceny", "Burglary"], areas=["Granite Crossing", "Oak Park"],
    time_periods=["Night", "Evening"], days_of_week=["Friday", "Saturday"],
)
EXPLORER_AREA = "Granite Crossing"
TREND_CATEGORY = "Theft / Larceny"
MAP_SAMPLE_SIZE = 1500
SAMPLE_SEED = 42

_PCT = "CASE WHEN {w} = 0 THEN 0.0 ELSE round({p} * 100.0 / {w}, 2) END::DOUBLE"


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident count, distinct categories and areas, date span, raw missing % and duplicates removed."""
    return A.kpis(cleaned(spark, data_dir).annotated)


def kpis_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``kpis`` with distinct counts from HyperLogLog++ sketches (about 2 % relative error)."""
    return A.kpis(cleaned(spark, data_dir).annotated, approx=True)


KPIS_SQL = FEATURES_SQL + """
, m AS (SELECT sum(""" + " + ".join(f"({c} IS NULL)::INT" for c in [
    "incident_id", "date", "time", "crime_category", "area", "district", "latitude", "longitude",
    "location_type", "description", "victim_name", "reporter_phone", "feed_id", "loaded_at"]) + """) AS missing,
            count(*) AS total FROM na),
f AS (SELECT count(*)::BIGINT AS total_incidents, count(DISTINCT crime_category)::BIGINT AS unique_categories,
             count(DISTINCT area)::BIGINT AS areas_covered, min(date) AS min_date, max(date) AS max_date FROM clean),
d AS (SELECT (sum(copies) - count(*))::BIGINT AS duplicates_removed FROM dedup)
SELECT total_incidents, unique_categories, areas_covered, min_date, max_date,
  CASE WHEN total_incidents = 0 THEN 'N/A' ELSE strftime(min_date, '%Y-%m-%d') || ' to ' || strftime(max_date, '%Y-%m-%d') END
    AS date_range,
  CASE WHEN total = 0 THEN 0.0 ELSE round(missing * 100.0 / (total * 14), 2) END::DOUBLE AS missing_data_pct,
  duplicates_removed
FROM f, m, d"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 12 categories by count with their share of all incidents."""
    return A.category_counts(analysed(spark, data_dir), 12)


CATEGORY_COUNTS_SQL = FEATURES_SQL + """
, g AS (SELECT crime_category, count(*) AS n, sum(count(*)) OVER () AS total FROM features GROUP BY ALL)
SELECT rank::INT AS rank, crime_category, n::BIGINT AS incident_count, round(n * 100.0 / total, 2)::DOUBLE AS pct
FROM (SELECT *, row_number() OVER (ORDER BY n DESC, crime_category) AS rank FROM g WHERE crime_category IS NOT NULL)
WHERE rank <= 12"""


def trend_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trend_year(analysed(spark, data_dir))


TREND_YEAR_SQL = FEATURES_SQL + """
, g AS (SELECT year, count(*)::BIGINT AS incident_count FROM features GROUP BY year)
SELECT year, incident_count,
  round((incident_count - lag(incident_count) OVER (ORDER BY year)) * 100.0 / lag(incident_count) OVER (ORDER BY year), 2)::DOUBLE
    AS yoy_pct
FROM g"""


def trend_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trend_month(analysed(spark, data_dir))


TREND_MONTH_SQL = FEATURES_SQL + """
SELECT strftime(date, '%Y-%m') AS year_month, count(*)::BIGINT AS incident_count FROM features GROUP BY ALL"""


def trend_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trend_dow(analysed(spark, data_dir))


TREND_DOW_SQL = FEATURES_SQL + """
, sp AS (SELECT i::INT AS day_of_week_num,
           ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][i + 1] AS day_of_week
         FROM range(7) t(i)),
g AS (SELECT day_of_week_num, count(*) AS n FROM features GROUP BY ALL)
SELECT sp.day_of_week_num, day_of_week, coalesce(n, 0)::BIGINT AS incident_count,
  CASE WHEN sum(coalesce(n, 0)) OVER () = 0 THEN 0.0
       ELSE round(coalesce(n, 0) * 100.0 / sum(coalesce(n, 0)) OVER (), 2) END::DOUBLE AS pct
FROM sp LEFT JOIN g USING (day_of_week_num)"""


def trend_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trend_hour(analysed(spark, data_dir))


TREND_HOUR_SQL = FEATURES_SQL + """
, g AS (SELECT hour, count(*) AS n FROM features GROUP BY ALL)
SELECT i::INT AS hour, printf('%02d:00', i) AS hour_label, coalesce(n, 0)::BIGINT AS incident_count
FROM range(24) t(i) LEFT JOIN g ON g.hour = i"""


def seasonal_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.seasonal_month(analysed(spark, data_dir))


SEASONAL_MONTH_SQL = FEATURES_SQL + """
, g AS (SELECT month, count(*) AS n FROM features GROUP BY ALL)
SELECT i::INT AS month, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][i] AS month_abbr,
  coalesce(n, 0)::BIGINT AS incident_count
FROM range(1, 13) t(i) LEFT JOIN g ON g.month = i"""


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of one category, zero-filled between its first and last month."""
    rows = analysed(spark, data_dir).filter(F.col("crime_category") == TREND_CATEGORY)
    return zero_filled_counts(rows, [], "ME", period_col="period_end")


CATEGORY_TREND_SQL = FEATURES_SQL + f"""
, c AS (SELECT date_trunc('month', date)::DATE AS s, count(*) AS n FROM features
        WHERE crime_category = '{TREND_CATEGORY}' GROUP BY ALL),
sp AS (SELECT unnest(generate_series(min(s), max(s), INTERVAL 1 MONTH))::DATE AS s FROM c HAVING count(*) > 0)
SELECT last_day(sp.s) AS period_end, coalesce(n, 0)::BIGINT AS incident_count FROM sp LEFT JOIN c USING (s)"""


def crosstab_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.crosstab_period(analysed(spark, data_dir))


CROSSTAB_PERIOD_SQL = FEATURES_SQL + """
, p AS (SELECT DISTINCT time_period FROM features),
c AS (SELECT DISTINCT crime_category FROM features),
g AS (SELECT crime_category, time_period, count(*) AS n FROM features GROUP BY ALL)
SELECT c.crime_category, p.time_period,
  CASE p.time_period WHEN 'Night' THEN 1 WHEN 'Morning' THEN 2 WHEN 'Afternoon' THEN 3 ELSE 4 END AS period_order,
  coalesce(n, 0)::BIGINT AS incident_count
FROM c CROSS JOIN p LEFT JOIN g ON g.crime_category = c.crime_category AND g.time_period = p.time_period"""


def dow_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dow_hour_matrix(analysed(spark, data_dir))


DOW_HOUR_MATRIX_SQL = FEATURES_SQL + """
, g AS (SELECT day_of_week_num, hour, count(*) AS n FROM features GROUP BY ALL)
SELECT d::INT AS day_of_week_num, h::INT AS hour,
  ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][d + 1] AS day_of_week,
  coalesce(n, 0)::BIGINT AS incident_count
FROM range(7) a(d) CROSS JOIN range(24) b(h) LEFT JOIN g ON g.day_of_week_num = d AND g.hour = h"""


def area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.area_summary(analysed(spark, data_dir))


AREA_SUMMARY_SQL = FEATURES_SQL + """
, p AS (SELECT area, crime_category, count(*) AS n FROM features GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY n DESC, crime_category) AS rk,
             sum(n) OVER (PARTITION BY area) AS area_n, sum(n) OVER () AS total FROM p)
SELECT area, area_n::BIGINT AS incident_count, round(area_n * 100.0 / total, 2)::DOUBLE AS pct,
  crime_category AS top_category
FROM r WHERE rk = 1"""


def filter_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featured incidents matching the dashboard filter (all conditions ANDed)."""
    rows = DASHBOARD_FILTER.apply(featured_by_month(spark, data_dir))
    return rows.select("incident_id", "datetime", "crime_category", "area", "district", "time_period",
                       "day_of_week", "latitude", "longitude", "loaded_at")


_FILTER_WHERE = """date BETWEEN DATE '2021-03-01' AND DATE '2022-08-31'
  AND crime_category IN ('Theft / Larceny', 'Burglary') AND area IN ('Granite Crossing', 'Oak Park')
  AND time_period IN ('Night', 'Evening') AND day_of_week IN ('Friday', 'Saturday')"""

FILTER_MULTI_SQL = FEATURES_SQL + f"""
SELECT incident_id, datetime, crime_category, area, district, time_period, day_of_week, latitude, longitude, loaded_at
FROM features WHERE {_FILTER_WHERE}"""


def recent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest 28 days against the 28 before and the same weeks a year earlier, per area and category."""
    return A.recent_change(analysed(spark, data_dir))


RECENT_CHANGE_SQL = FEATURES_SQL + """
, e AS (SELECT max(date) AS e FROM features),
c AS (SELECT area, crime_category, count_if(date > e - 28)::BIGINT AS current_count,
    count_if(date > e - 56 AND date <= e - 28)::BIGINT AS previous_count,
    count_if(date > e - 392 AND date <= e - 364)::BIGINT AS year_ago_count
  FROM features, e GROUP BY area, crime_category)
SELECT *, round(100.0 * (current_count - previous_count) / nullif(previous_count, 0), 2)::DOUBLE AS change_pct,
  round(100.0 * (current_count - year_ago_count) / nullif(year_ago_count, 0), 2)::DOUBLE AS yoy_pct
FROM c WHERE current_count + previous_count + year_ago_count > 0"""


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.record_counts(analysed(spark, data_dir), DASHBOARD_FILTER)


RECORD_COUNTS_SQL = FEATURES_SQL + f"""
SELECT count_if({_FILTER_WHERE})::BIGINT AS selected_rows, count(*)::BIGINT AS total_rows,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count_if({_FILTER_WHERE}) * 100.0 / count(*), 2) END::DOUBLE AS selected_pct
FROM features"""


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.filter_domains(analysed(spark, data_dir))


FILTER_DOMAINS_SQL = FEATURES_SQL + """
, v AS (SELECT DISTINCT 'category' AS kind, crime_category AS value FROM features
        UNION ALL SELECT DISTINCT 'area', area FROM features)
SELECT kind, value, row_number() OVER (PARTITION BY kind ORDER BY value)::INT AS position FROM v WHERE value IS NOT NULL
UNION ALL SELECT 'min_date', strftime(min(date), '%Y-%m-%d'), 1 FROM features HAVING count(*) > 0
UNION ALL SELECT 'max_date', strftime(max(date), '%Y-%m-%d'), 1 FROM features HAVING count(*) > 0"""

EXPLORER_ORDER = ["incident_id", "loaded_at", "crime_category", "feed_id", "location_type", "district", "description"]
EXPLORER_COLUMNS = ["incident_id", "datetime", "crime_category", "area", "district", "location_type",
                    "latitude", "longitude", "loaded_at"]


def explore_page(spark: SparkSession, data_dir: str, page: int = 3, page_size: int = 10) -> DataFrame:
    """One sorted page of the explorer table for one area (newest first)."""
    rows = featured(spark, data_dir).filter(F.col("area") == EXPLORER_AREA)
    order = [F.col("datetime").desc()] + [F.col(c).asc_nulls_first() for c in EXPLORER_ORDER]
    skip = (page - 1) * page_size
    top = rows.orderBy(*order).offset(skip).limit(page_size)
    w = Window.orderBy(*order)
    return top.select((F.row_number().over(w) + skip).cast("int").alias("position"), *EXPLORER_COLUMNS)


EXPLORE_PAGE_SQL = FEATURES_SQL + f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY datetime DESC, {", ".join(c + " ASC NULLS FIRST" for c in EXPLORER_ORDER)})::INT
    AS position, {", ".join(EXPLORER_COLUMNS)}
  FROM features WHERE area = '{EXPLORER_AREA}')
WHERE position BETWEEN 21 AND 30"""


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.map_points(analysed(spark, data_dir))


MAP_POINTS_SQL = FEATURES_SQL + """
SELECT latitude, longitude, crime_category, date, time_period, location_type,
  CASE crime_category WHEN 'Theft / Larceny' THEN '#2563EB' WHEN 'Burglary' THEN '#D97706'
    WHEN 'Assault' THEN '#DC2626' WHEN 'Motor Vehicle Theft' THEN '#7C3AED' WHEN 'Vandalism' THEN '#059669'
    WHEN 'Public Disorder' THEN '#DB2777' WHEN 'Robbery' THEN '#B91C1C' WHEN 'Fraud' THEN '#4B5563'
    WHEN 'Narcotics' THEN '#0891B2' ELSE '#3B82F6' END AS color
FROM features
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND crime_category IS NOT NULL AND date IS NOT NULL
  AND time_period IS NOT NULL AND location_type IS NOT NULL"""


def heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.heat_grid(analysed(spark, data_dir), 0.005)


HEAT_GRID_SQL = FEATURES_SQL + """
, g AS (SELECT floor(latitude / 0.005)::BIGINT AS cell_lat, floor(longitude / 0.005)::BIGINT AS cell_lon, count(*) AS n
        FROM features WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
SELECT cell_lat, cell_lon, cell_lat * 0.005 AS south, cell_lon * 0.005 AS west, n::BIGINT AS incident_count FROM g"""

SAMPLE_COLUMNS = ["incident_id", "datetime", "crime_category", "area", "latitude", "longitude", "loaded_at"]


def bounded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable (seed 42) sample of at most 1,500 located incidents for map display."""
    rows = analysed(spark, data_dir).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return S.bounded_sample(rows, MAP_SAMPLE_SIZE, SAMPLE_SEED, SAMPLE_COLUMNS)


def spatial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.spatial_summary(analysed(spark, data_dir))


def spatial_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``spatial_summary`` with medians from a bounded quantile sketch."""
    return S.spatial_summary(analysed(spark, data_dir), approx=True)


SPATIAL_SUMMARY_SQL = FEATURES_SQL + """
SELECT coalesce(median(latitude), 37.7749)::DOUBLE AS center_lat, coalesce(median(longitude), -122.4194)::DOUBLE AS center_lon,
  min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max,
  count(*)::BIGINT AS valid_points
FROM features WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""


def spatiotemporal_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatial summary per time-of-day period."""
    return S.spatial_summary(analysed(spark, data_dir), by=["time_period"])


SPATIOTEMPORAL_SLICES_SQL = FEATURES_SQL + """
SELECT time_period, median(latitude)::DOUBLE AS center_lat, median(longitude)::DOUBLE AS center_lon,
  min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max,
  count(*)::BIGINT AS valid_points
FROM features WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY time_period"""
