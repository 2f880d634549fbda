"""Query plans of the time-series views: zero-filled series, lags, splits and decomposition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import series as T
from blotter.plans.common import FEATURES_SQL, analysed

SUBSET_AREA = "Granite Crossing"
SUBSET_CATEGORY = "Burglary"
ALL_AREAS = "All Areas"
ALL_CATEGORIES = "All Categories"
HORIZON = 14


def series_for(features: DataFrame, area: str | None = None, category: str | None = None, freq: str = "D") -> DataFrame:
    """Zero-filled series of one subset; None or the 'All ...' labels mean no condition."""
    rows = features
    if area not in (None, ALL_AREAS):
        rows = rows.filter(F.col("area") == area)
    if category not in (None, ALL_CATEGORIES):
        rows = rows.filter(F.col("crime_category") == category)
    return T.zero_filled_counts(rows, [], freq)


def _spine_sql(keys: list[str], start: str, step: str, label: str, where: str = "") -> str:
    k = ", ".join(keys)
    kc = (k + ", ") if keys else ""
    using = ", ".join(keys + ["s"])
    grp = f"GROUP BY {k}" if keys else "HAVING count(*) > 0"
    return FEATURES_SQL + f"""
, c AS (SELECT {kc}{start} AS s, count(*) AS n FROM features {where} GROUP BY ALL),
sp AS (SELECT {kc}unnest(generate_series(min(s), max(s), INTERVAL {step}))::DATE AS s FROM c {grp})
SELECT {", ".join("sp." + x for x in keys) + (", " if keys else "")}{label} AS period, coalesce(n, 0)::BIGINT AS incident_count
FROM sp LEFT JOIN c USING ({using})"""


def series_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts over all areas and categories, every day from the first to the last."""
    return series_for(analysed(spark, data_dir))


SERIES_DAILY_SQL = _spine_sql([], "date", "1 DAY", "sp.s")


def series_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts labelled by the Sunday ending each Monday-Sunday week."""
    return series_for(analysed(spark, data_dir), freq="W")


SERIES_WEEKLY_SQL = _spine_sql([], "date_trunc('week', date)::DATE", "7 DAY", "(sp.s + INTERVAL 6 DAY)::DATE")


def series_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts per area, labelled by month end."""
    return T.zero_filled_counts(analysed(spark, data_dir), ["area"], "ME")


SERIES_MONTHLY_SQL = _spine_sql(["area"], "date_trunc('month', date)::DATE", "1 MONTH", "last_day(sp.s)")


def series_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly counts per category, labelled by quarter end."""
    return T.zero_filled_counts(analysed(spark, data_dir), ["crime_category"], "QE")


SERIES_QUARTERLY_SQL = _spine_sql(["crime_category"], "date_trunc('quarter', date)::DATE", "3 MONTH",
                                  "last_day(sp.s + INTERVAL 2 MONTH)")


def series_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counts per district, labelled by December 31."""
    return T.zero_filled_counts(analysed(spark, data_dir), ["district"], "YE")


SERIES_YEARLY_SQL = _spine_sql(["district"], "date_trunc('year', date)::DATE", "1 YEAR",
                               "make_date(year(sp.s), 12, 31)")


def series_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of one area and category over that subset's own date range."""
    return series_for(analysed(spark, data_dir), SUBSET_AREA, SUBSET_CATEGORY)


SERIES_SUBSET_SQL = _spine_sql([], "date", "1 DAY", "sp.s",
                               f"WHERE area = '{SUBSET_AREA}' AND crime_category = '{SUBSET_CATEGORY}'")


def series_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series for every (area, category) pair, each over its own date range."""
    return T.zero_filled_counts(analysed(spark, data_dir), ["area", "crime_category"], "D")


SERIES_PANEL_SQL = _spine_sql(["area", "crime_category"], "date", "1 DAY", "sp.s")


def area_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area zero-filled daily series (the modelling panel)."""
    return T.zero_filled_counts(analysed(spark, data_dir), ["area"], "D")


_AREA_DAILY_SQL = _spine_sql(["area"], "date", "1 DAY", "sp.s")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area daily series with lags 1, 7, 14, 30, trailing means 7, 30 and calendar fields."""
    return T.lag_features(area_daily(spark, data_dir), ["area"], (1, 7, 14, 30), (7, 30))


def _lag_sql(k: int) -> str:
    return f"lag(incident_count, {k}) OVER w AS lag_{k}"


def _roll_sql(n: int) -> str:
    frame = f"(w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(incident_count) OVER {frame} = {n} THEN avg(incident_count) OVER {frame} END AS rolling_mean_{n}"


LAG_FEATURES_SQL = f"""
WITH a AS ({_AREA_DAILY_SQL})
SELECT area, period, incident_count, {", ".join(_lag_sql(k) for k in (1, 7, 14, 30))},
  {", ".join(_roll_sql(n) for n in (7, 30))},
  month(period)::INT AS month, (isodow(period) - 1)::INT AS day_of_week, dayofyear(period)::INT AS day_of_year,
  quarter(period)::INT AS quarter
FROM a WINDOW w AS (PARTITION BY area ORDER BY period)"""


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area daily series split into training days and a 14-day hold-out."""
    return T.chrono_split(area_daily(spark, data_dir), ["area"], HORIZON)


CHRONO_SPLIT_SQL = f"""
WITH a AS ({_AREA_DAILY_SQL}),
r AS (SELECT *, count(*) OVER (PARTITION BY area) AS len,
             row_number() OVER (PARTITION BY area ORDER BY period DESC) AS back FROM a)
SELECT area, period, incident_count, CASE WHEN back <= {HORIZON} THEN 'test' ELSE 'train' END AS split
FROM r WHERE len > {HORIZON + 14}"""


def decompose_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, weekly seasonal and remainder parts of the all-incident daily series."""
    return T.decompose_weekly(series_daily(spark, data_dir))


DECOMPOSE_WEEKLY_SQL = f"""
WITH a AS ({SERIES_DAILY_SQL}),
t AS (SELECT *, CASE WHEN count(*) OVER (ORDER BY period ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) = 7
                     THEN avg(incident_count) OVER (ORDER BY period ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend,
             isodow(period) AS wd FROM a),
s AS (SELECT wd, avg(incident_count - trend) AS s FROM t GROUP BY wd),
c AS (SELECT avg(s) AS c FROM s)
SELECT period, incident_count, trend, s.s - c.c AS seasonal, incident_count - trend - (s.s - c.c) AS remainder
FROM t JOIN s USING (wd), c"""
