"""Query plans of the statistics views: tests, descriptive statistics and area indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import stats as ST
from blotter.plans.common import FEATURES_SQL, analysed
from blotter.sources.tables import read_area_profiles


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independence of incident category and time-of-day period (Pearson chi-square)."""
    return ST.chi_square(analysed(spark, data_dir), "crime_category", "time_period")


def anova_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of zero-filled daily counts between areas."""
    return ST.anova_area(analysed(spark, data_dir), "area", "date")


def anova_area_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and standard deviation of each area's zero-filled daily counts."""
    return ST.anova_area_means(analysed(spark, data_dir), "area", "date")


ANOVA_AREA_MEANS_SQL = FEATURES_SQL + """
, dd AS (SELECT count(DISTINCT date) AS d FROM features),
c AS (SELECT area, date, count(*) AS n FROM features GROUP BY ALL),
g AS (SELECT area, sum(n)::DOUBLE AS s, sum(n * n)::DOUBLE AS q FROM c GROUP BY area),
k AS (SELECT count(*) AS k FROM g)
SELECT area, round(s / d, 2)::DOUBLE AS mean_daily, round(sqrt(greatest((q - s * s / d) / (d - 1), 0)), 2)::DOUBLE AS std_daily
FROM g, dd, k WHERE d > 10 AND k >= 2"""


def hypothesis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's three hypothesis tests, each with a sentence that says what it found."""
    return ST.hypothesis_report(analysed(spark, data_dir))


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of incidents per observed day."""
    return ST.daily_stats(analysed(spark, data_dir), "date")


DAILY_STATS_SQL = FEATURES_SQL + """
, x AS (SELECT date, count(*) AS x FROM features GROUP BY date)
SELECT count(*)::BIGINT AS total_days, round(avg(x), 2)::DOUBLE AS mean, round(stddev_samp(x), 2)::DOUBLE AS std,
  round(quantile_cont(x, 0.5), 2)::DOUBLE AS median, min(x)::BIGINT AS min, max(x)::BIGINT AS max,
  round(quantile_cont(x, 0.25), 2)::DOUBLE AS q1, round(quantile_cont(x, 0.75), 2)::DOUBLE AS q3,
  round(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 2)::DOUBLE AS iqr,
  round(skewness(x), 3)::DOUBLE AS skewness, round(kurtosis(x), 3)::DOUBLE AS kurtosis
FROM x"""


def socioeconomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area incidents and rate per 1,000 residents beside census indicators."""
    return ST.socioeconomic(analysed(spark, data_dir), read_area_profiles(spark, data_dir))


SOCIOECONOMIC_SQL = FEATURES_SQL + """
, c AS (SELECT area, count(*) AS n FROM features GROUP BY area)
SELECT c.area, n::BIGINT AS total_incidents, coalesce(p.population, 45000)::BIGINT AS population,
  round(n / coalesce(p.population, 45000) * 1000, 2)::DOUBLE AS rate_per_1k,
  CASE WHEN p.area IS NULL THEN 75000.0 ELSE p.median_income END::DOUBLE AS median_income,
  coalesce(p.unemployment_rate, 5.5)::DOUBLE AS unemployment_rate, coalesce(p.poverty_rate, 12.0)::DOUBLE AS poverty_rate,
  p.area IS NOT NULL AS has_profile
FROM c LEFT JOIN area_profiles p ON p.area = c.area"""


def socio_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the area incident rate with unemployment and with median income."""
    return ST.socio_corr(socioeconomic(spark, data_dir))


SOCIO_CORR_SQL = f"""
WITH s AS ({SOCIOECONOMIC_SQL})
SELECT CASE WHEN count(*) < 3 THEN 0.0
            WHEN stddev_pop(rate_per_1k) > 0 AND stddev_pop(unemployment_rate) > 0
            THEN round(corr(rate_per_1k, unemployment_rate), 3) END::DOUBLE AS corr_unemployment,
       CASE WHEN count(*) < 3 THEN 0.0
            WHEN stddev_pop(rate_per_1k) FILTER (WHERE median_income IS NOT NULL) > 0
             AND stddev_pop(median_income) > 0
            THEN round(corr(rate_per_1k, median_income), 3) END::DOUBLE AS corr_income
FROM s"""
