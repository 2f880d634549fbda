"""Query plans of the forecasting views: per-area hold-out forecasts, metrics and comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import forecast as FC
from blotter.operators import series as T
from blotter.plans.series import CHRONO_SPLIT_SQL, HORIZON, area_daily
from blotter.session import cut_lineage

MODEL_NAMES = {"naive": "Naive", "seasonal_naive": "Seasonal Naive", "sarima": "SARIMA", "rf": "Random Forest"}


def split_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.chrono_split(area_daily(spark, data_dir), ["area"], HORIZON)


def forecast_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's 14 hold-out days forecast by its last training value."""
    return FC.naive(split_panel(spark, data_dir))


_SPLIT = f"WITH sp AS ({CHRONO_SPLIT_SQL}), "
_TEST = "te AS (SELECT area, period, incident_count::DOUBLE AS actual, row_number() OVER (PARTITION BY area ORDER BY period) - 1 AS step FROM sp WHERE split = 'test')"

FORECAST_NAIVE_SQL = _SPLIT + _TEST + """,
la AS (SELECT area, arg_max(incident_count, period)::DOUBLE AS f FROM sp WHERE split = 'train' GROUP BY area)
SELECT te.area, period, actual, f AS forecast FROM te JOIN la USING (area)"""


def forecast_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's 14 hold-out days forecast by its last 7 training days, cycled."""
    return FC.seasonal_naive(split_panel(spark, data_dir))


FORECAST_SEASONAL_NAIVE_SQL = _SPLIT + _TEST + """,
tr AS (SELECT area, incident_count::DOUBLE AS v, row_number() OVER (PARTITION BY area ORDER BY period DESC) AS back,
              count(*) OVER (PARTITION BY area) AS n FROM sp WHERE split = 'train')
SELECT te.area, te.period, te.actual,
  CASE WHEN min(tr.n) < 7 THEN max(CASE WHEN tr.back = 1 THEN tr.v END)
       ELSE max(CASE WHEN tr.back = 7 - (te.step % 7) THEN tr.v END) END AS forecast
FROM te JOIN tr USING (area) GROUP BY te.area, te.period, te.actual"""


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_panel(spark, data_dir)
    return (FC.naive(split).withColumn("model", F.lit("Naive"))
            .unionByName(FC.seasonal_naive(split).withColumn("model", F.lit("Seasonal Naive"))))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and MAPE of the naive and seasonal-naive forecasts per area."""
    return FC.metrics(baseline_forecasts(spark, data_dir), ["area", "model"])


FORECAST_METRICS_SQL = f"""
WITH f AS (SELECT *, 'Naive' AS model FROM ({FORECAST_NAIVE_SQL})
           UNION ALL SELECT *, 'Seasonal Naive' FROM ({FORECAST_SEASONAL_NAIVE_SQL}))
SELECT area, model, round(coalesce(avg(abs(actual - forecast)), 0), 2)::DOUBLE AS mae,
  round(sqrt(coalesce(avg((actual - forecast) * (actual - forecast)), 0)), 2)::DOUBLE AS rmse,
  round(coalesce(avg(CASE WHEN actual > 0 THEN abs(actual - forecast) / actual END) * 100, 0), 2)::DOUBLE AS mape
FROM f GROUP BY area, model"""


def forecast_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive ridge-regression forecast of each area's hold-out days."""
    return FC.ridge(split_panel(spark, data_dir))


def forecast_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive random-forest forecast (60 trees, depth 6, seed 42) of each area's hold-out days."""
    return FC.random_forest(split_panel(spark, data_dir))


def forecast_sarima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA forecast with 95 % interval of each area's hold-out days."""
    return FC.sarima(split_panel(spark, data_dir))


def all_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table (area, period, actual, forecast, lower_bound, upper_bound, model) of the four models."""
    split = cut_lineage(split_panel(spark, data_dir))
    none = F.lit(None).cast("double")
    parts = [
        FC.naive(split).withColumns({"lower_bound": none, "upper_bound": none, "model": F.lit("Naive")}),
        FC.seasonal_naive(split).withColumns({"lower_bound": none, "upper_bound": none, "model": F.lit("Seasonal Naive")}),
        FC.sarima(split).drop("method").withColumn("model", F.lit("SARIMA")),
        FC.random_forest(split).withColumns({"lower_bound": none, "upper_bound": none, "model": F.lit("Random Forest")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out actuals beside the naive, seasonal-naive, SARIMA and random-forest forecasts."""
    long = all_forecasts(spark, data_dir)
    wide = long.groupBy("area", "period", "actual").pivot(
        "model", ["Naive", "Seasonal Naive", "SARIMA", "Random Forest"]).agg(F.first("forecast"))
    return wide.select("area", "period", "actual", F.col("Naive").alias("naive"),
                       F.col("`Seasonal Naive`").alias("seasonal_naive"), F.col("SARIMA").alias("sarima"),
                       F.col("`Random Forest`").alias("random_forest"))
