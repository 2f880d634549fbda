from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.operators import forecast as FC
from blotter.operators.forest import Forest
from blotter.operators.series import chrono_split


def _split(spark, values, horizon, area="a"):
    start = date(2024, 1, 1)
    rows = [(area, start + timedelta(days=i), int(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "area string, period date, incident_count long")
    back = F.row_number().over(Window.partitionBy("area").orderBy(F.desc("period")))
    return df.withColumn("_b", back).withColumn("split", F.when(F.col("_b") <= horizon, "test").otherwise("train")).drop("_b")


def test_metrics_small_frame(spark):
    df = spark.createDataFrame([("a", 10.0, 12.0), ("a", 20.0, 18.0), ("a", 30.0, 33.0)], "area string, actual double, forecast double")
    got = FC.metrics(df, ["area"]).first()
    assert (got.mae, got.rmse, got.mape) == (2.33, 2.38, 13.33)
    zeros = spark.createDataFrame([("a", 0.0, 1.0)], "area string, actual double, forecast double")
    assert FC.metrics(zeros, ["area"]).first().mape == 0.0


def test_naive_and_seasonal_small_series(spark):
    split = _split(spark, [5, 8, 12, 10, 15, 0, 0, 0], 3)
    assert [r.forecast for r in FC.naive(split).orderBy("period").collect()] == [15.0, 15.0, 15.0]
    assert [r.forecast for r in FC.seasonal_naive(split, season=2).orderBy("period").collect()] == [10.0, 15.0, 10.0]


def test_seasonal_cycles_last_week(spark):
    vals = list(range(1, 31)) + [0] * 14
    got = [r.forecast for r in FC.seasonal_naive(_split(spark, vals, 14)).orderBy("period").collect()]
    assert got == [float(v) for v in (list(range(24, 31)) * 2)]


def test_ridge_equals_closed_form(spark):
    rng = np.random.default_rng(3)
    vals = np.maximum(0, np.round(6 + 3 * np.sin(np.arange(80) * 2 * np.pi / 7) + rng.normal(0, 1, 80))).astype(int)
    split = _split(spark, vals, 14)
    got = [r.forecast for r in FC.ridge(split).orderBy("period").collect()]
    train = vals[:-14].astype(float)
    periods = [date(2024, 1, 1) + timedelta(days=i) for i in range(80)]

    def feats(hist, i, d):
        return [hist[i - 1], hist[i - 2], hist[i - 7], hist[i - 14], np.mean(hist[i - 7:i]), np.mean(hist[i - 14:i]),
                d.month, d.weekday(), d.timetuple().tm_yday, (d.month - 1) // 3 + 1]

    x = np.array([feats(train, i, periods[i]) for i in range(14, len(train))], float)
    y = train[14:]
    # Ridge with free intercept: augmented least squares, the intercept column unpenalised.
    a = np.hstack([np.ones((len(x), 1)), x])
    pen = np.eye(a.shape[1])
    pen[0, 0] = 0.0
    beta = np.linalg.solve(a.T @ a + pen, a.T @ y)
    hist = list(train)
    want = []
    for j in range(14):
        i = len(hist)
        p = max(0.0, float(beta[0] + np.array(feats(hist, i, periods[i])) @ beta[1:]))
        hist.append(p)
        want.append(round(p, 2))
    assert got == pytest.approx(want, abs=0.011)


def test_ridge_short_series_uses_mean(spark):
    vals = [1, 2, 3] * 10
    got = {r.forecast for r in FC.ridge(_split(spark, vals, 14)).collect()}
    assert got == {round(float(np.mean(vals[:-14])), 2)}


def test_sarima_recovers_and_brackets(spark):
    rng = np.random.default_rng(11)
    n = 400
    e = rng.normal(0, 1.0, n)
    w = np.zeros(n)
    for t in range(n):
        w[t] = 0.5 * (w[t - 7] if t >= 7 else 0) + e[t] + 0.3 * (e[t - 1] if t >= 1 else 0)
    y = 50 + np.cumsum(w)
    mean, half = FC.sarima_forecast(y, 14)
    assert np.all(half > 0) and np.all(np.diff(half) >= -1e-9)
    vals = np.round(np.maximum(0, y)).astype(int)
    out = FC.sarima(_split(spark, vals, 14)).collect()
    assert len(out) == 14
    for r in out:
        assert 0 <= r.lower_bound <= r.forecast <= r.upper_bound
        assert r.method == "sarima"


def test_sarima_falls_back_on_short_series(spark):
    out = FC.sarima(_split(spark, [3, 4, 5, 6, 2, 1, 0, 4, 5, 3] * 2, 14)).collect()
    assert len(out) == 14 and all(r.forecast >= 0 for r in out)
    assert {r.method for r in out} <= {"arima_fallback", "mean_fallback"}


def test_each_area_has_a_forest_of_its_own(spark, sf0001):
    from blotter.plans.series import area_daily

    split = chrono_split(area_daily(spark, sf0001), ["area"], 14)
    together = {(r.area, r.period): r.forecast for r in FC.random_forest(split).collect()}
    assert together.keys() == {(r.area, r.period) for r in split.where("split = 'test'").collect()}
    assert min(together.values()) >= 0
    area = split.groupBy("area").count().orderBy(F.desc("count")).first().area
    alone = {(r.area, r.period): r.forecast for r in FC.random_forest(split.where(F.col("area") == area)).collect()}
    assert len(alone) == 14 and alone.items() <= together.items()


def test_forest_learns_steps_and_interactions():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 8, (1500, 4)).astype(float)
    y = np.where(x[:, 0] > 3, 10.0, 0.0) + np.where((x[:, 1] > 5) & (x[:, 2] < 2), 5.0, 0.0)
    forest = Forest(x[:1000], y[:1000] + rng.normal(0, 0.5, 1000))
    assert np.mean([abs(forest.predict(row) - want) for row, want in zip(x[1000:], y[1000:])]) < 0.3
    assert Forest(np.ones((20, 2)), np.arange(20.0)).predict(np.ones(2)) == pytest.approx(9.5, abs=1)


def test_weekly_pattern_is_forecast_by_the_forest(spark):
    vals = [(10, 3, 3, 3, 3, 20, 30)[i % 7] for i in range(140)]
    got = FC.random_forest(_split(spark, vals, 14)).orderBy("period").collect()
    assert max(abs(r.forecast - r.actual) for r in got) < 1


def test_future_days_equal_a_hold_out_of_the_same_days(spark):
    vals = [(i * 7) % 11 + i % 3 for i in range(80)]
    split = _split(spark, vals + [0] * 14, 14)  # the hold-out values have no influence on their forecast
    want = {r.period: r.forecast for r in FC.ridge(split).collect()}
    got = {r.period: r.forecast for r in FC.future_ridge(split.where("split = 'train'"), ["area"]).collect()}
    assert got == pytest.approx(want, abs=0.011) and len(got) == 14


def test_future_days_of_a_short_series_are_its_mean(spark):
    got = FC.future_ridge(_split(spark, [1, 2, 2] + [0] * 14, 14).where("split = 'train'"), ["area"]).collect()
    assert len(got) == 14 and {r.forecast for r in got} == {5 / 3}


def test_future_forecasts_of_all_levels(spark, sf0001):
    from blotter.plans.storage import forecast_future

    got = forecast_future(spark, sf0001)
    series = got.groupBy("level", "area", "crime_category").count()
    assert series.where("count != 14").count() == 0
    assert series.where("level = 'total'").count() == 1 and series.select("level").distinct().count() == 4
    assert got.where("forecast IS NULL OR forecast < 0").count() == 0
