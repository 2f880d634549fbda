"""Hold-out forecasting of per-key daily count series.

Input everywhere is a split panel (key, period, incident_count, split) with
the last ``horizon`` days of each key marked 'test'.  Baselines and metrics
are native aggregations.  Ridge and seasonal ARIMA fit one small model per
series inside ``applyInPandas``: each group is one already-aggregated daily
series (a few thousand numbers), never raw incidents, and thousands of series
fit in parallel.  The random forest is one spark.ml model over the panel,
predicted recursively for all series at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.operators.forest import Forest

LAGS = (1, 2, 7, 14)
WINDOWS = (7, 14)
MIN_FIT_ROWS = 15
FORECAST_SCHEMA = "area string, period date, actual double, forecast double"
INTERVAL_SCHEMA = ("area string, period date, actual double, forecast double, lower_bound double, "
                   "upper_bound double, method string")


def _test_rows(split: DataFrame, key: str) -> DataFrame:
    test = split.filter(F.col("split") == "test")
    step = F.row_number().over(Window.partitionBy(key).orderBy("period")) - 1
    return test.select(key, "period", F.col("incident_count").cast("double").alias("actual"), step.alias("step"))


def naive(split: DataFrame, key: str = "area") -> DataFrame:
    """Every test day gets the value of the key's last training day."""
    last = (split.filter(F.col("split") == "train").groupBy(key)
            .agg(F.max_by("incident_count", "period").cast("double").alias("forecast")))
    return _test_rows(split, key).join(last, key).select(key, "period", "actual", "forecast")


def seasonal_naive(split: DataFrame, key: str = "area", season: int = 7) -> DataFrame:
    """Test step i gets the i mod ``season``-th of the last ``season`` training values (the last one if fewer)."""
    train = split.filter(F.col("split") == "train")
    back = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("period")))
    tail = (train.withColumn("_back", back).filter(F.col("_back") <= season).groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct("period", F.col("incident_count").cast("double").alias("v"))))
                 .alias("tail")))
    n_train = train.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    t = _test_rows(split, key).join(tail, key).join(n_train, key)
    pick = F.element_at(F.col("tail"), (F.col("step") % season + 1).cast("int")).getField("v")
    last = F.element_at(F.col("tail"), -1).getField("v")
    return t.select(key, "period", "actual", F.when(F.col("_n") < season, last).otherwise(pick).alias("forecast"))


def metrics(forecasts: DataFrame, keys: list[str]) -> DataFrame:
    """MAE, RMSE and MAPE (over actual > 0 only, 0 if none) per key, rounded to 2 decimals."""
    err = F.col("actual") - F.col("forecast")
    pos = F.col("actual") > 0
    a = forecasts.groupBy(*keys).agg(
        F.avg(F.abs(err)).alias("_mae"), F.avg(err * err).alias("_mse"),
        F.avg(F.when(pos, F.abs(err) / F.col("actual"))).alias("_ape"))
    return a.select(*keys, F.round(F.coalesce("_mae", F.lit(0.0)), 2).alias("mae"),
                    F.round(F.sqrt(F.coalesce("_mse", F.lit(0.0))), 2).alias("rmse"),
                    F.round(F.coalesce(F.col("_ape") * 100.0, F.lit(0.0)), 2).alias("mape"))


# ---------------------------------------------------------------- features


def _calendar(periods: pd.Series) -> np.ndarray:
    d = pd.to_datetime(periods)
    return np.column_stack([d.dt.month, d.dt.dayofweek, d.dt.dayofyear, d.dt.quarter]).astype(float)


def lag_row(history: list[float] | np.ndarray, i: int) -> list[float] | None:
    """Lag and trailing-mean features of position ``i`` from the values before it, or None if incomplete."""
    if i < max(max(LAGS), max(WINDOWS)):
        return None
    h = history
    return [h[i - k] for k in LAGS] + [float(np.mean(h[i - w:i])) for w in WINDOWS]


def _series(pdf: pd.DataFrame) -> tuple[str, np.ndarray, pd.Series, pd.DataFrame]:
    pdf = pdf.sort_values("period")
    train = pdf[pdf["split"] == "train"]
    test = pdf[pdf["split"] == "test"]
    return pdf["area"].iloc[0], train["incident_count"].to_numpy(float), train["period"], test


def fit_ridge(x: np.ndarray, y: np.ndarray, alpha: float = 1.0) -> tuple[np.ndarray, float]:
    """Ridge with an unpenalised intercept: solve on centred data, intercept from the means."""
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    coef = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return coef, float(ym - xm @ coef)


def lag_matrix(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lag and trailing-mean features of every position that has a complete history, with the positions."""
    start = max(max(LAGS), max(WINDOWS))
    idx = np.arange(start, len(y))
    cs = np.concatenate([[0.0], np.cumsum(y)])
    cols = [y[idx - k] for k in LAGS] + [(cs[idx] - cs[idx - w]) / w for w in WINDOWS]
    return (np.column_stack(cols) if len(idx) else np.zeros((0, len(LAGS) + len(WINDOWS)))), idx


Fit = Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray], float]]


def ridge_model(x: np.ndarray, y: np.ndarray) -> Callable[[np.ndarray], float]:
    coef, b0 = fit_ridge(x, y, 1.0)
    return lambda row: float(row @ coef + b0)


def recursive_steps(fit: Fit, y: np.ndarray, periods: pd.Series, days: pd.Series) -> list[float] | None:
    """Forecasts of ``days``, which follow the daily counts ``y`` of ``periods``; None if too few of these have all features.

    ``fit`` learns from features and counts and returns a prediction function; each forecast is history for the next.
    """
    lags, idx = lag_matrix(y)
    if len(idx) < MIN_FIT_ROWS:
        return None
    predict = fit(np.hstack([lags, _calendar(periods)[idx]]), y[idx])
    hist = list(y)
    for calendar in _calendar(days):
        hist.append(max(0.0, predict(np.array(lag_row(hist, len(hist)) + list(calendar)))))
    return hist[len(y):]


def _hold_out(split: DataFrame, fit: Fit) -> DataFrame:
    """Forecast every area's test days by a model of its own; a series too short to learn from gets its mean."""
    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        area, y, train_periods, test = _series(pdf)
        preds = recursive_steps(fit, y, train_periods, test["period"])
        if preds is None:
            preds = [float(y.mean()) if len(y) else 0.0] * len(test)
        return pd.DataFrame({
            "area": area, "period": test["period"].to_numpy(), "actual": test["incident_count"].to_numpy(float),
            "forecast": np.round(np.array(preds, dtype=float), 2),
        })

    return spread_series(split.select("area", "period", "incident_count", "split"), "area").groupBy("area").applyInPandas(forecast, FORECAST_SCHEMA)


def spread_series(panel: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition series by key over all task slots before a per-series model fit.

    The panel is small in bytes but each series costs CPU in Python; left to
    the adaptive planner, partitions are sized by bytes and every series would
    land in one or two tasks.  An explicit partition count (four per task
    slot, and never the session's default shuffle count, whose partitioning
    the planner would treat as already present) is kept as is, and the fit's
    own grouping reuses it without another shuffle.
    """
    spark = panel.sparkSession
    n = max(2, 4 * spark.sparkContext.defaultParallelism)
    if n == int(spark.conf.get("spark.sql.shuffle.partitions")):
        n += 1
    return panel.repartition(n, *keys)


def ridge(split: DataFrame) -> DataFrame:
    """Recursive ridge forecast per area from lag, trailing-mean and calendar features (alpha 1)."""
    return _hold_out(split, ridge_model)


def random_forest(split: DataFrame, num_trees: int = 60, max_depth: int = 6, seed: int = 42) -> DataFrame:
    """Recursive random-forest forecast per area, from the same features; each area has a forest of its own."""
    return _hold_out(split, lambda x, y: Forest(x, y, num_trees, max_depth, seed).predict)


def future_ridge(panel: DataFrame, keys: list[str], horizon: int = 14) -> DataFrame:
    """Ridge forecast of the ``horizon`` days after each series' last day, learnt from the whole series.

    ``panel`` holds gapless daily counts (``keys``, ``period``, ``incident_count``).  A
    series with fewer than 15 days that have every feature is forecast by its mean.
    """
    def forecast(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        y = pdf["incident_count"].to_numpy(float)
        days = pd.Series(pd.date_range(pdf["period"].iloc[-1], periods=horizon + 1)[1:])
        steps = recursive_steps(ridge_model, y, pdf["period"], days)
        values = np.full(horizon, y.mean()) if steps is None else np.round(steps, 2)
        return pd.DataFrame(dict(zip(keys, key)) | {"period": days.dt.date, "forecast": values})

    rows = spread_series(panel.select(*keys, "period", "incident_count"), *keys)
    return rows.groupBy(*keys).applyInPandas(forecast, ", ".join(f"{k} string" for k in keys) + ", period date, forecast double")


# ---------------------------------------------------------------- seasonal ARIMA


def _nelder_mead(f, x0: np.ndarray, step: float = 0.1, iters: int = 10_000, tol: float = 1e-8) -> np.ndarray:
    n = len(x0)
    pts = [x0] + [x0 + step * np.eye(n)[i] for i in range(n)]
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts, vals = [pts[i] for i in order], [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol):
            break
        centre = np.mean(pts[:-1], axis=0)
        refl = centre + (centre - pts[-1])
        fr = f(refl)
        if fr < vals[0]:
            exp = centre + 2.0 * (centre - pts[-1])
            fe = f(exp)
            pts[-1], vals[-1] = (exp, fe) if fe < fr else (refl, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = refl, fr
        else:
            con = centre + 0.5 * (pts[-1] - centre)
            fc = f(con)
            if fc < vals[-1]:
                pts[-1], vals[-1] = con, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (p - pts[0]) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
    else:
        raise ValueError("fit did not converge")
    return pts[int(np.argmin(vals))]


def _shift(a: np.ndarray, k: int) -> np.ndarray:
    out = np.zeros_like(a)
    if k < len(a):
        out[k:] = a[: len(a) - k]
    return out


def _first_order(x: np.ndarray, c: float, block: int = 64) -> np.ndarray:
    """Solve y_t = x_t + c * y_(t-1) (y_(-1) = 0) along axis 0, exactly, in blocks.

    Inside a block the solution is a product with the lower-triangular matrix
    of powers of c; only the block-end carries are chained sequentially.
    """
    x2 = x.reshape(len(x), -1)
    n, k = x2.shape
    m = -(-n // block)
    xb = np.zeros((m * block, k))
    xb[:n] = x2
    xb = xb.reshape(m, block, k)
    pw = c ** np.arange(block)
    tri = np.tril(pw[np.subtract.outer(np.arange(block), np.arange(block)).clip(0)])
    local = np.einsum("ij,mjk->mik", tri, xb)
    carry = np.zeros((m, k))
    prev = np.zeros(k)
    cb = c ** block
    for b in range(m):
        carry[b] = prev
        prev = local[b, -1] + cb * prev
    y = local + (c ** np.arange(1, block + 1))[None, :, None] * carry[:, None, :]
    return y.reshape(m * block, k)[:n].reshape(x.shape)


def _ma_filter(u: np.ndarray, theta: float, big_theta: float, s: int) -> np.ndarray:
    """Residuals e with (1 + theta B)(1 + Theta B^s) e = u and zero initial errors."""
    v = _first_order(u, -theta)
    n = len(v)
    rows = -(-n // s)
    grid = np.zeros(rows * s)
    grid[:n] = v
    return _first_order(grid.reshape(rows, s), -big_theta).reshape(-1)[:n]


def _residuals(w: np.ndarray, params: np.ndarray, s: int) -> np.ndarray:
    phi, theta, big_phi, big_theta = params
    u = w - phi * _shift(w, 1) - big_phi * _shift(w, s) + phi * big_phi * _shift(w, s + 1)
    return _ma_filter(u, theta, big_theta, s)


def _psi_weights(params: np.ndarray, s: int, h: int) -> np.ndarray:
    phi, theta, big_phi, big_theta = params
    ar = np.convolve(np.convolve([1.0, -phi], np.r_[1.0, np.zeros(s - 1), -big_phi]), [1.0, -1.0])
    ma = np.convolve([1.0, theta], np.r_[1.0, np.zeros(s - 1), big_theta])
    psi = np.zeros(h)
    for j in range(h):
        v = ma[j] if j < len(ma) else 0.0
        v -= sum(ar[i] * psi[j - i] for i in range(1, min(j, len(ar) - 1) + 1))
        psi[j] = v
    return psi


def sarima_forecast(y: np.ndarray, horizon: int, seasonal: bool = True, s: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean and 95 % half-width of a (1,1,1)x(1,0,1,s) model (or (1,1,0) when not seasonal), CSS fit."""
    w = np.diff(y)
    burn = s + 1 if seasonal else 1
    if len(w) <= burn + 4:
        raise ValueError("series too short")
    mask = np.array([1.0, 1.0, 1.0, 1.0]) if seasonal else np.array([1.0, 0.0, 0.0, 0.0])

    def sse(p):
        p = p * mask
        if np.any(np.abs(p) >= 0.99):
            return 1e300
        e = _residuals(w, p, s)[burn:]
        return float(e @ e)

    params = _nelder_mead(sse, np.array([0.1, -0.1, 0.1, -0.1]) * mask) * mask
    e = _residuals(w, params, s)
    if not np.all(np.isfinite(e)):
        raise ValueError("fit diverged")
    sigma2 = float(e[burn:] @ e[burn:]) / max(1, len(w) - burn)
    phi, theta, big_phi, big_theta = params
    ws, es, level = list(w), list(e), float(y[-1])
    mean = []
    for _ in range(horizon):
        t = len(ws)

        def g(a, k):
            return a[t - k] if t - k >= 0 else 0.0
        nxt = (phi * g(ws, 1) + big_phi * g(ws, s) - phi * big_phi * g(ws, s + 1)
               + theta * g(es, 1) + big_theta * g(es, s) + theta * big_theta * g(es, s + 1))
        ws.append(nxt)
        es.append(0.0)
        level += nxt
        mean.append(level)
    psi = _psi_weights(params, s, horizon)
    half = 1.959963984540054 * np.sqrt(sigma2 * np.cumsum(psi ** 2))
    return np.array(mean), half


def _sarima_group(pdf: pd.DataFrame) -> pd.DataFrame:
    area, y, _, test = _series(pdf)
    h = len(test)
    method = "sarima"
    try:
        mean, half = sarima_forecast(y, h, seasonal=True)
        lower, upper = mean - half, mean + half
    except (ValueError, np.linalg.LinAlgError, FloatingPointError):
        try:
            method = "arima_fallback"
            mean, half = sarima_forecast(y, h, seasonal=False)
            lower, upper = mean - half, mean + half
        except (ValueError, np.linalg.LinAlgError, FloatingPointError):
            method = "mean_fallback"
            m = float(np.mean(y[-7:])) if len(y) else 0.0
            mean, lower, upper = np.full(h, m), np.full(h, m * 0.7), np.full(h, m * 1.3)
    clip = np.maximum
    return pd.DataFrame({
        "area": area, "period": test["period"].to_numpy(), "actual": test["incident_count"].to_numpy(float),
        "forecast": np.round(clip(mean, 0.0), 2), "lower_bound": np.round(clip(lower, 0.0), 2),
        "upper_bound": np.round(clip(upper, 0.0), 2), "method": method,
    })


def sarima(split: DataFrame) -> DataFrame:
    """Seasonal ARIMA (1,1,1)x(1,0,1,7) per area with a 95 % interval, clipped at 0, with fallbacks."""
    return spread_series(split.select("area", "period", "incident_count", "split"), "area").groupBy("area").applyInPandas(_sarima_group, INTERVAL_SCHEMA)
