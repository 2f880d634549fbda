"""Zero-filled count series per key at daily, weekly, monthly, quarterly or yearly frequency.

Counts are aggregated per (key, period start) first; each key's spine is then
generated from its own first and last period with ``sequence`` and joined to
the counts.  Spine rows equal output rows, so the work is bounded by the
result, and a dominant key is collapsed map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.functions.datetime import quarter_end, week_end_sunday, year_end

FREQUENCIES = ("h", "D", "W", "ME", "QE", "YE")
_ALIASES = {"M": "ME", "Q": "QE", "Y": "YE", "A": "YE", "H": "h"}


def _start(d: Column, freq: str) -> Column:
    if freq == "h":
        return F.date_trunc("hour", d).cast("timestamp_ntz")
    return {
        "D": d,
        "W": F.to_date(F.date_trunc("week", d)),
        "ME": F.trunc(d, "month"),
        "QE": F.trunc(d, "quarter"),
        "YE": F.trunc(d, "year"),
    }[freq]


def _step(freq: str) -> Column:
    return {
        "h": F.expr("INTERVAL 1 HOUR"),
        "D": F.expr("INTERVAL 1 DAY"),
        "W": F.expr("INTERVAL 7 DAYS"),
        "ME": F.expr("INTERVAL 1 MONTH"),
        "QE": F.expr("INTERVAL 3 MONTHS"),
        "YE": F.expr("INTERVAL 1 YEAR"),
    }[freq]


def _label(start: Column, freq: str) -> Column:
    if freq == "h":
        return start
    return {
        "D": start,
        "W": week_end_sunday(start),
        "ME": F.last_day(start),
        "QE": quarter_end(start),
        "YE": year_end(start),
    }[freq]


def normalise_frequency(freq: str) -> str:
    f = _ALIASES.get(freq, freq)
    if f not in FREQUENCIES:
        raise ValueError(f"unsupported frequency {freq!r}; use one of h, D, W, ME, QE, YE")
    return f


def zero_filled_counts(df: DataFrame, keys: list[str], freq: str = "D", date_col: str = "date",
                       period_col: str = "period", count_col: str = "incident_count") -> DataFrame:
    """One row per key and period from the key's first to its last period, counts 0 where empty.

    Periods are labelled by their hour (h, from a timestamp column), day (D),
    the Sunday ending the week (W), or the last day of the month, quarter or
    year (ME, QE, YE).

    Counts are aggregated per (key, period start) with a map-side partial
    step; then each observed period emits itself and the empty periods up to
    the key's next observed period (a ``lead`` over the key's periods).  No
    join and no second pass over the rows are needed.
    """
    freq = normalise_frequency(freq)
    start = _start(F.col(date_col), freq)
    counts = df.groupBy(*keys, start.alias("_start")).agg(F.count(F.lit(1)).alias("_n"))
    nxt = F.lead("_start").over(Window.partitionBy(*keys).orderBy("_start"))
    spans = counts.withColumn("_next", nxt)
    seq = F.sequence(F.col("_start"), F.coalesce(F.col("_next"), F.col("_start")), _step(freq))
    filled = spans.select(*keys, "_n", "_next", F.posexplode(seq).alias("_pos", "_p"))
    filled = filled.filter(F.col("_next").isNull() | (F.col("_p") < F.col("_next")))
    return filled.select(
        *keys,
        _label(F.col("_p"), freq).alias(period_col),
        F.when(F.col("_pos") == 0, F.col("_n")).otherwise(F.lit(0)).cast("long").alias(count_col),
    )


def lag_features(series: DataFrame, keys: list[str], lags=(1, 7, 14, 30), windows=(7, 30),
                 period_col: str = "period", value_col: str = "incident_count") -> DataFrame:
    """Lags, trailing means (current row excluded, null until ``w`` earlier rows) and calendar fields."""
    w = Window.partitionBy(*keys).orderBy(period_col)
    cols = {f"lag_{k}": F.lag(value_col, k).over(w) for k in lags}
    for n in windows:
        frame = w.rowsBetween(-n, -1)
        cols[f"rolling_mean_{n}"] = F.when(F.count(value_col).over(frame) == n, F.avg(value_col).over(frame))
    p = F.col(period_col)
    cols.update({
        "month": F.month(p), "day_of_week": F.weekday(p), "day_of_year": F.dayofyear(p), "quarter": F.quarter(p),
    })
    return series.withColumns(cols)


def chrono_split(series: DataFrame, keys: list[str], horizon: int = 14, min_train: int = 14,
                 period_col: str = "period") -> DataFrame:
    """Label the last ``horizon`` periods of each key 'test' and earlier ones 'train'.

    Keys whose series has at most ``horizon + min_train`` periods are left out.
    """
    w = Window.partitionBy(*keys)
    back = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(period_col)))
    out = series.withColumns({"_len": F.count(F.lit(1)).over(w), "_back": back})
    out = out.filter(F.col("_len") > horizon + min_train)
    return out.withColumn("split", F.when(F.col("_back") <= horizon, "test").otherwise("train")).drop("_len", "_back")


def decompose_weekly(series: DataFrame, period_col: str = "period", value_col: str = "incident_count") -> DataFrame:
    """Classical additive decomposition with period 7: centred 7-day trend, weekday seasonal, remainder.

    The series is one row per day (already aggregated), so the ordered window
    without partition keys runs over days, not incidents.
    """
    w = Window.orderBy(period_col)
    frame = w.rowsBetween(-3, 3)
    trend = F.when(F.count(value_col).over(frame) == 7, F.avg(value_col).over(frame))
    out = series.withColumns({"trend": trend, "_wd": F.weekday(period_col)})
    s = F.avg(F.col(value_col) - F.col("trend")).over(Window.partitionBy("_wd"))
    out = out.withColumn("_s", s)
    wd_means = out.groupBy("_wd").agg(F.first("_s").alias("_s"))
    centre = wd_means.agg(F.avg("_s").alias("_c"))
    out = out.withColumn("_c", centre.scalar())
    out = out.withColumn("seasonal", F.col("_s") - F.col("_c"))
    out = out.withColumn("remainder", F.col(value_col) - F.col("trend") - F.col("seasonal"))
    return out.select(period_col, value_col, "trend", "seasonal", "remainder")
