"""Calendar and time-of-day features appended to cleaned incidents (one narrow projection)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.datetime import time_period

FEATURE_COLUMNS = [
    "year", "month", "month_name", "day", "day_of_week", "day_of_week_num",
    "hour", "quarter", "is_weekend", "time_period",
]


def add_features(df: DataFrame) -> DataFrame:
    """Append year, month, month_name, day, day_of_week(_num), hour, quarter, is_weekend, time_period.

    Everything derives from ``datetime``; without it the day of ``date`` at
    midnight is used, and with neither the step fails.
    """
    if "datetime" in df.columns:
        ts = F.col("datetime")
    elif "date" in df.columns:
        ts = F.to_timestamp_ntz(F.col("date"))
    else:
        raise ValueError("features need a 'datetime' or 'date' column")
    wd = F.weekday(ts)
    return df.withColumns({
        "year": F.year(ts),
        "month": F.month(ts),
        "month_name": F.date_format(ts, "MMMM"),
        "day": F.dayofmonth(ts),
        "day_of_week": F.date_format(ts, "EEEE"),
        "day_of_week_num": wd,
        "hour": F.hour(ts),
        "quarter": F.quarter(ts),
        "is_weekend": wd >= 5,
        "time_period": time_period(F.hour(ts)),
    })
