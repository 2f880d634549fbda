"""Spatial summaries, map extracts, density grid and repeatable bounded samples."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.schema import CATEGORY_COLORS, DEFAULT_CENTER, DEFAULT_MARKER_COLOR


def _located(df: DataFrame) -> DataFrame:
    return df.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


# Every task sends a sketch of about this many values for each group; all sketches of a group meet in one task.
SKETCH_ACCURACY = 10_000


def exact_median(df: DataFrame, keys: list[str], col: str, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact median of ``col`` per group (mean of the two middle values for an even count).

    Never gathers a group's values in one task: a quantile sketch with rank
    error at most n/accuracy brackets the middle ranks, rows below the bracket
    are only counted, and the distinct values inside the bracket (a band of
    about 6n/accuracy rows, ties collapsed) are ranked to find the exact middle.
    """
    if not keys:
        # One group: a constant key keeps every step a keyed join of small per-group tables.
        return exact_median(df.withColumn("_all", F.lit(0)), ["_all"], col, accuracy).drop("_all")
    vals = df.select(*keys, F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    band = 3.0 / accuracy
    bounds = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - band), min(1.0, 0.5 + band)], accuracy).alias("_q"),
    ).select(*keys, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    tagged = vals.join(bounds, keys)
    below = tagged.groupBy(*keys).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    inside = (tagged.filter(F.col("_v").between(F.col("_lo"), F.col("_hi")))
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    ranked = inside.join(below, keys).join(bounds.select(*keys, "_n"), keys)
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("_end", F.col("_below") + F.sum("_c").over(w))
    k1 = F.floor((F.col("_n") - 1) / 2)
    k2 = F.floor(F.col("_n") / 2)
    # The k-th (0-based) value is the smallest whose cumulative count exceeds k.
    med = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_end") > k1, F.col("_v"))).alias("_m1"),
        F.min(F.when(F.col("_end") > k2, F.col("_v"))).alias("_m2"))
    return med.select(*keys, ((F.col("_m1") + F.col("_m2")) / 2).alias(col))


def spatial_summary(df: DataFrame, approx: bool = False, by: list[str] | None = None) -> DataFrame:
    """Median centre, bounding box and point count of located rows (optionally per group).

    Exact medians come from :func:`exact_median`; ``approx`` uses a bounded
    quantile sketch instead.  Without groups and without rows the centre falls
    back to the default map centre.
    """
    keys = by or []
    located = _located(df)
    grouped = keys or ["_all"]
    if not keys:
        located = located.withColumn("_all", F.lit(0))
    sketch = [F.percentile_approx("latitude", 0.5, 10000).alias("center_lat"),
              F.percentile_approx("longitude", 0.5, 10000).alias("center_lon")] if approx else []
    stats = [
        F.min("latitude").alias("lat_min"), F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"), F.max("longitude").alias("lon_max"),
        F.count(F.lit(1)).cast("long").alias("valid_points"), *sketch,
    ]
    # A global aggregate yields its one row even for empty input; grouped ones yield a row per group.
    a = located.groupBy(*keys).agg(*stats) if keys else located.agg(*stats).withColumn("_all", F.lit(0))
    if not approx:
        lat = exact_median(located, grouped, "latitude").withColumnRenamed("latitude", "center_lat")
        lon = exact_median(located, grouped, "longitude").withColumnRenamed("longitude", "center_lon")
        a = a.join(lat, grouped, "left").join(lon, grouped, "left")
    if not keys:
        a = a.withColumns({
            "center_lat": F.coalesce(F.col("center_lat").cast("double"), F.lit(DEFAULT_CENTER[0])),
            "center_lon": F.coalesce(F.col("center_lon").cast("double"), F.lit(DEFAULT_CENTER[1])),
        })
    return a.select(*keys, F.col("center_lat").cast("double"), F.col("center_lon").cast("double"),
                    "lat_min", "lat_max", "lon_min", "lon_max", "valid_points")


def map_points(df: DataFrame) -> DataFrame:
    """Marker rows for every complete incident, coloured by category."""
    cols = ["latitude", "longitude", "crime_category", "date", "time_period", "location_type"]
    palette = F.create_map(*[F.lit(x) for x in chain.from_iterable(CATEGORY_COLORS.items())])
    return df.select(*cols).dropna().withColumn(
        "color", F.coalesce(F.element_at(palette, F.col("crime_category")), F.lit(DEFAULT_MARKER_COLOR)))


def heat_grid(df: DataFrame, step: float = 0.005) -> DataFrame:
    """Incident counts on a regular latitude/longitude grid of ``step`` degrees."""
    cells = _located(df).groupBy(
        F.floor(F.col("latitude") / step).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") / step).cast("long").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).cast("long").alias("incident_count"))
    return cells.select("cell_lat", "cell_lon", (F.col("cell_lat") * step).alias("south"),
                        (F.col("cell_lon") * step).alias("west"), "incident_count")


def bounded_sample(df: DataFrame, n: int, seed: int = 42, columns: list[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows chosen by a seeded hash of each row's content.

    The hash order is a pseudo-random permutation that does not depend on
    partitioning; taking its first ``n`` rows is a distributed top-k (each
    partition keeps ``n`` candidates), so nothing unbounded reaches one task.
    """
    cols = columns or df.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return df.select(*cols).orderBy(key, *[F.col(c).asc_nulls_first() for c in cols]).limit(n)
