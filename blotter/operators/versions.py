"""Merging repeated and revised deliveries into one current version per incident id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tie-break among rows loaded at the same instant: smallest text first, nulls last;
# the remaining columns make the choice total when those four also tie.
VERSION_TIEBREAK = [
    "crime_category", "date", "time", "area", "district", "latitude", "longitude",
    "location_type", "description", "victim_name", "reporter_phone", "feed_id",
]


def latest_versions(reports: DataFrame, key: str = "incident_id", loaded: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the distinct row with the greatest ``loaded``, plus ``versions``.

    Ties on the load time go to the smallest (crime_category, date, time, area),
    nulls last.  Both steps are aggregations with a map-side partial phase, so
    neither a heavily repeated row nor a heavily revised id lands whole in one task.
    """
    cols = reports.columns
    distinct_rows = reports.dropDuplicates()
    # The smallest key is the wanted row: it holds every column once, so no second copy of the row is shuffled.
    rank_key = [(-F.unix_micros(F.col(loaded).cast("timestamp"))).alias("_neg_loaded")]
    ranked = [c for c in VERSION_TIEBREAK if c in cols and c != key]
    for c in ranked:
        rank_key += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c)]
    rank_key += [F.col(c) for c in cols if c != key and c not in ranked]
    merged = distinct_rows.groupBy(key).agg(F.min(F.struct(*rank_key)).alias("_row"), F.count(F.lit(1)).alias("versions"))
    return merged.select(*[F.col(key) if c == key else F.col("_row").getField(c).alias(c) for c in cols], "versions")
