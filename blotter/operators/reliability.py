"""How far each feed's reports can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.datetime import parse_occurrence_date
from blotter.functions.geo import plain_decimal, valid_location
from blotter.functions.text import clean_category
from blotter.schema import CANONICAL_FIELDS, UNKNOWN
from blotter.session import cut_lineage


def feed_reliability(reports: DataFrame) -> DataFrame:
    """Gaps, geocoding faults, delay and changed categories of each feed's distinct ``reports`` (missing values null).

    ``missing_pct`` counts empty cells of the ten canonical columns, ``unlocated_pct`` reports
    without a valid location, ``top_location_pct`` those of the others at the feed's most
    frequent spot, which is often a default of its geocoder.  Delays run from the day of the incident to that
    of loading.  ``recategorised_pct`` counts incident ids that came with several known
    categories.  A figure with nothing to count over is null.

    Places, delays and ids are counted before they meet in a feed, so a feed that
    sends a third of all reports, or one spot that holds them, is no heavier for any task.
    """
    latitude, longitude = plain_decimal(F.col("latitude")), plain_decimal(F.col("longitude"))
    category = clean_category(F.col("crime_category"))
    facts = cut_lineage(reports.select(
        "feed_id", "incident_id", sum(F.col(c).isNull().cast("int") for c in CANONICAL_FIELDS).alias("missing"),
        F.when(valid_location(latitude, longitude), F.struct(latitude.alias("latitude"), longitude.alias("longitude"))).alias("spot"),
        F.date_diff(F.to_date("loaded_at"), parse_occurrence_date(F.col("date"))).alias("delay"), F.when(category != UNKNOWN, category).alias("category")))

    totals = facts.groupBy("feed_id").agg(F.count(F.lit(1)).alias("reports"), F.sum("missing").alias("missing"), F.count("spot").alias("located"))
    spots = facts.where("spot IS NOT NULL").groupBy("feed_id", "spot").count().groupBy("feed_id").agg(F.max("count").alias("top"))
    delays = facts.where("delay IS NOT NULL").groupBy("feed_id", "delay").count().groupBy("feed_id").agg(F.percentile("delay", [0.5, 0.9], F.col("count")).alias("delays"))
    ids = facts.where("incident_id IS NOT NULL").groupBy("feed_id", "incident_id").agg((F.min("category") < F.max("category")).alias("changed"))
    changes = ids.groupBy("feed_id").agg((F.count_if("changed") * 100.0 / F.count(F.lit(1))).alias("recategorised_pct"))

    joined = totals
    for part in (spots, delays, changes):  # a row for each feed
        joined = joined.join(part, "feed_id", "left")
    return joined.select(
        "feed_id", "reports", (F.col("missing") * 100.0 / (F.col("reports") * len(CANONICAL_FIELDS))).alias("missing_pct"),
        ((F.col("reports") - F.col("located")) * 100.0 / F.col("reports")).alias("unlocated_pct"), (F.col("top") * 100.0 / F.col("located")).alias("top_location_pct"),
        F.col("delays")[0].alias("median_delay_days"), F.col("delays")[1].alias("p90_delay_days"), "recategorised_pct")
