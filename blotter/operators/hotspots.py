"""Summaries, metrics and map layers over density-cluster labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.operators.aggregates import modal_value, pct
from blotter.operators.spatial import bounded_sample
from blotter.schema import CLUSTER_PALETTE, NOISE_COLOR

def _whole() -> Window:
    """Window over all rows of an already-aggregated (small) frame."""
    return Window.partitionBy()


def _modal(labelled: DataFrame, col: str) -> DataFrame:
    pairs = labelled.groupBy("cluster_id", col).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("cluster_id").agg(modal_value("_n", col).alias(f"top_{'area' if col == 'area' else 'category'}"))


def hotspot_summary(labelled: DataFrame) -> DataFrame:
    """One row per cluster: label, size, share of all labelled rows, mean centre, modal area and category.

    Modal values come from (cluster, value) pre-aggregates, so a huge cluster
    never gathers its rows in one task.
    """
    sizes = labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).cast("long").alias("incident_count"),
        F.avg("latitude").alias("_lat"), F.avg("longitude").alias("_lon"))
    sizes = sizes.withColumn("_total", F.sum("incident_count").over(_whole())).filter(F.col("cluster_id") >= 0)
    clustered = labelled.filter(F.col("cluster_id") >= 0)
    out = sizes.join(_modal(clustered, "area"), "cluster_id").join(_modal(clustered, "crime_category"), "cluster_id")
    return out.select(
        "cluster_id", F.format_string("Hotspot %d", F.col("cluster_id") + 1).alias("hotspot_label"),
        "incident_count", pct(F.col("incident_count"), F.col("_total")).alias("pct_of_points"),
        F.round("_lat", 6).alias("center_latitude"), F.round("_lon", 6).alias("center_longitude"),
        "top_area", "top_category",
    )


def hotspot_metrics(labelled: DataFrame, eps_km: float, min_samples: int) -> DataFrame:
    """Clusters found, noise and clustered counts and shares, and the parameters used."""
    a = labelled.agg(
        F.count_distinct(F.when(F.col("cluster_id") >= 0, F.col("cluster_id"))).cast("long").alias("total_clusters"),
        F.count_if(F.col("cluster_id") == -1).cast("long").alias("noise_points"),
        F.count(F.lit(1)).cast("long").alias("_n"),
    )
    noise_pct = pct(F.col("noise_points"), F.col("_n"))
    return a.select(
        "total_clusters", "noise_points", noise_pct.alias("noise_pct"),
        (F.col("_n") - F.col("noise_points")).alias("total_clustered_points"),
        F.round(F.lit(100.0) - noise_pct, 2).alias("clustered_pct"),
        F.lit(float(eps_km)).alias("eps_km"), F.lit(int(min_samples)).alias("min_samples"),
    )


def cluster_color(cluster_id) -> F.Column:
    palette = F.array(*[F.lit(c) for c in CLUSTER_PALETTE])
    return F.element_at(palette, (F.pmod(cluster_id, F.lit(len(CLUSTER_PALETTE))) + 1).cast("int"))


def hotspot_layers(labelled: DataFrame, summary: DataFrame, noise_cap: int = 400, seed: int = 42) -> DataFrame:
    """Map layers: a capped repeatable noise sample, coloured members and one centroid per cluster."""
    cols = ["incident_id", "loaded_at", "datetime", "latitude", "longitude", "cluster_id"]
    noise = bounded_sample(labelled.filter(F.col("cluster_id") == -1), noise_cap, seed, cols)
    noise = noise.select(F.lit("noise").alias("layer"), "cluster_id", "latitude", "longitude",
                         F.lit(NOISE_COLOR).alias("color"), F.lit(None).cast("string").alias("label"))
    members = labelled.filter(F.col("cluster_id") >= 0).select(
        F.lit("member").alias("layer"), "cluster_id", "latitude", "longitude",
        cluster_color(F.col("cluster_id")).alias("color"), F.lit(None).cast("string").alias("label"))
    cents = summary.select(
        F.lit("centroid").alias("layer"), "cluster_id", F.col("center_latitude").alias("latitude"),
        F.col("center_longitude").alias("longitude"), cluster_color(F.col("cluster_id")).alias("color"),
        F.col("hotspot_label").alias("label"))
    return noise.unionByName(members).unionByName(cents)
