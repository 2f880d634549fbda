"""Query plans of the hotspot views: density clustering, its summaries and map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import hotspots as H
from blotter.operators import kmeans as KM
from blotter.operators.dbscan import DbscanParams, DbscanResult, dbscan
from blotter.plans.common import FEATURES_SQL, analysed
from blotter.session import warehouse_dir
from blotter.sinks import store as S
from blotter.sinks.materialized import materialized
from blotter.sources.tables import INCIDENT_REPORTS, table_path

EPS_KM = 0.5
MIN_SAMPLES = 15
# Row order that numbers clusters (position of the first core row).
ROW_ORDER = ["datetime", "incident_id", "loaded_at", "feed_id", "latitude", "longitude"]
LABEL_COLUMNS = ["incident_id", "loaded_at", "datetime", "latitude", "longitude", "cluster_id"]


def located(spark: SparkSession, data_dir: str) -> DataFrame:
    f = analysed(spark, data_dir)
    return f.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def run_dbscan(spark: SparkSession, data_dir: str, eps_km: float = EPS_KM, min_samples: int = MIN_SAMPLES) -> DbscanResult:
    rows = located(spark, data_dir).select(*ROW_ORDER, "latitude", "longitude", "area", "crime_category")
    return dbscan(rows, DbscanParams(eps_km, min_samples), ROW_ORDER)


def dbscan_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct location: rows there, rows within 0.5 km (great circle) and the core flag."""
    return run_dbscan(spark, data_dir).core


DBSCAN_CORE_SQL = FEATURES_SQL + """
, l AS (SELECT latitude, longitude, count(*) AS w FROM features WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL),
p AS (SELECT a.latitude, a.longitude, a.w, sum(b.w) AS n
      FROM l a JOIN l b ON abs(a.latitude - b.latitude) <= degrees(0.5 / 6371.0088) * 1.000001
      WHERE 2 * asin(least(1, sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
             + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) <= 0.5 / 6371.0088
      GROUP BY ALL)
SELECT latitude, longitude, w::BIGINT AS point_weight, n::BIGINT AS neighbor_count, n >= 15 AS is_core FROM p"""


def labelled(spark: SparkSession, data_dir: str, eps_km: float = EPS_KM, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Every located incident with its DBSCAN label, clustered once per input version and parameters.

    The summary, metrics, noise list, map layers and report all read these
    stored labels instead of clustering again.
    """
    name = f"dbscan_labels_eps{eps_km:g}_min{min_samples}"

    def build() -> DataFrame:
        return run_dbscan(spark, data_dir, eps_km, min_samples).labels.select(*LABEL_COLUMNS, "area", "crime_category")

    return materialized(spark, name, [table_path(data_dir, INCIDENT_REPORTS)], build)


def dbscan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """DBSCAN label (cluster number or -1) for every located incident."""
    return labelled(spark, data_dir).select(*LABEL_COLUMNS)


def hotspot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hotspot_summary(labelled(spark, data_dir))


def hotspot_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all located incidents, store every row's label and the metrics row, return the summary.

    One clustering run feeds all three products; the labels are stored once
    and the summary and metrics are computed from the stored labels.
    """
    root = warehouse_dir(spark)
    labels = S.replace_table(labelled(spark, data_dir), root, "hotspot_labels")
    S.replace_table(H.hotspot_metrics(labels, EPS_KM, MIN_SAMPLES), root, "hotspot_metrics")
    return H.hotspot_summary(labels)


def hotspot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hotspot_metrics(labelled(spark, data_dir), EPS_KM, MIN_SAMPLES)


def noise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident the density clustering left outside all hotspots."""
    return labelled(spark, data_dir).filter(F.col("cluster_id") == -1).select(*LABEL_COLUMNS)


def hotspot_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = labelled(spark, data_dir)
    return H.hotspot_layers(labels, H.hotspot_summary(labels))


# ---------------------------------------------------------------- K-Means comparison



KMEANS_K = 5
KMEANS_STARTS = 10
KMEANS_SEED = 42
KMEANS_COLUMNS = ["incident_id", "loaded_at", "datetime", "latitude", "longitude", "kmeans_cluster"]


def run_kmeans(spark: SparkSession, data_dir: str) -> KM.KMeansRun:
    rows = located(spark, data_dir).select("incident_id", "loaded_at", "datetime", "latitude", "longitude")
    return KM.best_kmeans(rows, KMEANS_K, KMEANS_STARTS, KMEANS_SEED)


def kmeans_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-Means (k = 5, best of 10 starts, seed 42) label for every located incident."""
    return run_kmeans(spark, data_dir).labelled.select(*KMEANS_COLUMNS)


def kmeans_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per K-Means cluster: centre and size, with the run's inertia and silhouette score."""
    run = run_kmeans(spark, data_dir)
    sil = KM.silhouette(run.labelled).first()
    sizes = run.labelled.groupBy(F.col("kmeans_cluster").alias("cluster_id")).agg(F.count(F.lit(1)).alias("size"))
    centers = spark.createDataFrame([(i, la, lo) for i, (la, lo) in enumerate(run.centers)],
                                    "cluster_id int, center_latitude double, center_longitude double")
    return centers.join(sizes, "cluster_id", "left").select(
        "cluster_id", F.round("center_latitude", 6).alias("center_latitude"),
        F.round("center_longitude", 6).alias("center_longitude"), F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.lit(round(run.inertia, 4)).alias("inertia"), F.lit(sil["silhouette"]).cast("double").alias("silhouette"))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean silhouette of the K-Means labels on a seed-42 sample of at most 1,500 points."""
    return KM.silhouette(run_kmeans(spark, data_dir).labelled)
