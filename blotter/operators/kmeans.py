"""K-Means comparison clustering on raw latitude/longitude degrees, and its silhouette score."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.spatial import bounded_sample
from blotter.session import cut_lineage


LOCATIONS_PER_PARTITION = 500_000
MAX_FIT_PARTITIONS = 8192


@dataclass
class KMeansRun:
    labelled: DataFrame  # input rows plus kmeans_cluster (null when there are too few points)
    centers: list[tuple[float, float]]
    inertia: float


def best_kmeans(points: DataFrame, k: int = 5, starts: int = 10, seed: int = 42, parallelism: int = 4) -> KMeansRun:
    """Best of ``starts`` spark.ml K-Means fits (seeds seed, seed+1, ...) by within-cluster sum of squares.

    The fits run on distinct locations weighted by their row counts: the same
    objective as over rows (repeated coordinates add equal terms), with a
    heavily repeated location reduced to one weighted point.  Each row then gets the
    label of the centre nearest to it, which is also its location's.
    """
    locs = cut_lineage(points.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).cast("double").alias("_w")))
    stats = locs.agg(F.count(F.lit(1)).alias("n"), F.sum("_w").alias("w")).first()
    n_locs, n_rows = stats["n"], stats["w"] or 0
    # k-means|| seeds its initial centres per partition: a hash layout whose size
    # depends only on the data, sorted within partitions, makes the fits
    # independent of how the input arrived.
    parts = max(1, min(MAX_FIT_PARTITIONS, -(-n_locs // LOCATIONS_PER_PARTITION)))
    locs = locs.repartition(parts, "latitude", "longitude").sortWithinPartitions("latitude", "longitude")
    assembler = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="_features")
    vec = assembler.transform(locs)
    # Read by every start: materialised once in the checkpoint folder.
    vec = cut_lineage(vec)
    if n_rows <= k or n_locs < k:
        return KMeansRun(points.withColumn("kmeans_cluster", F.lit(None).cast("int")), [], 0.0)

    def fit(i: int):
        model = KMeans(k=k, seed=seed + i, featuresCol="_features", predictionCol="kmeans_cluster",
                       weightCol="_w", maxIter=300).fit(vec)
        return model.summary.trainingCost, i, model

    # Starts are independent jobs; a few run at once (like spark.ml tuning's
    # parallelism) and the lowest cost wins, ties to the earlier start.
    with ThreadPoolExecutor(max_workers=min(starts, parallelism)) as pool:
        fits = list(pool.map(fit, range(starts)))
    cost, _, model = min(fits, key=lambda f: (f[0], f[1]))
    labelled = model.transform(assembler.transform(points)).select(*points.columns, F.col("kmeans_cluster").cast("int"))
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    return KMeansRun(labelled, centers, float(cost))


def _silhouette_part(sample_xy: np.ndarray, sample_lab: np.ndarray):
    labels = np.unique(sample_lab)

    def run(batches):
        for pdf in batches:
            xy = pdf[["latitude", "longitude"]].to_numpy(float)
            lab = pdf["kmeans_cluster"].to_numpy(int)
            d = np.sqrt(((xy[:, None, :] - sample_xy[None, :, :]) ** 2).sum(axis=2))
            means = np.stack([d[:, sample_lab == c].sum(axis=1) for c in labels], axis=1)
            sizes = np.array([(sample_lab == c).sum() for c in labels], dtype=float)
            own = np.searchsorted(labels, lab)
            own_size = sizes[own]
            a = np.where(own_size > 1, means[np.arange(len(lab)), own] / np.maximum(own_size - 1, 1), 0.0)
            other = means / sizes
            other[np.arange(len(lab)), own] = np.inf
            b = other.min(axis=1)
            s = np.where(own_size > 1, (b - a) / np.maximum(a, b), 0.0)
            yield pd.DataFrame({"s": s})
    return run


def silhouette(labelled: DataFrame, cap: int = 1500, seed: int = 42) -> DataFrame:
    """Euclidean silhouette of the labels on a repeatable sample of at most ``cap`` points.

    The sample is bounded, so it is shipped to the tasks once; each task scores
    its share of the sample against all of it with NumPy.  A point alone in its
    cluster scores 0; fewer than two clusters gives null.
    """
    cols = ["incident_id", "loaded_at", "datetime", "latitude", "longitude", "kmeans_cluster"]
    sample = bounded_sample(labelled.filter(F.col("kmeans_cluster").isNotNull()), cap, seed, cols)
    sample = cut_lineage(sample.select("latitude", "longitude", "kmeans_cluster"))
    local = sample.toPandas()
    n_labels = local["kmeans_cluster"].nunique()
    spark = labelled.sparkSession
    if n_labels < 2:
        return spark.createDataFrame([(None, len(local))], "silhouette double, sample_size long")
    fn = _silhouette_part(local[["latitude", "longitude"]].to_numpy(float), local["kmeans_cluster"].to_numpy(int))
    scores = sample.mapInPandas(fn, "s double")
    return scores.agg(F.round(F.avg("s"), 4).alias("silhouette"), F.count(F.lit(1)).cast("long").alias("sample_size"))
