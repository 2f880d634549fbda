from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.operators import hotspots as H
from blotter.operators.versions import latest_versions
from blotter.sources.tables import read_reports


def test_versions_laws(spark, odd_dir):
    raw = read_reports(spark, odd_dir)
    once = sorted(map(tuple, latest_versions(raw).collect()))
    shuffled = sorted(map(tuple, latest_versions(raw.repartition(7).orderBy(F.rand(3))).collect()))
    doubled = sorted(map(tuple, latest_versions(raw.unionByName(raw)).collect()))
    assert once == shuffled == doubled
    assert len(once) == raw.select("incident_id").distinct().count()


def test_latest_wins_then_smallest_text(spark):
    rows = [("A", "2024-01-01", "Theft", "2024-01-02 00:00:00"), ("A", "2024-01-01", "Arson", "2024-01-03 00:00:00"),
            ("A", "2024-01-01", "Burglary", "2024-01-03 00:00:00"), ("A", "2024-01-01", None, "2024-01-03 00:00:00"),
            ("B", "2024-01-01", "Theft", "2024-01-02 00:00:00"), ("B", "2024-01-01", "Theft", "2024-01-02 00:00:00")]
    df = spark.createDataFrame(rows, "incident_id string, date string, crime_category string, loaded_at string") \
        .withColumn("loaded_at", F.to_timestamp_ntz("loaded_at"))
    got = {r.incident_id: (r.crime_category, r.versions) for r in latest_versions(df).collect()}
    assert got == {"A": ("Arson", 4), "B": ("Theft", 1)}


@pytest.fixture(scope="module")
def labelled_rows(spark):
    # Made-up labelled rows for the test: two clusters with tied modal values and some noise.
    rows = [(0, 1.0, 2.0, "Oak", "Theft"), (0, 3.0, 4.0, "Elm", "Arson"), (0, 2.0, 3.0, "Oak", "Arson"),
            (0, 2.0, 3.0, "Elm", "Theft"), (1, 10.0, 10.0, "Ash", "Fraud"), (1, 10.0, 12.0, "Ash", "Fraud"),
            (-1, 50.0, 50.0, "Ash", "Theft"), (-1, 51.0, 50.0, "Oak", "Theft")]
    cols = "cluster_id int, latitude double, longitude double, area string, crime_category string"
    return rows, spark.createDataFrame(rows, cols)


def test_hotspot_summary_brute_force(labelled_rows):
    rows, df = labelled_rows
    got = {r.cluster_id: r for r in H.hotspot_summary(df).collect()}
    assert set(got) == {0, 1}
    for cid in (0, 1):
        mine = [r for r in rows if r[0] == cid]
        areas, cats = Counter(r[3] for r in mine), Counter(r[4] for r in mine)
        top_area = sorted(areas.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        top_cat = sorted(cats.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        g = got[cid]
        assert g.hotspot_label == f"Hotspot {cid + 1}" and g.incident_count == len(mine)
        assert g.pct_of_points == round(100 * len(mine) / len(rows), 2)
        assert g.center_latitude == round(sum(r[1] for r in mine) / len(mine), 6)
        assert (g.top_area, g.top_category) == (top_area, top_cat)


def test_hotspot_metrics_and_layers(labelled_rows, spark):
    _, df = labelled_rows
    m = H.hotspot_metrics(df, 0.5, 15).first()
    assert (m.total_clusters, m.noise_points, m.noise_pct, m.total_clustered_points, m.clustered_pct) == (2, 2, 25.0, 6, 75.0)
    full = df.withColumns({"incident_id": F.lit("x"), "loaded_at": F.lit(None).cast("timestamp_ntz"),
                           "datetime": F.lit(None).cast("timestamp_ntz")})
    layers = H.hotspot_layers(full, H.hotspot_summary(df), noise_cap=1).collect()
    kinds = Counter(r.layer for r in layers)
    assert kinds == {"noise": 1, "member": 6, "centroid": 2}
    assert {r.color for r in layers if r.cluster_id == 1 and r.layer == "member"} == {"#3B82F6"}
    assert {r.label for r in layers if r.layer == "centroid"} == {"Hotspot 1", "Hotspot 2"}


def test_kmeans_labels_rows_without_moving_them(spark):
    from blotter.operators.kmeans import best_kmeans
    # Made-up rows around two places; every location occurs twice.
    rows = [(i, 37.0 + i % 2 + (i % 20) / 1000, -122.0) for i in range(40)]
    run = best_kmeans(spark.createDataFrame(rows, "k int, latitude double, longitude double"), 2, 2, 42)
    assert "Exchange" not in run.labelled._jdf.queryExecution().executedPlan().toString()
    got = {r.k: r.kmeans_cluster for r in run.labelled.collect()}
    assert len(got) == len(rows) and {got[k] for k in range(0, 40, 2)} | {got[k] for k in range(1, 40, 2)} == {0, 1}
    assert len({got[k] for k in range(0, 40, 2)}) == 1


def test_kmeans_independent_of_input_partitioning(spark, sf0001):
    from blotter.operators.kmeans import best_kmeans
    from blotter.plans.hotspots import located

    pts = located(spark, sf0001).select("incident_id", "latitude", "longitude")
    a = best_kmeans(pts.repartition(1), 5, 3, 42)
    b = best_kmeans(pts.repartition(11), 5, 3, 42)
    # Same clustering; sums may differ in the last bits with the summation order.

    def flat(cs):
        return [v for c in cs for v in c]

    assert flat(a.centers) == pytest.approx(flat(b.centers), abs=1e-9) and a.inertia == pytest.approx(b.inertia, rel=1e-9)

    def key(r):
        return (r.incident_id or "", r.latitude, r.longitude, r.kmeans_cluster)

    assert sorted(map(key, a.labelled.collect())) == sorted(map(key, b.labelled.collect()))


def test_silhouette_matches_numpy(spark):
    import numpy as np

    from blotter.operators.kmeans import silhouette

    rng = np.random.default_rng(5)
    pts = [(f"r{i}", None, None, float(x), float(y), int(c))
           for i, (x, y, c) in enumerate([(rng.normal(c * 3, 0.5), rng.normal(0, 0.5), c) for c in (0, 1, 2) for _ in range(40)]
                                         + [(9.0, 9.0, 3)])]
    df = spark.createDataFrame(pts, "incident_id string, loaded_at timestamp_ntz, datetime timestamp_ntz, "
                                    "latitude double, longitude double, kmeans_cluster int")
    got = silhouette(df, cap=1500).first()
    xy = np.array([(p[3], p[4]) for p in pts])
    lab = np.array([p[5] for p in pts])
    d = np.sqrt(((xy[:, None] - xy[None]) ** 2).sum(-1))
    s = []
    for i in range(len(pts)):
        same = lab == lab[i]
        if same.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert got.sample_size == len(pts) and got.silhouette == pytest.approx(round(float(np.mean(s)), 4), abs=1e-4)


def test_version_merge_shuffles_each_column_once(spark):
    rows = spark.createDataFrame([("a", "2024-01-01", "x"), ("a", "2024-01-02", "y"), ("a", "2024-01-02", "y")],
                                 "incident_id string, loaded_at string, area string")
    merged = latest_versions(rows.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz")))
    row = merged.first()
    assert (row.incident_id, row.area, row.versions) == ("a", "y", 2)
    assert "min_by" not in merged._jdf.queryExecution().optimizedPlan().toString()
