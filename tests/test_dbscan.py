import math
import random

import numpy as np
import pytest

from blotter.functions.geo import chord_for_km
from blotter.operators import dbscan as D
from blotter.operators import near_counts
from blotter.operators.dbscan import DbscanParams, core_flags, dbscan, linked_and_open_parts, locations
from blotter.plans import hotspots as HP
from brute import R_KM, dbscan_sequential


def _offset(lat, lon, km_north, km_east):
    dlat = math.degrees(km_north / R_KM)
    dlon = math.degrees(km_east / (R_KM * math.cos(math.radians(lat))))
    lon2 = (lon + dlon + 540.0) % 360.0 - 180.0
    return lat + dlat, lon2


def _synthetic_points():
    rnd = random.Random(7)
    pts = []
    # Dense blob, a second blob 0.9 km away with a border point between them.
    for _ in range(60):
        pts.append(_offset(37.77, -122.41, rnd.gauss(0, 0.15), rnd.gauss(0, 0.15)))
    for _ in range(40):
        pts.append(_offset(37.77, -122.41, rnd.gauss(0, 0.12), 0.9 + rnd.gauss(0, 0.12)))
    pts.append(_offset(37.77, -122.41, 0.0, 0.45))
    # Cluster straddling the antimeridian and one next to the north pole.
    for _ in range(30):
        pts.append(_offset(10.0, 179.9995, rnd.gauss(0, 0.1), rnd.gauss(0, 0.1)))
    for _ in range(30):
        pts.append((89.9995 + rnd.uniform(-0.0003, 0.0003), rnd.uniform(-180, 180)))
    # Repeated coordinates: one location holding many rows, plus isolated noise.
    pts += [(-33.86, 151.21)] * 20
    pts += [(rnd.uniform(-60, 60), rnd.uniform(-170, 170)) for _ in range(25)]
    # A pair exactly eps apart along a meridian, each with a small crowd.
    a = (0.0, 20.0)
    b = _offset(0.0, 20.0, 0.5, 0.0)
    pts += [a] * 8 + [b] * 8
    return pts


@pytest.mark.parametrize("eps_km,min_samples", [(0.5, 15), (0.3, 5)])
def test_dbscan_matches_sequential_definition(spark, eps_km, min_samples):
    pts = _synthetic_points()
    rows = [(i, float(la), float(lo)) for i, (la, lo) in enumerate(pts)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "k int, latitude double, longitude double").repartition(5)
    res = dbscan(df, DbscanParams(eps_km, min_samples), ["k"])
    got = {r.k: r.cluster_id for r in res.labels.collect()}
    want = dbscan_sequential(rows, eps_km, min_samples)
    assert [got[r[0]] for r in rows] == want
    assert max(want) >= 2


def test_dbscan_labels_on_real_rows(spark, sf0001):
    rows_df = HP.located(spark, sf0001).select(*HP.ROW_ORDER, "latitude", "longitude")
    res = HP.dbscan(rows_df, DbscanParams(HP.EPS_KM, HP.MIN_SAMPLES), HP.ROW_ORDER)
    labelled = res.labels.collect()
    rows = [((r.datetime, r.incident_id or "", r.loaded_at, r.feed_id), r.latitude, r.longitude) for r in labelled]
    want = dbscan_sequential(rows, HP.EPS_KM, HP.MIN_SAMPLES)
    assert [r.cluster_id for r in labelled] == want


def test_dbscan_too_few_points_is_all_noise(spark):
    df = spark.createDataFrame([(i, 37.0, -122.0) for i in range(5)], "k int, latitude double, longitude double")
    res = dbscan(df, DbscanParams(0.5, 15), ["k"])
    assert {r.cluster_id for r in res.labels.collect()} == {-1}
    core = res.core.collect()
    assert len(core) == 1 and core[0].neighbor_count == 5 and not core[0].is_core


def _dense_blocks(n):
    """Made-up city blocks: two crowded ones whose nearest points are about 0.5 km apart, and a thin one."""
    rnd = random.Random(11)
    blocks = [(0.0, 0.0, n), (0.0, 0.748, n), (0.6, 0.0, 12)]
    return [_offset(37.77, -122.41, north + rnd.uniform(0, 0.25), east + rnd.uniform(0, 0.25)) for north, east, k in blocks for _ in range(k)]


def test_crowded_cells_are_split_and_keep_their_labels(spark):
    rows = [(i, *p) for i, p in enumerate(_dense_blocks(400))]
    got = {r.k: r.cluster_id for r in dbscan(spark.createDataFrame(rows, "k int, latitude double, longitude double"), DbscanParams(0.5, 15), ["k"]).labels.collect()}
    assert [got[r[0]] for r in rows] == dbscan_sequential(rows, 0.5, 15)


def test_point_comparisons_grow_in_line_with_the_points(spark):
    def comparisons(n):
        params = DbscanParams(0.5, 15)
        rows = spark.createDataFrame([(i, *p) for i, p in enumerate(_dense_blocks(n))], "k int, latitude double, longitude double")
        core = core_flags(locations(rows, params, ["k"]), params).filter("is_core")
        return linked_and_open_parts(core, params)[1].selectExpr("coalesce(sum(a_n * b_n), 0)").first()[0]

    few, many = comparisons(1_000), comparisons(8_000)
    assert many <= 8 * max(few, 1_000)


@pytest.mark.parametrize("group", [1_000_000, 60])
def test_neighbour_counts_match_every_pair(spark, monkeypatch, group):
    monkeypatch.setattr(D, "_GROUP_POINTS", group)  # 60: crowded tiles are dealt into several groups
    pts = [(float(la), float(lo)) for la, lo in _synthetic_points()]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pts)], "k int, latitude double, longitude double")
    lat, lon = np.radians(np.array(pts)).T
    a = (np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2)
    near = (2 * np.arcsin(np.sqrt(a)) <= 0.5 / R_KM).sum(axis=1)
    got = dbscan(df, DbscanParams(0.5, 15), ["k"]).core.collect()
    assert {(r.latitude, r.longitude): (r.neighbor_count, r.is_core) for r in got} == {
        p: (n, n >= 15) for p, n in zip(pts, near.tolist(), strict=True)}
    assert len(got) == len(set(pts)) and sum(r.point_weight for r in got) == len(pts)


def test_neighbour_counts_compare_far_fewer_than_all_pairs(monkeypatch):
    compared = []
    rim_weight = near_counts._rim_weight

    def counted(own, block, near, *rest):
        compared.append(own.size * near.size)
        return rim_weight(own, block, near, *rest)

    monkeypatch.setattr(near_counts, "_rim_weight", counted)

    def comparisons(n):
        rnd = np.random.default_rng(5)  # made-up points, all within a square of about 1.1 km
        lat, lon = rnd.uniform(0, 2e-4, (2, n)) * 0.9
        at = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
        compared.clear()
        near_counts.weight_within(at, at, np.ones(n), chord_for_km(0.5), 1e-9, lambda i, j: np.ones(i.size, bool))
        return sum(compared)

    assert comparisons(32_000) < 12 * comparisons(8_000)  # every pair: 16 times as many
    assert comparisons(32_000) < 32_000 ** 2 / 8


def test_crowded_cells_of_one_cluster_are_not_compared_point_by_point(spark):
    params, rnd = DbscanParams(0.5, 15), random.Random(5)
    # A made-up city of 2 km a side, crowded everywhere, and a crowded village 0.45 km from it.
    pts = [_offset(37.77, -122.41, rnd.uniform(0, 2), rnd.uniform(0, 2)) for _ in range(6_000)]
    pts += [_offset(37.77, -122.41, rnd.uniform(0, 0.1), 2.45 + rnd.uniform(0, 0.1)) for _ in range(200)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pts)], "k int, latitude double, longitude double")
    core = core_flags(locations(rows, params, ["k"]), params).filter("is_core")
    links, apart = D.groups_apart(core, params)
    cells = core.select("cell").distinct().count()
    assert links.count() >= cells / 2
    assert apart.count() <= cells / 2  # all neighbouring pairs: several times the cells
    assert {r.cluster_id for r in dbscan(rows, params, ["k"]).labels.collect()} == {0}
