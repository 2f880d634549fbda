"""Exact DBSCAN with great-circle distance, expressed as Spark joins and aggregations.

Design (no ball tree, no pair explosion inside dense areas):

1. Rows collapse to distinct locations with a weight (a location holding a
   large share of all rows becomes one weighted row).
2. Each location becomes a point on the unit sphere; great-circle distance
   <= eps is equivalent to chord <= c = 2 sin(eps / 2R), which works across
   the antimeridian and at the poles.
3. Points are bucketed in cubic cells of side c / sqrt(3): two points in one
   cell are always neighbours and any neighbour lies within 2 cells per axis.
4. Neighbour counts: tiles of cells meet the points around them.  Blocks of nearby
   locations take points within eps of the whole block at once and check only those
   near the rim one by one; the haversine formula decides ties.  Labels need no counts in crowded cells: a cell that holds
   ``min_samples`` rows has core locations only.
5. Core locations are linked cell to cell (all core points of one cell are
   mutually reachable).  One location of each cell links most neighbouring cells;
   only cells of groups that are still apart are compared further.  Two crowded ones are split into
   nested parts until the parts' boxes decide whether any two points are close enough.  Connected
   components of core cells are found by alternating star rounds.
6. Clusters are numbered by the smallest row position of their core rows;
   a border row takes the smallest cluster number among the core points in
   reach; everything else is noise (-1).  Rows in cells of core locations alone take
   their cell's number, so that they need not be shuffled to meet their location.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.functions.geo import chord_for_km, unit_vector
from blotter.operators.near_counts import weight_within
from blotter.schema import EARTH_RADIUS_KM
from blotter.session import cut_lineage

_BITS = 21
_OFFSET = 1 << (_BITS - 1)
_SAFE = 1e-9
_TILE_BITS = 2  # a tile for neighbour counts is 2 ** 2 cells wide
_GROUP_POINTS = 1_000_000  # about so many locations and points around them meet in one group
_PART_BITS = 16  # for each axis of a part's number inside its cell
_PART_POINTS = 32  # parts with at most so many locations are compared point by point
_BROADCAST_ROWS = 250_000  # tables of cells with at most so many rows are sent to the points


@dataclass(frozen=True)
class DbscanParams:
    eps_km: float = 0.5
    min_samples: int = 15

    @property
    def chord(self) -> float:
        return chord_for_km(self.eps_km)

    @property
    def cell_side(self) -> float:
        return self.chord / math.sqrt(3.0) * (1.0 - _SAFE)


def _haversine_rad(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    a = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2))
    return 2 * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cell_id(cx: Column, cy: Column, cz: Column) -> Column:
    def part(c: Column) -> Column:
        return (c + _OFFSET).cast("long")
    return F.shiftleft(part(cx), 2 * _BITS) + F.shiftleft(part(cy), _BITS) + part(cz)


def _cells(x: Column, y: Column, z: Column, params: DbscanParams) -> list[Column]:
    return [F.floor(a / params.cell_side).cast("int") for a in (x, y, z)]


def _beside(rows: DataFrame, stored: DataFrame, keys: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with a materialised table, such as one of cells, without moving them while it is small."""
    return rows.join(F.broadcast(stored) if stored.count() <= _BROADCAST_ROWS else stored, keys, how)


def locations(points: DataFrame, params: DbscanParams, order: list[str]) -> DataFrame:
    """Distinct (latitude, longitude) with weight, first row key, unit vector and cell."""
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("first_key")
    locs = points.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("w"), first)
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    if 1.0 / params.cell_side >= _OFFSET:
        raise ValueError("eps too small for the cell grid; use eps_km >= 0.02")
    locs = locs.withColumns({"x": x, "y": y, "z": z})
    cells = _cells(F.col("x"), F.col("y"), F.col("z"), params)
    return locs.withColumns(dict(zip(["cx", "cy", "cz"], cells, strict=True))).withColumn("cell", _cell_id(F.col("cx"), F.col("cy"), F.col("cz")))


def _boxes(locs: DataFrame, prefix: str) -> DataFrame:
    return locs.groupBy("cell", "cx", "cy", "cz").agg(
        F.sum("w").alias(f"{prefix}w"),
        *[F.min(a).alias(f"{prefix}{a}0") for a in "xyz"],
        *[F.max(a).alias(f"{prefix}{a}1") for a in "xyz"],
    )


def _neighbour_cells(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Pairs (cell, target cell) of occupied cells at most two cells apart per axis.

    Only distinct cells are expanded (125 offsets each), never points.
    """
    offs = F.sequence(F.lit(-2), F.lit(2))
    probe = (cells.select(F.col("cell").alias("a_cell"), "cx", "cy", "cz")
             .withColumn("dx", F.explode(offs)).withColumn("dy", F.explode(offs)).withColumn("dz", F.explode(offs))
             .select("a_cell", _cell_id(F.col("cx") + F.col("dx"), F.col("cy") + F.col("dy"),
                                        F.col("cz") + F.col("dz")).alias("cell")))
    return _beside(probe, cut_lineage(targets.drop("cx", "cy", "cz")), "cell").withColumnRenamed("cell", "b_cell")


def _box_distances(prefix: str) -> tuple[Column, Column]:
    """Squared min and max distance from point (x, y, z) to the box with the given column prefix."""
    dmin = F.lit(0.0)
    dmax = F.lit(0.0)
    for a in "xyz":
        lo, hi, p = F.col(f"{prefix}{a}0"), F.col(f"{prefix}{a}1"), F.col(a)
        gap = F.greatest(lo - p, p - hi, F.lit(0.0))
        far = F.greatest(F.abs(p - lo), F.abs(p - hi))
        dmin = dmin + gap * gap
        dmax = dmax + far * far
    return dmin, dmax


def _point_cell_pairs(locs: DataFrame, boxes: DataFrame, params: DbscanParams, prefix: str) -> DataFrame:
    """(location, cell) pairs classified 'full' (box within eps) or 'partial' (needs a point check)."""
    probe_cells = locs.select("cell", "cx", "cy", "cz").dropDuplicates(["cell"])
    pairs = _neighbour_cells(probe_cells, boxes)
    probe = locs.select("latitude", "longitude", "x", "y", "z", "cell").withColumnRenamed("cell", "a_cell")
    j = probe.join(pairs, "a_cell")
    dmin2, dmax2 = _box_distances(prefix)
    c = params.chord
    lo, hi = (c * (1 - _SAFE)) ** 2, (c * (1 + _SAFE)) ** 2
    j = j.withColumn("kind", F.when(dmax2 <= lo, "full").when(dmin2 > hi, None).otherwise("partial"))
    return j.filter(F.col("kind").isNotNull())


def _box_kind(params: DbscanParams) -> Column:
    """'full' if all points of the boxes a and b are within eps, 'partial' if some may be, else null."""
    dmin2 = F.lit(0.0)
    dmax2 = F.lit(0.0)
    for a in "xyz":
        a0, a1, b0, b1 = (F.col(f"a_{a}0"), F.col(f"a_{a}1"), F.col(f"b_{a}0"), F.col(f"b_{a}1"))
        gap = F.greatest(b0 - a1, a0 - b1, F.lit(0.0))
        far = F.greatest(F.abs(b1 - a0), F.abs(a1 - b0))
        dmin2, dmax2 = dmin2 + gap * gap, dmax2 + far * far
    c = params.chord
    lo, hi = (c * (1 - _SAFE)) ** 2, (c * (1 + _SAFE)) ** 2
    return F.when(dmax2 <= lo, "full").when(dmin2 > hi, None).otherwise("partial")


def _part(params: DbscanParams, level: int) -> Column:
    """Number of a point's part when its cell is cut ``4 ** level`` times along each axis."""
    cuts = 4 ** level
    axes = [F.floor(F.col(a) / (params.cell_side / cuts)).cast("long") - F.col(f"c{a}").cast("long") * cuts for a in "xyz"]
    return F.shiftleft(axes[0], 2 * _PART_BITS) + F.shiftleft(axes[1], _PART_BITS) + axes[2]


def _parts(core: DataFrame, params: DbscanParams, level: int, prefix: str) -> DataFrame:
    """Box and number of locations of each part, with the part of the level above that holds it."""
    keyed = core.withColumns({"part": _part(params, level), "above": _part(params, max(level - 1, 0))})
    boxes = keyed.groupBy("cell", "above", "part").agg(
        F.count(F.lit(1)).alias("n"), *[F.min(a).alias(f"{a}0") for a in "xyz"], *[F.max(a).alias(f"{a}1") for a in "xyz"])
    return boxes.select(*[F.col(c).alias(f"{prefix}{c}") for c in boxes.columns])


def _within(params: DbscanParams) -> Column:
    """Point (x, y, z / latitude, longitude) within eps of point (b_x, b_y, b_z / b_lat, b_lon).

    The squared chord decides all clear cases with plain arithmetic; only
    pairs within a relative 1e-9 of the threshold use the haversine formula.
    """
    d2 = F.pow(F.col("x") - F.col("b_x"), 2) + F.pow(F.col("y") - F.col("b_y"), 2) + F.pow(F.col("z") - F.col("b_z"), 2)
    c = params.chord
    lo, hi = (c * (1 - _SAFE)) ** 2, (c * (1 + _SAFE)) ** 2
    exact = _haversine_rad(F.col("latitude"), F.col("longitude"), F.col("b_lat"), F.col("b_lon")) <= (
        params.eps_km / EARTH_RADIUS_KM)
    return F.when(d2 <= lo, F.lit(True)).when(d2 > hi, F.lit(False)).otherwise(exact)


def _count_group(params: DbscanParams):
    """Counts for one group of locations (``own``) among one group of the points around them."""
    def count(own: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        own_at, near_at = (np.radians(df[["latitude", "longitude"]].to_numpy().T) for df in (own, near))

        def within(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            (lat1, lon1), (lat2, lon2) = own_at[:, i], near_at[:, j]
            a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
            return 2 * np.arcsin(np.minimum(1.0, np.sqrt(a))) <= params.eps_km / EARTH_RADIUS_KM

        axes = list("xyz")
        found = weight_within(own[axes].to_numpy().T.copy(), near[axes].to_numpy().T.copy(), near["w"].to_numpy("float64"),
                              params.chord, _SAFE, within)
        return own[["latitude", "longitude"]].assign(n=found.astype("int64"))
    return count


def neighbour_counts(locs: DataFrame, params: DbscanParams, among: DataFrame | None = None) -> DataFrame:
    """Per location: rows of ``among`` (default: ``locs``) within eps, own rows included, and the core flag.

    Tiles of a few cells each meet the points within eps of their bounding box.  A
    crowded tile is dealt into several groups, each with a part of its locations and a
    part of these points; the counts of a location's groups add up.
    """
    among = locs if among is None else among
    tile, group = ["tx", "ty", "tz"], ["tx", "ty", "tz", "own_part", "near_part"]
    own = locs.select(*[F.shiftright(f"c{a}", _TILE_BITS).alias(f"t{a}") for a in "xyz"], "latitude", "longitude", *"xyz")
    boxes = own.groupBy(*tile).agg(F.count(F.lit(1)).alias("own_n"), *[F.min(a).alias(f"b_{a}0") for a in "xyz"],
                                   *[F.max(a).alias(f"b_{a}1") for a in "xyz"])
    cells = among.groupBy("cell", "cx", "cy", "cz").agg(F.count(F.lit(1)).alias("near_n"))
    for a in "xyz":  # neighbours lie at most two cells away: in one tile or two along each axis
        ends = F.array(*[F.shiftright(F.col(f"c{a}") + d, _TILE_BITS) for d in (-2, 2)])
        cells = cells.withColumn(f"t{a}", F.explode(F.array_distinct(ends)))
    reached = cut_lineage(cells.join(boxes, tile).drop("cx", "cy", "cz"))
    parts = reached.groupBy(*tile).agg(*[F.ceil(n / _GROUP_POINTS).cast("int").alias(c) for n, c in (
        (F.first("own_n"), "own_parts"), (F.sum("near_n"), "near_parts"))])

    def dealt(rows: DataFrame, part: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64("latitude", "longitude"), F.col(f"{part}s")).cast("int")
        return (rows.withColumns({part: place, other: F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))})
                .drop("own_parts", "near_parts").repartition(groups, *group).groupBy(*group))

    groups = max(locs.sparkSession.sparkContext.defaultParallelism * 8, int(locs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    near = (_beside(among.select("cell", "latitude", "longitude", *"xyz", "w"), cut_lineage(reached.join(parts, tile)), "cell")
            .filter(_box_distances("b_")[0] <= (params.chord * (1 + _SAFE)) ** 2)
            .select(*tile, "own_parts", "near_parts", "latitude", "longitude", *"xyz", "w"))
    near = near.toDF(*near.columns)  # columns of its own, apart from those of the locations
    counts = (dealt(own.join(parts, tile), "own_part", "near_part").cogroup(dealt(near, "near_part", "own_part"))
              .applyInPandas(_count_group(params), "latitude double, longitude double, n long")
              .groupBy("latitude", "longitude").agg(F.sum("n").alias("neighbor_count")))
    return (locs.join(counts, ["latitude", "longitude"], "left").withColumn("neighbor_count", F.coalesce("neighbor_count", F.lit(0).cast("long")))
            .withColumn("is_core", F.col("neighbor_count") >= params.min_samples))


def core_flags(locs: DataFrame, params: DbscanParams) -> DataFrame:
    """The locations with ``is_core``, counting neighbours only for those in thinly filled cells.

    Any two points of a cell are neighbours, so ``min_samples`` rows in one cell make
    all its locations core ones.  The other cells hold few locations each, so the
    comparisons grow in line with the locations around them.
    """
    rows = locs.groupBy("cell").agg(F.sum("w").alias("cell_rows"))
    crowded = cut_lineage(rows.filter(F.col("cell_rows") >= params.min_samples).select("cell"))
    thin = cut_lineage(_beside(locs, crowded, "cell", "left_anti"))
    counted = neighbour_counts(thin, params, locs).drop("neighbor_count")
    return _beside(locs, crowded, "cell", "left_semi").withColumn("is_core", F.lit(True)).unionByName(counted)


def _reach(locs: DataFrame, core: DataFrame, params: DbscanParams) -> DataFrame:
    """(location, core cell) pairs where some core point of the cell lies within eps."""
    boxes = _boxes(core, "b_")
    pairs = cut_lineage(_point_cell_pairs(locs, boxes, params, "b_"))
    full = pairs.filter(F.col("kind") == "full").select("latitude", "longitude", "b_cell")
    partial = pairs.filter(F.col("kind") == "partial").select("latitude", "longitude", "x", "y", "z", "b_cell")
    core_pts = core.select(F.col("cell").alias("b_cell"), F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"),
                           F.col("x").alias("b_x"), F.col("y").alias("b_y"), F.col("z").alias("b_z"))
    core_pts = _beside(core_pts, cut_lineage(partial.select("b_cell").distinct()), "b_cell", "left_semi")
    hit = (partial.join(core_pts, "b_cell").filter(_within(params))
           .select("latitude", "longitude", "b_cell").dropDuplicates())
    return full.unionByName(hit).dropDuplicates()


def groups_apart(core: DataFrame, params: DbscanParams) -> tuple[DataFrame, DataFrame]:
    """Links between core cells (a_cell < b_cell), and the neighbouring cells that these leave in different groups.

    One core location of each cell stands for it, the one nearest to the cell's middle.  In a
    crowded area this links all cells, however many locations they hold.
    """
    off = sum((F.col(a) - (F.col(f"c{a}") + 0.5) * params.cell_side) ** 2 for a in "xyz")
    place = ["latitude", "longitude", *"xyz"]  # of one location: ties fall the same way in each column
    cells = cut_lineage(core.groupBy("cell", "cx", "cy", "cz").agg(*[F.min_by(c, off).alias(c) for c in place]))
    others = cells.select("cell", "cx", "cy", "cz", *[F.col(c).alias(f"b_{c[:3]}") for c in place])
    near = _neighbour_cells(cells, others).filter(F.col("a_cell") < F.col("b_cell"))
    near = cut_lineage(near.join(cells.select(F.col("cell").alias("a_cell"), *place), "a_cell")
                       .select("a_cell", "b_cell", _within(params).alias("close")))
    links = near.filter("close").select("a_cell", "b_cell")
    groups = cut_lineage(connected_components(cells.select(F.col("cell").alias("v")),
                                              links.select(F.col("a_cell").alias("src"), F.col("b_cell").alias("dst"))))
    for side in "ab":
        near = near.join(groups.select(F.col("v").alias(f"{side}_cell"), F.col("label").alias(f"{side}_group")), f"{side}_cell")
    return links, cut_lineage(near.filter(F.col("a_group") != F.col("b_group")).select("a_cell", "b_cell"))


def linked_and_open_parts(core: DataFrame, params: DbscanParams, near: DataFrame | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Cell pairs that boxes link (a_cell < b_cell), the pairs of parts still to compare, and the parts' level.

    ``near`` holds the pairs of cells to look at (default: all neighbouring ones).
    The parts of an undecided pair are split in four along each axis, level by level,
    while one of them is crowded; a pair of cells is done as soon as two of its parts
    lie wholly within eps.
    """
    if near is None:
        cells = core.select("cell", "cx", "cy", "cz").dropDuplicates(["cell"])
        near = _neighbour_cells(cells, cells).filter(F.col("a_cell") < F.col("b_cell"))
    pairs = near.withColumns({"a_above": F.lit(0).cast("long"), "b_above": F.lit(0).cast("long")})
    linked, level = [], 0
    while True:
        a_parts, b_parts = (_parts(core, params, level, k) for k in ("a_", "b_"))
        kinds = cut_lineage(pairs.join(a_parts, ["a_cell", "a_above"]).join(b_parts, ["b_cell", "b_above"])
                            .withColumn("kind", _box_kind(params)).filter(F.col("kind").isNotNull())
                            .select("a_cell", "b_cell", "a_part", "b_part", "a_n", "b_n", "kind"))
        linked.append(kinds.filter(F.col("kind") == "full").select("a_cell", "b_cell").distinct())
        undecided = kinds.join(linked[-1], ["a_cell", "b_cell"], "left_anti")
        crowd = undecided.agg(F.max(F.greatest("a_n", "b_n"))).first()[0] or 0
        if crowd <= _PART_POINTS or 4 ** (level + 1) >= 1 << _PART_BITS:
            return reduce(DataFrame.unionByName, linked), undecided, level
        pairs = undecided.select("a_cell", "b_cell", F.col("a_part").alias("a_above"), F.col("b_part").alias("b_above"))
        level += 1


def _core_edges(core: DataFrame, params: DbscanParams) -> DataFrame:
    """Pairs of core cells (src < dst) holding at least one pair of core points within eps, enough to connect each cluster."""
    links, apart = groups_apart(core, params)
    open_cells = cut_lineage(apart.select(F.explode(F.array("a_cell", "b_cell")).alias("cell")).distinct())
    core = cut_lineage(_beside(core, open_cells, "cell", "left_semi"))
    linked, undecided, level = linked_and_open_parts(core, params, apart)
    points = core.select("cell", _part(params, level).alias("part"), "latitude", "longitude", "x", "y", "z")
    probes = points.withColumnsRenamed({"cell": "a_cell", "part": "a_part"})
    others = points.select(F.col("cell").alias("b_cell"), F.col("part").alias("b_part"), F.col("latitude").alias("b_lat"),
                           F.col("longitude").alias("b_lon"), *[F.col(a).alias(f"b_{a}") for a in "xyz"])
    by_point = (undecided.join(probes, ["a_cell", "a_part"]).join(others, ["b_cell", "b_part"]).filter(_within(params))
                .select("a_cell", "b_cell"))
    return links.unionByName(linked).unionByName(by_point).select(F.col("a_cell").alias("src"), F.col("b_cell").alias("dst")).dropDuplicates()


def _symmetric(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.filter(F.col("u") != F.col("v")).dropDuplicates()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (smallest vertex id) per vertex ``v``; ``edges`` has long columns src, dst.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn every component into a star around its smallest vertex in
    O(log^2 n) rounds.  Each round is checkpointed to the shared checkpoint
    folder and the loop stops when the edge set no longer changes.
    """
    e = cut_lineage(_symmetric(edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))))
    while True:
        # Large star: connect every larger neighbour of u to the smallest vertex around u.
        m = e.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = e.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        e1 = _symmetric(large)
        # Small star: connect u and its smaller neighbours to the smallest of them.
        low = e1.filter(F.col("v") < F.col("u"))
        m2 = low.groupBy("u").agg(F.min("v").alias("m"))
        small = (low.join(m2, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(m2.select("u", F.col("m").alias("v"))))
        e2 = cut_lineage(_symmetric(small))
        diff = e2.withColumn("_n", F.lit(1)).join(e.withColumn("_o", F.lit(1)), ["u", "v"], "full_outer")
        same = diff.filter(F.col("_n").isNull() | F.col("_o").isNull()).limit(1).count() == 0
        e = e2
        if same:
            break
    star = e.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("label"))
    return (vertices.join(star, vertices["v"] == star["u"], "left")
            .select("v", F.coalesce(F.col("label"), F.col("v")).alias("label")))


class DbscanResult:
    """Lazy results of one clustering run; labels do without the exact neighbour counts."""

    def __init__(self, points: DataFrame, params: DbscanParams, order: list[str]):
        # Read twice (locations, then labels back onto rows): materialise the narrow projection once.
        points = cut_lineage(points)
        self.points = points
        self.params = params
        self.locations = cut_lineage(locations(points, params, order))
        self._labels: DataFrame | None = None

    @property
    def core(self) -> DataFrame:
        """Per location: latitude, longitude, point_weight, neighbor_count, is_core."""
        return neighbour_counts(self.locations.drop("first_key"), self.params).select(
            "latitude", "longitude", F.col("w").cast("long").alias("point_weight"), "neighbor_count", "is_core")

    @property
    def labels(self) -> DataFrame:
        """Every input row with its cluster_id (-1 for noise)."""
        if self._labels is None:
            self._labels = self._label_rows()
        return self._labels

    def _label_rows(self) -> DataFrame:
        params = self.params
        flagged = cut_lineage(core_flags(self.locations, params))
        core, rest = flagged.filter("is_core"), flagged.filter(~F.col("is_core"))
        reach = cut_lineage(_reach(rest, core, params))
        core_cells = core.groupBy(F.col("cell").alias("v")).agg(F.min("first_key").alias("first_key"))
        comp = connected_components(core_cells.select("v"), _core_edges(core, params))
        firsts = core_cells.join(comp, "v").groupBy("label").agg(F.min("first_key").alias("k"))
        # One row per cluster: the numbering window runs over clusters, not points.
        numbered = firsts.withColumn("cluster_id", (F.row_number().over(Window.orderBy("k")) - 1).cast("int"))
        cell_cluster = cut_lineage(comp.join(numbered.select("label", "cluster_id"), "label")
                                   .select(F.col("v").alias("b_cell"), "cluster_id"))
        mixed = cut_lineage(rest.select(F.col("cell").alias("b_cell")).distinct())
        by_cell = cut_lineage(cell_cluster.join(mixed, "b_cell", "left_anti").withColumnsRenamed({"b_cell": "_cell", "cluster_id": "_of_cell"}))
        loc_core = _beside(core.select("latitude", "longitude", F.col("cell").alias("b_cell")),
                           cut_lineage(cell_cluster.join(mixed, "b_cell")), "b_cell")
        border = (reach.join(cell_cluster, "b_cell")
                  .groupBy("latitude", "longitude").agg(F.min("cluster_id").alias("cluster_id")))
        by_location = cut_lineage(loc_core.select("latitude", "longitude", "cluster_id").unionByName(border))
        rows = self.points.withColumn("_cell", _cell_id(*_cells(*unit_vector(F.col("latitude"), F.col("longitude")), params)))
        rows = _beside(_beside(rows, by_cell, "_cell", "left"), by_location, ["latitude", "longitude"], "left")
        return rows.withColumn("cluster_id", F.coalesce("_of_cell", "cluster_id", F.lit(-1)).cast("int")).drop("_cell", "_of_cell")


def dbscan(points: DataFrame, params: DbscanParams, order: list[str]) -> DbscanResult:
    """Cluster the rows of ``points`` (latitude, longitude and the ``order`` columns are required)."""
    return DbscanResult(points, params, order)
