"""Approximate nearest neighbours with one vantage-point tree for each shard of the vectors.

A tree node holds a vantage point and the median distance to it; near and far
halves go to its children.  A search skips a half that the triangle inequality
rules out, with the bound tightened by a factor: at 1 nothing near is ever skipped
and the result is exact, above 1 more is skipped.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import cut_lineage

SHARD_ROWS = 8_192
BLOCK_QUERIES = 1_024
LEAF = 256
FACTOR = 1.1


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances from sums of squared differences, in double precision."""
    out = np.empty((len(queries), len(points)))
    step = max(1, (1 << 20) // max(1, points.size))
    for at in range(0, len(queries), step):
        diff = queries[at:at + step, None, :] - points[None, :, :]
        out[at:at + step] = np.sqrt(np.einsum("qpd,qpd->qp", diff, diff))
    return out


def build_tree(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> tuple:
    """A leaf (rows,) or a node (vantage row, median distance, near half, far half)."""
    if len(rows) <= LEAF:
        return (rows,)
    pick = int(rng.integers(len(rows)))
    vantage, rest = rows[pick], np.delete(rows, pick)
    d = distances(points[vantage][None], points[rest])[0]
    order = np.argsort(d, kind="stable")
    half = len(order) // 2
    return (vantage, float(d[order[half]]), build_tree(points, rest[order[:half]], rng), build_tree(points, rest[order[half:]], rng))


class Search:
    """The ``k`` nearest rows found so far for a block of queries, while it walks one tree."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, factor: float):
        self.points, self.ids, self.queries, self.query_ids, self.factor = points, ids, queries, query_ids, factor
        self.best = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def offer(self, q: np.ndarray, rows: np.ndarray) -> np.ndarray:
        d = distances(self.queries[q], self.points[rows])
        ids = np.broadcast_to(self.ids[rows], d.shape)
        all_d = np.concatenate([self.best[q], np.where(ids == self.query_ids[q][:, None], np.inf, d)], 1)
        all_ids = np.concatenate([self.found[q], ids], 1)
        order = np.lexsort((all_ids, all_d), axis=1)[:, :self.best.shape[1]]
        self.best[q], self.found[q] = np.take_along_axis(all_d, order, 1), np.take_along_axis(all_ids, order, 1)
        return d

    def walk(self, node: tuple, q: np.ndarray) -> None:
        """Each query visits its own side first; the other only if a nearer row could lie there."""
        if not len(q):
            return
        if len(node) == 1:
            self.offer(q, node[0])
            return
        vantage, median, near, far = node
        d = self.offer(q, np.array([vantage]))[:, 0]
        inner = d < median
        for side, first, other in ((inner, near, far), (~inner, far, near)):
            self.walk(first, q[side])
            reach = self.best[q[side], -1] * (1 + 1e-12)
            self.walk(other, q[side][self.factor * np.abs(d[side] - median) <= reach])


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` (doubles) and ``dims`` of vectors that are not null, zero or partly unknown."""
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return v.where(F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists("embedding", lambda x: x != 0)).withColumn("dims", F.size("embedding"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = FACTOR, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each query's ``k`` nearest vectors: query_id, rank (from 1), vec_id and score, the Euclidean distance.

    Both inputs have ``vec_id`` and ``embedding``; a query never finds its own id, and
    ties go to the smaller id.  Only vectors of the query's own length are compared.
    Every vector is in one shard's tree; every block of queries visits every tree, so
    a task holds one shard and one block.  Vectors that ``usable`` leaves out neither
    ask nor answer.  With fewer than ``k`` candidates all are returned.
    """
    def pack(rows: DataFrame, key: str, most: int) -> DataFrame:
        spread = rows.groupBy("dims").count().select("dims", F.ceil(F.col("count") / most).alias("parts"))  # a row for each vector length
        return rows.join(spread, "dims").withColumn(key, F.pmod(F.xxhash64("vec_id"), F.col("parts")))

    def plant(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id", kind="stable")
        points, ids = np.stack(part["embedding"].to_numpy()), part["vec_id"].to_numpy()
        tree = build_tree(points, np.arange(len(ids)), np.random.default_rng(0))
        return pd.DataFrame({"dims": [points.shape[1]], "shard": [part["shard"].iloc[0]], "tree": [pickle.dumps((points, ids, tree))]})

    def gather(part: pd.DataFrame) -> pd.DataFrame:
        block = pickle.dumps((np.stack(part["embedding"].to_numpy()), part["vec_id"].to_numpy()))
        return pd.DataFrame({"dims": [part["dims"].iloc[0]], "block": [part["block"].iloc[0]], "queries": [block]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, block in zip(batch["tree"], batch["queries"], strict=True):
                (points, ids, root), (asked, asked_ids) = pickle.loads(tree), pickle.loads(block)
                s = Search(points, ids, asked, asked_ids, k, factor)
                s.walk(root, np.arange(len(asked)))
                q, at = np.nonzero(np.isfinite(s.best))
                yield pd.DataFrame({"query_id": asked_ids[q], "vec_id": s.found[q, at], "score": s.best[q, at]})

    trees = cut_lineage(pack(usable(vectors), "shard", shard_rows).groupBy("dims", "shard").applyInPandas(plant, "dims int, shard bigint, tree binary"))
    blocks = cut_lineage(pack(usable(queries), "block", BLOCK_QUERIES).groupBy("dims", "block").applyInPandas(gather, "dims int, block bigint, queries binary"))
    visits = blocks.groupBy("dims").agg(F.max("block").alias("last"))
    work = trees.join(visits, "dims").withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), "last"))).drop("last").join(blocks, ["dims", "block"])
    found = work.repartition("shard", "block").mapInPandas(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
