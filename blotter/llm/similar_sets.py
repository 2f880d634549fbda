"""Exact set-similarity search over very large collections of token sets.

A set is listed under the tokens of its prefix, its first ones in an order that all
sets share; two sets that are similar enough have a listed token in common.  Sets
are described by these columns: ``id``, ``n`` (size), ``prefix`` (array of tokens)
and ``b0``, ``b1``, ... (parities of the tokens' hash bits).  Filters on size,
position and parity decide most pairs without the sets themselves:

* size: the smaller set must be large enough to hold the demanded overlap;
* position: no more tokens can be shared than follow the first shared one, and each
  similar pair meets under its first shared one;
* parity: every token that only one of two sets holds flips one bit, so two sets
  differ in at least as many tokens as their parities differ in bits.

``percent`` is the least similarity: 100 * intersection >= percent * union.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import cut_lineage

RARITY_BUCKETS = 1 << 16
RARITY_LEVELS = 16
HASH_BITS = 48
BROADCAST_IDS = 1_000_000


def rarity_levels(counts: pd.DataFrame, buckets: int = RARITY_BUCKETS) -> np.ndarray:
    """Level from 0 (rare) to 15 for each hash bucket, from ``bucket`` and ``count``.

    A level goes in front of a token's hash, so that sets sorted by token begin with
    rare ones.  Any shared order finds the same pairs; this one keeps lists short.
    """
    n = np.zeros(buckets)
    n[counts["bucket"].to_numpy(int)] = counts["count"].to_numpy(float)
    return np.clip(np.ceil(2 * np.log2(np.maximum(n, 1) / max(n.mean(), 1))), 0, RARITY_LEVELS - 1).astype(np.int64)


def prefix_length(n: Column, percent: int) -> Column:
    return (n - F.ceil(n * percent / 100.0 - 1e-9) + 1).cast("int")


def _parities(columns: list[str]) -> list[str]:
    return [c for c in columns if c[0] == "b" and c[1:].isdigit()]


def token_lists(sets: DataFrame, earlier: int = 0) -> DataFrame:
    """A row for each set and prefix token that another set lists too: token, id, n, at and the parities.

    With ``earlier``, also the set's last tokens before this one, at most so many: two
    rows that have one in common need no comparison, for their sets meet under that one.
    """
    rows = sets.select(F.posexplode("prefix").alias("at", "token"), "id")
    by_token = Window.partitionBy("token").orderBy("id")
    shared = F.lag("at").over(by_token).isNotNull() | F.lead("at").over(by_token).isNotNull()
    # Most tokens are in one set alone; only sets that list others are described.
    rows = cut_lineage(rows.withColumn("shared", shared).where("shared").drop("shared"))
    sets = rows_with(sets, rows, "id")
    if not earlier:
        return rows.join(sets.select("id", "n", *_parities(sets.columns)), "id")
    before = F.slice("prefix", F.greatest(F.col("at") - earlier + 1, F.lit(1)), F.least("at", F.lit(earlier)))
    return rows.join(sets, "id").withColumn("earlier", before).drop("prefix")


def flipped(a: str, b: str, bits: list[str]) -> Column:
    """Number of bits in which the parities of the rows ``a`` and ``b`` differ."""
    return reduce(add, (F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in bits))


def may_match(a: str, b: str, bits: list[str], percent: int) -> Column:
    """Whether the list rows ``a`` and ``b`` pass all filters; true for every similar pair under its first shared token."""
    x, y = (lambda c: F.col(f"{a}.{c}")), (lambda c: F.col(f"{b}.{c}"))
    both = x("n") + y("n")
    size = F.least(x("n"), y("n")) * 100 >= F.greatest(x("n"), y("n")) * percent
    position = F.least(x("n") - x("at"), y("n") - y("at")) * (100 + percent) >= both * percent
    return size & position & (flipped(a, b, bits) * (100 + percent) <= both * (100 - percent))


def neighbour_pairs(lists: DataFrame, percent: int, per_set: int = 2) -> DataFrame:
    """Likely pairs, linear in the lists: every set with its list's first and with its predecessor.

    Returns ``id`` and the earlier ``other``, for each set the ``per_set`` closest by parity.
    """
    bits = _parities(lists.columns)
    row = F.struct("id", "n", "at", *bits)
    by_token = Window.partitionBy("token").orderBy("id")
    near = lists.select(row.alias("x"), F.array(F.first(row).over(by_token), F.lag(row).over(by_token)).alias("ys")).select("x", F.explode("ys").alias("y"))
    near = near.where("y.id < x.id").where(may_match("x", "y", bits, percent))
    close = F.struct(flipped("x", "y", bits).alias("apart"), F.col("y.id").alias("id"))
    return near.groupBy(F.col("x.id").alias("id")).agg(F.slice(F.array_sort(F.collect_set(close)), 1, per_set).alias("others")).select(
        "id", F.explode("others.id").alias("other"))


def list_pairs(probes: DataFrame, lists: DataFrame, percent: int, only: Column) -> DataFrame:
    """All pairs of a list row in ``probes`` (x) and one in ``lists`` (y) that pass the filters and ``only``."""
    bits = _parities(lists.columns)
    if "earlier" in lists.columns:
        only = only & ~F.arrays_overlap("x.earlier", "y.earlier")
    joined = probes.alias("x").join(lists.alias("y"), (F.col("x.token") == F.col("y.token")) & only & may_match("x", "y", bits, percent))
    return joined.select(F.col("x.id").alias("id"), F.col("y.id").alias("other")).distinct()


def _folded(spread: Column, size: Column) -> Column:
    """The counts of ``spread`` over only ``size`` buckets; both numbers are powers of two."""
    def total(_: Column, i: Column) -> Column:
        return F.aggregate(F.sequence(i + 1, F.size(spread), size), F.lit(0), lambda n, at: n + F.element_at(spread, at))

    return F.when(F.size(spread) == size, spread).otherwise(F.transform(F.slice(spread, 1, size), total))


def close_spreads(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose tokens spread over hash buckets alike enough; loses no similar pair.

    A token that only one of two sets holds changes one bucket's count by one.  This
    tells large sets apart, for which the parities are too few.  ``sets`` has ``id``,
    ``n`` and ``spread``; larger sets have more buckets, which are folded to compare them.
    """
    for k in ("id", "other"):
        pairs = pairs.join(sets.select(F.col("id").alias(k), F.struct("n", "spread").alias(f"{k}_set")), k)
    size = F.least(F.size("id_set.spread"), F.size("other_set.spread"))
    apart = F.aggregate(F.zip_with(_folded(F.col("id_set.spread"), size), _folded(F.col("other_set.spread"), size), lambda a, b: F.abs(a - b)), F.lit(0), lambda total, d: total + d)
    return pairs.where(apart * (100 + percent) <= (F.col("id_set.n") + F.col("other_set.n")) * (100 - percent)).select("id", "other")


def similar(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar by their whole sets; ``tokens`` has ``id`` and the array ``tokens``."""
    joined = pairs.join(tokens.select("id", F.col("tokens").alias("own")), "id").join(
        tokens.select(F.col("id").alias("other"), F.col("tokens").alias("others")), "other")
    both = F.size(F.array_intersect("own", "others"))
    return joined.withColumn("both", both).withColumn("either", F.size("own") + F.size("others") - F.col("both")).where(
        F.col("both") * 100 >= F.col("either") * percent).select("id", "other", (F.col("both") / F.col("either")).alias("similarity"))


def rows_with(rows: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows whose ``key`` is in ``ids`` (``left_anti``: is not), without moving them while the ids are few."""
    ids = cut_lineage(ids.select(key).distinct())
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, how)
