"""Mix sources to target weights by repeating every document a Poisson-distributed number of times."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import cut_lineage

TEMPERED = 0.5  # a source's share of the text, to this power, is its weight where none is given
BROADCAST_SOURCES = 5_000


def uniform(*key: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on the key and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11).cast("double") + 0.5) / float(1 << 53)


def poisson_steps(rate: float) -> list[float]:
    """P(X <= k) for k = 0, 1, ... as far as double precision tells them from 1."""
    k = np.arange(int(rate + 12 * np.sqrt(rate) + 30))
    log_p = k * np.log(rate) - rate - np.concatenate([[0.0], np.cumsum(np.log(k[1:]))]) if rate > 0 else np.where(k == 0, 0.0, -np.inf)
    return [float(x) for x in np.cumsum(np.exp(log_p))]


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, power: float = TEMPERED, size: float = 1.0) -> DataFrame:
    """Per source: characters, target share of the mix, mean repetition rate and its Poisson steps.

    A source that ``weights`` leaves out gets none of the mix.  ``size`` is the length
    of the mix as a multiple of the input.  Null is a source like any other.
    """
    chars = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit(""))).cast("bigint")).alias("chars"))
    if weights is None:
        weight = F.pow(F.col("chars").cast("double"), F.lit(power))
    else:
        weight = F.coalesce(F.element_at(F.from_json(F.lit(pd.Series(weights, dtype="float64").to_json()), "map<string,double>"), F.col("source")), F.lit(0.0))
    weighted = cut_lineage(chars.where("chars > 0").withColumn("weight", weight))
    total = weighted.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(float(total["weight"] or 1.0))

    def steps(batches):
        for batch in batches:
            yield batch.assign(steps=[poisson_steps(r) for r in batch["rate"]])

    return weighted.select("source", "chars", share.alias("share"), (share * F.lit(float(total["chars"] or 0) * size) / F.col("chars")).alias("rate")).mapInPandas(
        steps, "source string, chars bigint, share double, rate double, steps array<double>")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = TEMPERED, size: float = 1.0, seed: int = 7) -> DataFrame:
    """Documents repeated so that sources reach their target shares of the text, in random order.

    Each document's count inverts the Poisson distribution of its source's rate at a
    number hashed from ``doc_id`` and ``seed``, so a second run gives the same mix
    however the table is partitioned.  Copies are numbered from 0 in ``copy`` (an
    input column of that name is replaced) and dealt over all partitions by a hash,
    then ordered by another.  Rows with equal ``doc_id`` get equal counts.  Empty
    texts weigh nothing: they count as their source does, and are left out if it has
    no text at all.
    """
    rates = cut_lineage(repetition_rates(docs, weights, power, size).select(
        F.struct(F.col("source").alias("source")).alias("mix_source"), F.col("steps").alias("mix_steps")))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    count = F.size(F.filter("mix_steps", lambda p: p < uniform(F.col("mix_row.doc_id"), seed=seed)))
    columns = [c for c in docs.columns if c != "copy"]
    packed = docs.select(F.struct(*columns).alias("mix_row"), F.struct("source").alias("mix_source"))
    copies = packed.join(rates, "mix_source").withColumn("mix_count", count).where("mix_count > 0").select(
        "mix_row", F.explode(F.sequence(F.lit(0), F.col("mix_count") - 1)).alias("copy"))
    place = [F.xxhash64(F.lit(seed + k), F.col("mix_row.doc_id"), F.col("copy")) for k in (1, 2)]
    return copies.repartition(place[0]).sortWithinPartitions(place[1]).select("mix_row.*", "copy")
