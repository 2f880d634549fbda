"""Near-duplicate documents by set sketches: banded registers, a joint likelihood estimate, then the whole sets.

A sketch has 250 registers.  Each holds the least hash of a set's shingles, as the
number of its step on a scale of exponentially growing steps, cut off at both ends.  The
registers of a union are the larger ones of its parts, and two sets agree in a
register about as often as they share a shingle.  Documents that agree in a whole band
of registers are candidates; of sets of similarity 0.8 one pair in 400 million
has no such band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import similar_sets as S
from blotter.llm.text_sets import sign_single_shingles, whole_sets
from blotter.llm.tokens import distinct_per_text, mix, set_tokens, shingles, slices, words
from blotter.operators.dbscan import connected_components
from blotter.session import cut_lineage

WIDTH = 5
PERCENT = 80

BANDS, ROWS = 50, 5
REGISTERS = BANDS * ROWS
STEP = 1.001  # ratio of neighbouring steps
RATE = 20.0  # moves the scale, so that sets of one shingle seldom reach its lower end
TOP = (1 << 16) - 1
DEVIATIONS = 5  # standard deviations by which an estimate may fall short
PARITIES = [f"b{i}" for i in range(4)]  # 64 hash buckets each: whether they hold an odd number of shingles
SLICE = 1 << 20  # bytes of text sketched at a time, so that the arrays stay in the processor's cache

_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix(np.arange(1, ROWS + 1, dtype=np.uint64) << np.uint64(32)) | np.uint64(1)


def registers(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sketch of every set, a row each; ``starts`` are the places in ``tokens`` where the (non-empty) sets begin."""
    spread = mix(tokens.astype(np.uint64))
    least = np.stack([np.minimum.reduceat(spread * factor, starts) for factor in _FACTORS], axis=1)
    waited = -np.log1p(-np.minimum((least + 1.0) / 2.0**64, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(waited) / np.log(STEP)), 0, TOP).astype(np.uint16)


def bands(sets: DataFrame) -> DataFrame:
    """``id`` and ``band``, a hash of its registers, for each band of each set."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = mix(((values + np.uint64(1)) * _PLACES).sum(2) + mix(np.arange(BANDS, dtype=np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("id").to_numpy(), BANDS)), pa.array(keys.ravel().view(np.int64))], ["id", "band"])

    return sets.select("id", "registers").mapInArrow(cut, "id long, band long")


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that makes the larger, equal and smaller registers of two sketches most likely.

    With the sizes known, the likelihood of the three counts has its maximum at the root of a quadratic equation.
    """
    above, below = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - above - below
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    linear = equal * (u * u + v * v) + above * v * v + below * u * u
    product = a.shape[1] * u * v
    return (linear - np.sqrt(np.maximum(linear**2 - 4 * product * equal * u * v, 0))) / (2 * product)


def sketched(texts: DataFrame, width: int) -> DataFrame:
    """``id``, set size ``n``, signature ``s0`` and ``s1``, parities and ``registers`` of each row of ``texts`` (id, text)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE):
            runs, text = shingles(*words(batch.column("text")), width)
            tokens, text = distinct_per_text(set_tokens(runs), text)
            n = np.bincount(text, minlength=batch.num_rows)
            filled = np.flatnonzero(n)
            starts = np.concatenate([[0], np.cumsum(n[filled])[:-1]]).astype(np.int64)
            signs = np.zeros((2, batch.num_rows), np.int64)
            held = np.zeros((batch.num_rows, REGISTERS), np.uint16)
            if len(filled):
                for k in range(2):
                    signs[k, filled] = np.add.reduceat(mix(tokens.astype(np.uint64) ^ np.uint64(0x5DEECE66D * k)), starts).view(np.int64)
                held[filled] = registers(tokens, starts)
            sign_single_shingles(signs, batch.column("text"), n, width)
            buckets = 64 * len(PARITIES)
            odd = (np.bincount(text * buckets + tokens % buckets, minlength=batch.num_rows * buckets) & 1).astype(np.uint8)
            parities = np.packbits(odd.reshape(-1, buckets), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n), *map(pa.array, signs), *(pa.array(np.ascontiguousarray(b)) for b in parities.T), pa.array([row.tobytes() for row in held], pa.binary())],
                ["id", "n", "s0", "s1", *PARITIES, "registers"])

    return texts.select("id", "text").mapInArrow(sketch, "id long, n long, s0 long, s1 long, b0 long, b1 long, b2 long, b3 long, registers binary")


def likely_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (id, other) whose sketches allow the demanded similarity."""
    least = percent / 100 - DEVIATIONS * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("id_registers", "other_registers"))
                good = likely_similarity(a, b, batch.column("id_n").to_numpy(), batch.column("other_n").to_numpy()) >= least
                yield batch.select(["id", "other"]).filter(pa.array(good))

    pairs = cut_lineage(pairs)
    sets = S.rows_with(sets.select("id", "n", "registers"), pairs.select(F.explode(F.array("id", "other")).alias("id")), "id")
    for k in ("id", "other"):
        pairs = pairs.join(sets.select(F.col("id").alias(k), F.col("n").alias(f"{k}_n"), F.col("registers").alias(f"{k}_registers")), k)
    sizes = F.least("id_n", "other_n") * 100 >= F.greatest("id_n", "other_n") * percent
    return pairs.where(sizes).mapInArrow(estimate, "id long, other long")


def _labels(links: DataFrame) -> DataFrame:
    """``id`` and ``label``, the least id that it is linked to over any number of links."""
    ends = links.select(F.explode(F.array("id", "other")).alias("v")).distinct()
    return connected_components(ends, links.select(F.col("id").alias("src"), F.col("other").alias("dst"))).select(F.col("v").alias("id"), "label")


def near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Two documents are linked if 100 * intersection >= ``percent`` * union of their sets
    of ``width``-word shingles (words by ASCII white space, A-Z as a-z; a shorter text is one
    shingle).  ``component_id`` is the least ``doc_id`` reachable by links, and that document
    is ``kept``.  Null, empty and blank texts have no shingles and are linked with nothing.
    Every input row gives one row; ``doc_id`` is a whole number and not null.

    Equal sets count as one.  Each set is first compared with the one that leads most of
    its bands, and with the first; after that only pairs of different groups are, so that a large group of
    copies does not yield all its pairs.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = cut_lineage(sketched(texts, width))
    sets = cut_lineage(rows.where("n > 0").groupBy("s0", "s1", "n").agg(F.min("id").alias("id"), *(F.any_value(c).alias(c) for c in (*PARITIES, "registers"))))

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = cut_lineage(pairs)
        ends = pairs.select(F.explode(F.array("id", "other")).alias("id"))
        return cut_lineage(S.similar(pairs, whole_sets(S.rows_with(texts, ends, "id"), width, np.zeros(S.RARITY_BUCKETS, np.int64)), percent))

    # Smaller sets than this can't be similar and yet different.
    banded = bands(sets.where(F.col("n") * (100 - percent) >= percent))
    leads = banded.groupBy("band").agg(F.min("id").alias("lead"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    members = cut_lineage(banded.join(leads.drop("sets"), "band"))
    nearest = members.where("id != lead").groupBy("id").agg(F.array(F.mode("lead"), F.min("lead")).alias("leads"))
    first = cut_lineage(_labels(linked(nearest.select("id", F.explode(F.array_distinct("leads")).alias("other")))))

    grouped = members.drop("lead").join(first, "id", "left").withColumn("label", F.coalesce("label", "id"))
    mixed = grouped.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most").select("band")
    open_rows = cut_lineage(grouped.join(mixed, "band").join(sets.select("id", "n", *PARITIES), "id"))
    x, y = open_rows.alias("x"), open_rows.alias("y")
    # Each shingle that only one of two sets has flips one parity.
    close = S.flipped("x", "y", PARITIES) * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)
    pairs = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.label") < F.col("y.label")) & close).select(F.col("x.id").alias("id"), F.col("y.id").alias("other")).distinct()
    between = linked(likely_pairs(pairs, sets, percent))
    for k in ("id", "other"):
        between = between.join(first.select(F.col("id").alias(k), F.col("label").alias(f"{k}_label")), k, "left")
    joined = _labels(cut_lineage(between.select(F.coalesce("id_label", "id").alias("id"), F.coalesce("other_label", "other").alias("other")).distinct()))

    answers = sets.select("s0", "s1", "n", "id").join(first, "id", "left").withColumn("label", F.coalesce("label", "id")).join(
        joined.select(F.col("id").alias("label"), F.col("label").alias("joined")), "label", "left").select("s0", "s1", "n", F.coalesce("joined", "label").alias("component"))
    component = F.coalesce("component", "doc_id")
    return rows.select(F.col("id").alias("doc_id"), "n", "s0", "s1").join(answers, ["s0", "s1", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
