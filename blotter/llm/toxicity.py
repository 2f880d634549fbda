"""Score texts for toxicity with a factorization machine over hashed terms.

Terms are words and word beginnings.  Besides a weight for each term the model
learns a short vector for each, and the products of these vectors stand for pairs
of terms: two that are harmless alone can be toxic together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tokens import PUNCTUATION, distinct_per_text, hash_words, slices, text_buffer, word_bounds
from blotter.session import cut_lineage

FIT_ROWS = 20_000  # labelled rows that the model is fitted on, chosen by a hash of their id
TERM_BITS = 24
STEM_BYTES = 5
TERMS = 8_192  # terms that tell the labels apart best
FACTORS = 4
EPOCHS = 400


@dataclass
class FactorizationMachine:
    """``terms`` ascend; row i of ``factors`` and ``weights[i]`` belong to ``terms[i]``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """``rows`` and ``terms`` list which of ``n`` texts holds which of the model's terms."""
        linear = np.bincount(rows, self.weights[terms], n)
        sums = np.stack([np.bincount(rows, f[terms], n) for f in self.factors.T], 1)
        squares = np.bincount(rows, (self.factors ** 2).sum(1)[terms], n)
        return self.bias + linear + 0.5 * ((sums ** 2).sum(1) - squares)


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, and the text of each."""
    raw, offsets = text_buffer(texts)
    starts, ends = word_bounds(raw, offsets, PUNCTUATION)
    text_of = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    long = ends - starts > STEM_BYTES
    stems = hash_words(raw, starts[long], starts[long] + STEM_BYTES) ^ np.uint64(1 << 63)
    hashes, text_of = np.concatenate([hash_words(raw, starts, ends), stems]), np.concatenate([text_of, text_of[long]])
    return distinct_per_text(hashes >> np.uint64(64 - TERM_BITS), text_of)


def fit(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, names: np.ndarray, seed: int = 1) -> FactorizationMachine:
    """Logistic loss with a small quadratic penalty, by full-batch gradient steps of adapted length."""
    n, k = len(labels), len(names)
    rng = np.random.default_rng(seed)
    base = (labels.sum() + 0.5) / (n + 1.0)
    model = FactorizationMachine(names, float(np.log(base / (1 - base))), np.zeros(k), rng.normal(0, 0.05, (k, FACTORS)))
    if not k:
        return model
    values = [np.array([model.bias]), model.weights, model.factors]
    mean, var = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, EPOCHS + 1):
        model.bias = float(values[0][0])
        error = 1 / (1 + np.exp(-np.clip(model.logits(rows, terms, n), -30, 30))) - labels
        sums = np.stack([np.bincount(rows, f[terms], n) for f in model.factors.T], 1)
        linear = np.bincount(terms, error[rows], k)
        pairs = np.stack([np.bincount(terms, error[rows] * s[rows], k) for s in sums.T], 1) - model.factors * linear[:, None]
        for v, g, m, s, penalty in zip(values, (np.array([error.sum()]), linear, pairs), mean, var, (0.0, 0.002, 0.1), strict=True):
            g = (g + penalty * v) / n
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    model.bias = float(values[0][0])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> FactorizationMachine:
    """Fit on the documents that ``labels`` (doc_id, toxic) covers, at most ``fit_rows`` of them.

    Rows with a null label are not used.  Without any usable row every text scores the same.
    """
    chosen = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, text = text_terms(batch.column("text"))
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(terms.astype(np.int32)))], ["toxic", "terms"])

    # The bound on the labelled rows makes the broadcast small; the texts stay where they are.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    rows = cut_lineage(rows.mapInArrow(hashed, "toxic int, terms array<int>"))
    totals = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    n, toxic = totals["n"], totals["toxic"]
    if not 0 < toxic < n:
        return fit(np.zeros(0, int), np.zeros(0, int), np.full(max(n, 1), float(toxic > 0)), np.zeros(0, np.int64))
    seen = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).where("n >= 3")
    # Chi-square of the 2 x 2 table of term and label.
    lift = F.col("toxic") * float(n) - F.col("n") * float(toxic)
    chi = lift * lift * float(n) / (F.col("n") * (float(n) - F.col("n") + 0.5) * float(toxic) * float(n - toxic))
    names = np.sort(seen.where(chi > 10.8).orderBy(chi.desc(), "term").limit(TERMS).toPandas()["term"].to_numpy(np.int64))
    known = F.array(*[]).cast("array<int>") if not len(names) else F.from_json(F.lit(str(names.tolist())), "array<int>")
    kept = rows.select("toxic", F.array_intersect("terms", known).alias("terms")).toPandas()
    text = np.repeat(np.arange(len(kept)), kept["terms"].map(len).to_numpy(int))
    flat = np.concatenate([np.zeros(0, np.int64), *kept["terms"]]).astype(np.int64)
    return fit(text, np.searchsorted(names, flat), kept["toxic"].to_numpy(float), names)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row; a null text is empty."""
    index = np.full(1 << TERM_BITS, -1, np.int16)
    index[model.terms] = np.arange(len(model.terms))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, text = text_terms(batch.column("text"))
            at = index[terms]
            logits = model.logits(text[at >= 0], at[at >= 0], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))], ["doc_id", "score"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(scored, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
