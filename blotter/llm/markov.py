"""Score texts with a hidden Markov language model.

Latent states emit word classes, and a class emits its words by their counts in the
training texts.  Baum-Welch counts of states, transitions and classes are gathered
in every partition and added up; the scaled forward recursion gives a text's exact
probability.  Words that no training text has are one symbol, whose probability
comes from absolute discounting of the counted words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tokens import LOWER, WHITE_SPACE, hash_words, slices, text_buffer, word_bounds
from blotter.session import cut_lineage

STATES = 8
CLASSES = 1_021  # by the last letters of a word
SUFFIX_BYTES = 3
GAIN = 0.001  # passes over all training texts go on while the log-probability a symbol grows by more
FIRST_TEXTS = 256  # texts for the first guess of the states
FIRST_CHARS = 2_000  # of each
SEGMENT = 256  # words that training takes as one sequence; scoring takes whole texts
BLOCK_WORDS = 4_000_000  # words scored together, with the counts of their vocabulary
END, UNKNOWN = CLASSES, CLASSES + 1


@dataclass
class Markov:
    start: np.ndarray  # states
    move: np.ndarray  # states x states
    emit: np.ndarray  # classes and the end x states


def _word_classes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each word's class, from its last letters."""
    out = np.zeros(len(starts), np.int64)
    for k in range(1, SUFFIX_BYTES + 1):
        out = out * 37 + np.where(ends - k >= starts, LOWER[raw[np.maximum(ends - k, 0)]], 0)
    return out % CLASSES


def classified(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, their classes, and the n + 1 offsets of each text's words."""
    raw, offsets = text_buffer(texts)
    starts, ends = word_bounds(raw, offsets, WHITE_SPACE)
    return hash_words(raw, starts, ends), _word_classes(raw, starts, ends), np.searchsorted(starts, offsets)


def with_ends(values: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' values with ``end`` after each text."""
    return np.insert(values, offsets[1:], end), offsets + np.arange(len(offsets))


def _by_time(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences by falling length, and how many of them last beyond each step."""
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")


def log_likelihood(model: Markov, emit: np.ndarray, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Natural logarithm of each sequence's probability, by the scaled forward recursion."""
    order, alive = _by_time(np.diff(offsets))
    first, out = offsets[:-1][order], np.zeros(len(order))
    state, ones = model.start, np.ones(len(model.start))
    for t, m in enumerate(alive):
        state = (state if t == 0 else state[:m] @ model.move) * emit[symbols[first[:m] + t]]
        scale = state @ ones
        state /= scale[:, None]
        out[:m] += np.log(scale)
    result = np.empty(len(order))
    result[order] = out
    return result


def expected_counts(model: Markov, symbols: np.ndarray, offsets: np.ndarray) -> tuple[Markov, float]:
    """Baum-Welch counts of the sequences (expected starts, moves and emissions) and their log-probability."""
    k = len(model.start)
    start, step, table = (x.astype(np.float32) for x in (model.start, model.move, model.emit))
    order, alive = _by_time(np.diff(offsets))
    first = offsets[:-1][order]
    seen = [table[symbols[first[:m] + t]] for t, m in enumerate(alive)]
    ahead, scales, ones = [], [], np.ones(k, np.float32)
    for t, m in enumerate(alive):
        now = (start if t == 0 else ahead[-1][:m] @ step) * seen[t]
        scales.append((now @ ones)[:, None])
        ahead.append(now / scales[-1])
    move, emit, back = np.zeros((k, k)), np.zeros_like(model.emit), np.ones((0, k), np.float32)
    held = []
    for t in range(len(alive) - 1, -1, -1):
        here = np.ones((alive[t], k), np.float32)
        if len(back):
            later = back * seen[t + 1] / scales[t + 1]
            move += ahead[t][:len(later)].T @ later
            here[:len(later)] = later @ step.T
        back = here
        held.append(ahead[t] * back)
    if held:
        places = np.concatenate([symbols[first[:m] + t] for t, m in reversed(list(enumerate(alive)))])
        weights = np.concatenate(held)
        emit = np.stack([np.bincount(places, weights[:, s], len(emit)) for s in range(k)], 1)
    return Markov(held[-1].sum(0) if held else np.zeros(k), model.move * move, emit), float(sum(np.log(x).sum(dtype=float) for x in scales))


def improved(counts: Markov) -> Markov:
    """The model that the counts suggest, with a little weight on what they lack."""
    start, move, emit = counts.start + 0.1, counts.move + 0.1, counts.emit + 0.01
    return Markov(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def segments(offsets: np.ndarray) -> np.ndarray:
    """Offsets with long sequences cut every ``SEGMENT`` symbols."""
    cuts = np.repeat(offsets[:-1], -(-np.diff(offsets) // SEGMENT))
    within = np.arange(len(cuts)) - np.searchsorted(cuts, cuts, side="left")
    return np.append(cuts + within * SEGMENT, offsets[-1])


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw, offsets = text_buffer(texts)
    starts, ends = word_bounds(raw, offsets, WHITE_SPACE)
    symbols, offsets = with_ends(_word_classes(raw, starts, ends), np.searchsorted(starts, offsets), END)
    return symbols, segments(offsets)


def first_pieces(texts: DataFrame) -> DataFrame:
    """A piece from anywhere in each of a few texts, both chosen by a hash of ``doc_id``, so the order of rows doesn't matter."""
    chance = F.xxhash64("doc_id")
    start = F.pmod(F.xxhash64(chance), F.greatest(F.length("text") - FIRST_CHARS, F.lit(0)) + 1) + 1
    pieces = texts.select(chance.alias("chance"), F.substring("text", start.cast("int"), FIRST_CHARS).alias("text"))
    return pieces.orderBy("chance", "text").limit(FIRST_TEXTS).select("text")


def train(texts: DataFrame, states: int = STATES, gain: float = GAIN, seed: int = 3) -> Markov:
    """States learnt from all ``texts`` until they hardly improve; a first guess from a few of them saves passes."""
    rng = np.random.default_rng(seed)
    emit = rng.gamma(1.0, 1.0, (CLASSES + 1, states)) + 0.5
    model = improved(Markov(np.ones(states), np.ones((states, states)) + 20 * states * np.eye(states), emit * 10))
    few = first_pieces(texts).toArrow()["text"].combine_chunks()
    if len(few):
        first = _symbols(few.cast(pa.string()))
        for _ in range(25):
            model = improved(expected_counts(model, *first)[0])
    before, better = -np.inf, True
    while better:
        counts, now = _gathered(texts, model)
        better = now - before > gain * counts.emit.sum()
        model, before = improved(counts), now
    return model


def _gathered(texts: DataFrame, model: Markov) -> tuple[Markov, float]:
    """Expected counts and log-probability of all texts; each partition sends one sum for each parameter."""
    k, shape = len(model.start), model.emit.shape
    size = k + k * k + shape[0] * k + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in slices(batches):
            c, fit = expected_counts(model, *_symbols(batch.column("text")))
            total += np.concatenate([c.start, c.move.ravel(), c.emit.ravel(), [fit]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "amount"])

    sums = texts.select("text").mapInArrow(count, "at bigint, amount double").groupBy("at").agg(F.sum("amount").alias("amount")).toPandas()
    total = np.zeros(size)
    total[sums["at"]] = sums["amount"]
    return Markov(total[:k], total[k:k + k * k].reshape(k, k), total[k + k * k:-1].reshape(shape)), float(total[-1])


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``class`` and ``count`` of every word in the texts."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=16 << 20):
            hashes, classes, _ = classified(batch.column("text"))
            found, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(classes[at]), pa.array(n)], ["word", "class", "count"])

    rows = texts.select("text").mapInArrow(gather, "word bigint, class bigint, count bigint")
    return rows.groupBy("word").agg(F.any_value("class").alias("class"), F.sum("count").alias("count"))


def score_texts(docs: DataFrame, training: DataFrame, states: int = STATES, gain: float = GAIN) -> DataFrame:
    """Score every document by a model learnt from ``training`` (both: doc_id, text).

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those that training
    has), ``train_tokens``, ``base_score`` and ``score``.  Both scores are log10
    probabilities of the text as words by ASCII white space, A-Z as a-z; the base takes
    every word by itself with half a count added.  A null text is empty and consists of
    its end.  Without training texts every word is unknown.  Each input row gives one row.
    """
    docs, training = (t.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) for t in (docs, training))
    counts = cut_lineage(word_counts(training))
    model = train(training, states, gain)
    ends = training.count()
    by_class = counts.groupBy("class").agg(F.count("*").alias("words"), F.sum("count").alias("tokens"),
                                           F.count_if(F.col("count") == 1).alias("once"), F.count_if(F.col("count") == 2).alias("twice")).toPandas()
    tokens, words = int(by_class["tokens"].sum()) + ends, int(by_class["words"].sum()) + (ends > 0)
    discount = (by_class["once"].sum() + 0.5) / (by_class["once"].sum() + 2 * by_class["twice"].sum() + 1.0)
    in_class, new = np.zeros(CLASSES + 1), np.ones(CLASSES + 1)
    in_class[by_class["class"]] = by_class["tokens"]
    new[by_class["class"]] = discount * by_class["words"] / by_class["tokens"]
    new[END] = 0.0 if ends else 1.0
    emit = np.vstack([model.emit, new @ model.emit])  # the unknown word: the new part of every class

    def scored(key: tuple, texts: pa.Table, known: pa.Table) -> pa.Table:
        word, count = known["word"].to_numpy(), known["count"].to_numpy()
        order = np.argsort(word)
        word, count = np.append(word[order], np.iinfo(np.int64).max), np.append(count[order], 0)
        out = []
        for batch in slices(iter(texts.combine_chunks().to_batches())):
            hashes, classes, offsets = classified(batch.column("text"))
            at = np.searchsorted(word[:-1], hashes.view(np.int64))
            c = np.where(word[at] == hashes.view(np.int64), count[at], 0)
            known_c = c > 0
            within = np.zeros(len(c))  # a known word's share of its class
            within[known_c] = np.log((c[known_c] - discount) / in_class[classes[known_c]])
            symbols, cuts = with_ends(np.where(known_c, classes, UNKNOWN), offsets, END if ends else UNKNOWN)
            c, within, is_known = np.insert(c, offsets[1:], ends), np.insert(within, offsets[1:], 0.0), np.insert(known_c, offsets[1:], ends > 0)
            base = np.log10(c + 0.5) - np.log10(tokens + 0.5 * (words + 1))
            score = (log_likelihood(model, emit, symbols, cuts) + np.add.reduceat(within, cuts[:-1])) / np.log(10)
            out.append(pa.table({
                "doc_id": batch.column("doc_id"), "n_tokens": np.diff(cuts), "n_known": np.add.reduceat(is_known.astype(np.int64), cuts[:-1]),
                "train_tokens": np.full(len(score), tokens), "base_score": np.add.reduceat(base, cuts[:-1]), "score": score}))
        return pa.concat_tables(out) if out else result.empty_table()

    # A block of texts meets the counts of its own vocabulary, however large the whole vocabulary is.
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (6 * BLOCK_WORDS)
    texts = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))).repartition(int(blocks), "block")
    vocabulary = texts.select("block", "text").groupBy("block").applyInArrow(_block_words, "block bigint, word bigint")
    needed = vocabulary.join(counts.select("word", "count"), "word")
    kind = docs.schema["doc_id"].dataType
    result = pa.schema([("doc_id", pa.int64() if kind.simpleString() == "bigint" else pa.string()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    return texts.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(
        scored, f"doc_id {kind.simpleString()}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def _block_words(key: tuple, texts: pa.Table) -> pa.Table:
    """The distinct words of a block of texts."""
    found = [np.unique(classified(batch.column("text"))[0]) for batch in slices(iter(texts.combine_chunks().to_batches()))]
    word = np.unique(np.concatenate([np.zeros(0, np.uint64), *found])).view(np.int64)
    return pa.table({"block": pa.array(np.full(len(word), key[0].as_py(), np.int64)), "word": word})
