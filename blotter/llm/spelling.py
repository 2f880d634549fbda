"""Group the spelling variants of a corpus's words: words one edit apart, led by the most frequent one.

One inserted, deleted or replaced letter changes the counts of a word's letters by two
at most, so near words are neighbours in the space of letter counts.  K-d trees over
these counts find them: a word visits only the boxes within that distance, once among the words
of its own length and once among those one letter longer, and the order of the letters
decides.  The upper part of each tree, grown from a sample, deals all words out to
tasks; inside a task a tree of the words themselves goes on.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import cut_lineage

RUN = re.compile("[a-zÀ-ÿ]+")
LETTERS = 32  # a to z, and six more that share all others
COUNTED = 300_000  # different words that a task counts before it passes them on

SAMPLE = 400_000  # words, at most about so many, that shape the upper trees
TASK_WORDS = 8_000  # words that a box of the upper tree should hold
SAMPLED = 16  # sampled words, at least, for each such box
LEAF = 128


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all runs of letters in whole texts, A-Z as a-z."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(RUN.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(seen) > COUNTED:
                    yield counted()
                    seen = Counter()
        yield counted()

    return docs.where(F.col("text").isNotNull()).select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def letter_counts(points: np.ndarray) -> np.ndarray:
    letter = np.where((points >= 97) & (points < 123), points - 97, 26 + points % (LETTERS - 26)).astype(np.int64)
    at = np.arange(len(points))[:, None] * LETTERS + letter
    return np.bincount(at.ravel(), minlength=len(points) * LETTERS).reshape(-1, LETTERS).astype(np.int32)


class Tree:
    """A k-d tree over letter counts.

    Its boxes fill the whole space, so that other words than those it was grown from
    find their place, or with ``tight`` they only just hold the words themselves.
    """

    def __init__(self, counts: np.ndarray, few: int, tight: bool = False) -> None:
        self.members: list[np.ndarray] = []
        self.few, self.tight = few, tight
        self.root = self._grow(counts, np.arange(len(counts)), np.zeros(LETTERS, np.int32), np.full(LETTERS, 1 << 30, np.int32))

    def _grow(self, counts: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
        here = counts[rows]
        if self.tight:
            low, high = here.min(0), here.max(0)
        spread = here.var(0) if len(rows) > self.few else np.zeros(1)
        if not spread.any():
            self.members.append(rows)
            return low, high, len(self.members) - 1
        letter = int(spread.argmax())
        cut = min(int(np.median(here[:, letter])), int(here[:, letter].max()) - 1)
        below = here[:, letter] <= cut
        upto, over = high.copy(), low.copy()
        upto[letter], over[letter] = cut, cut + 1
        return low, high, [self._grow(counts, rows[below], low, upto), self._grow(counts, rows[~below], over, high)]

    def near(self, counts: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``counts`` that are within ``reach`` of its box."""
        todo = [(self.root, np.arange(len(counts)))]
        while todo:
            (low, high, inside), rows = todo.pop()
            here = counts[rows]
            rows = rows[np.maximum(np.maximum(low - here, here - high), 0).sum(1) <= reach]
            if len(rows) and isinstance(inside, int):
                yield inside, rows
            elif len(rows):
                todo += [(child, rows) for child in inside]


def _levels(counts: np.ndarray, most: np.ndarray) -> np.ndarray:
    """A column for each letter and each count up to ``most``, 1 where a word reaches it; products count shared letters."""
    letter = np.repeat(np.arange(LETTERS), most)
    return (counts[:, letter] > np.arange(len(letter)) - np.repeat(np.cumsum(most) - most, most)).astype(np.float32)


def one_edit_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each row of ``words`` is one edit from that row of ``others``, which are as long or one letter longer."""
    size = words.shape[1]
    if others.shape[1] == size:
        return (words != others).sum(1) == 1
    front = np.logical_and.accumulate(words == others[:, :size], axis=1).sum(1)
    back = np.logical_and.accumulate((words == others[:, 1:])[:, ::-1], axis=1).sum(1)
    return front + back >= size


def near_pairs(words: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs one edit apart; both are tables of code points."""
    if not len(words) or not len(others):
        return
    reach = 1 if others.shape[1] > words.shape[1] else 2
    counts, held = letter_counts(words), letter_counts(others)
    tree, most = Tree(held, LEAF, tight=True), held.max(0)
    mine, theirs = _levels(counts, most), _levels(held, most)
    for leaf, rows in tree.near(counts, reach):
        members = tree.members[leaf]
        for part in np.array_split(rows, len(rows) // 8192 + 1):
            shared = mine[part] @ theirs[members].T
            i, j = np.nonzero(words.shape[1] + others.shape[1] - 2 * shared <= reach)
            i, j = part[i], members[j]
            good = one_edit_apart(words[i], others[j])
            yield i[good], j[good]


def _upper_trees(words: DataFrame, task_words: int) -> dict[int, Tree]:
    """For each length with more words than a task should hold, a tree of a bounded sample."""
    sizes = {r["size"]: r["count"] for r in words.groupBy("size").count().where(F.col("count") > task_words).collect()}
    if not sizes:
        return {}
    every = -(-sum(sizes.values()) // SAMPLE)
    sample = words.where(F.col("size").isin(list(sizes)) & (F.pmod(F.xxhash64("word"), F.lit(every)) == 0)).select("word", "size").toPandas()
    trees = {}
    for size, part in sample.groupby("size"):
        few = max(min(SAMPLED, task_words), len(part) * task_words // sizes[size])
        tree = Tree(letter_counts(codes(part["word"].tolist())), few)
        tree.members = []
        trees[int(size)] = tree
    return trees


def near_words(words: DataFrame, task_words: int = TASK_WORDS) -> DataFrame:
    """All pairs of ``words`` (word, n, size) one edit apart: ``word``, ``n``, ``other`` and ``other_n``, each pair once."""
    trees = _upper_trees(words, task_words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row (size, box) where a word is held, and one for each other box that may hold near words."""
        for batch in batches:
            lengths, all_words = batch.column("size").to_numpy(), np.array(batch.column("word").to_pylist(), dtype=object)
            out = []
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                counts = letter_counts(codes(all_words[rows].tolist()))
                home = np.zeros(len(rows), np.int64)
                if tree := trees.get(int(size)):
                    for box, at in tree.near(counts, 0):
                        home[at] = box
                    # Of two boxes, the words of the first visit the second.
                    out += [(rows[at[home[at] < box]], size, box, False) for box, at in tree.near(counts, 2)]
                out += [(rows[home == box], size, box, True) for box in np.unique(home)]
                longer = trees.get(int(size) + 1)
                out += [(rows[at], size + 1, box, False) for box, at in longer.near(counts, 1)] if longer else [(rows, size + 1, 0, False)]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.concatenate([np.full(len(rows), part[k]) for rows, *part in out])) for k in range(3)),
                     *(batch.column(c).take(pa.array(np.concatenate([rows for rows, *_ in out]))) for c in ("word", "n"))],
                    schema=pa.schema([("at_size", pa.int64()), ("box", pa.int64()), ("held", pa.bool_()), ("word", pa.string()), ("n", pa.int64())]))

    def search(group: pa.Table) -> pa.Table:
        names, n = np.array(group.column("word").to_pylist(), dtype=object), group.column("n").to_numpy()
        held, size = group.column("held").to_numpy(), group.column("at_size")[0].as_py()
        length = np.char.str_len(names.astype(str)) if len(names) else np.zeros(0, int)
        members = np.flatnonzero(held)
        found = [(np.zeros(0, np.int64),) * 2]
        if len(members):
            others = codes(names[members].tolist())
            for visitors, inside in ((members, True), (np.flatnonzero(~held & (length == size)), False), (np.flatnonzero(length < size), False)):
                if len(visitors):
                    found += [(visitors[i], members[j]) if not inside else (visitors[i[i < j]], members[j[i < j]]) for i, j in near_pairs(codes(names[visitors].tolist()), others)]
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"word": pa.array(names[a], pa.string()), "n": n[a], "other": pa.array(names[b], pa.string()), "other_n": n[b]})

    dealt = words.select("word", "n", "size").mapInArrow(deal, "at_size long, box long, held boolean, word string, n long")
    return dealt.groupBy("at_size", "box").applyInArrow(search, "word string, n long, other string, other_n long")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, lead: int = 5, task_words: int = TASK_WORDS) -> DataFrame:
    """Every frequent word with the spelling that it varies.

    Words are runs of Latin letters (A-Z as a-z) of at least ``least_length`` letters
    that occur at least ``least_count`` times in the texts of ``docs``; null texts have none.
    Returns ``word``; ``form``, the most frequent word one edit away (ties: the first in
    code-point order), if it occurs at least ``lead`` times as often, else null; ``root``, the
    last word reached by following forms, which may be the word itself; ``n``, its
    occurrences; ``n_near``, the number of words one edit away; ``form_n``.
    """
    words = cut_lineage(word_counts(docs).where((F.col("n") >= least_count) & (F.length("word") >= least_length)).withColumn("size", F.length("word").cast("bigint")))
    pairs = near_words(words, task_words)
    both = pairs.select(F.inline(F.array(F.struct("word", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best"))
    led = -F.col("best.less") >= F.col("n") * lead
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(led, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(led, -F.col("best.less")).alias("form_n")))

    # Counts grow by ``lead`` with each step, so a path is short; each join doubles the steps taken.
    most = found.agg(F.max("n").alias("n")).first().n or 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2.0, math.log(most, lead))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
