"""Sets of word shingles of texts, described for similarity search and rebuilt whole for verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import similar_sets as S
from blotter.llm.tokens import distinct_per_text, mix, shingles, slices, words

SPREAD = 128  # least number of hash buckets whose token counts describe a set
TOKENS_A_BUCKET = 8  # at most, so that large sets are told apart as well as small ones


def spread_sizes(n: np.ndarray) -> np.ndarray:
    """Number of hash buckets, a power of two, for sets of ``n`` tokens."""
    return 2 ** np.ceil(np.log2(np.maximum(n / TOKENS_A_BUCKET, SPREAD))).astype(np.int64)


def rarity(texts: DataFrame, width: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(S.RARITY_BUCKETS, np.int64)
        for batch in slices(batches):
            runs = shingles(*words(batch.column("text")), width)[0]
            total += np.bincount((runs >> np.uint64(48)).astype(np.int64), minlength=S.RARITY_BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "count"])

    # At most one row for each bucket reaches the driver.
    return S.rarity_levels(texts.select("text").mapInArrow(count, "bucket bigint, count bigint").groupBy("bucket").agg(F.sum("count").alias("count")).toPandas())


def _sets(batch: pa.RecordBatch, width: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text, rarest first, and the n + 1 offsets of the texts."""
    runs, text = shingles(*words(batch.column("text")), width)
    level = levels[(runs >> np.uint64(48)).astype(np.int64)].astype(np.uint64)
    tokens, text = distinct_per_text((level << np.uint64(S.HASH_BITS)) | (runs >> np.uint64(64 - S.HASH_BITS)), text)
    return tokens, np.searchsorted(text, np.arange(batch.num_rows + 1))


def sign_single_shingles(signs: np.ndarray, texts: pa.Array, n: np.ndarray, width: int) -> None:
    """Put a 128-bit digest of the words into ``signs`` (2 by texts) for sets of one shingle, where one short hash would decide alone."""
    for i in np.flatnonzero(n == 1):
        first = b" ".join(texts[i].as_buffer().to_pybytes().lower().split()[:width])
        signs[:, i] = np.frombuffer(hashlib.blake2b(first, digest_size=16).digest(), np.int64)


def described(texts: DataFrame, width: int, percent: int, levels: np.ndarray, parities: int) -> DataFrame:
    """The set of each row of ``texts`` (id, text): size, two signatures, parities, spread over hash buckets, prefix."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, offsets = _sets(batch, width, levels)
            n = np.diff(offsets)
            text = np.repeat(np.arange(len(n)), n)
            signs = []
            for salt in (0, 0x5DEECE66D):
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens.astype(np.uint64) ^ np.uint64(salt)))])
                signs.append((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64))
            signs = np.array(signs)
            sign_single_shingles(signs, batch.column("text"), n, width)
            odd = (np.bincount(text * (64 * parities) + tokens % (64 * parities), minlength=len(n) * 64 * parities) & 1).astype(np.uint8)
            bits = np.packbits(odd.reshape(-1, 64 * parities), axis=1).view(np.int64)
            buckets = spread_sizes(n)
            starts = np.concatenate([[0], np.cumsum(buckets)])
            spread = np.bincount(starts[text] + (tokens >> 8) % buckets[text], minlength=starts[-1]).astype(np.int32)
            # n - ceil(n * percent / 100) + 1; smaller sets can't be similar and yet different, so their signature is enough.
            length = np.where(n * (100 - percent) >= percent, n + (-n * percent // 100) + 1, 0)
            inside = np.arange(len(tokens)) - offsets[text] < length[text]
            cuts = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n), *map(pa.array, signs), *(pa.array(np.ascontiguousarray(b)) for b in bits.T),
                 pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(spread)),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(tokens[inside]))],
                ["id", "n", "s0", "s1", *(f"b{i}" for i in range(parities)), "spread", "prefix"])

    longs = ", ".join(f"{c} bigint" for c in ("n", "s0", "s1", *(f"b{i}" for i in range(parities))))
    return texts.select("id", "text").mapInArrow(describe, f"id {texts.schema['id'].dataType.simpleString()}, {longs}, spread array<int>, prefix array<bigint>")


def whole_sets(texts: DataFrame, width: int, levels: np.ndarray) -> DataFrame:
    """``id`` and ``tokens`` of each row of ``texts``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, offsets = _sets(batch, width, levels)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tokens))], ["id", "tokens"])

    return texts.select("id", "text").mapInArrow(cut, f"id {texts.schema['id'].dataType.simpleString()}, tokens array<bigint>")
