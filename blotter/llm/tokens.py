"""Words of a batch of texts as 64-bit hashes, computed on the Arrow buffers without Python strings.

Every operator that compares or counts words inside tasks uses these helpers, so
a batch costs a few array passes however many words it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW = 1 << 15  # bytes hashed at a time; longer only for a single longer word
BATCH_BYTES = 4 << 20  # text bytes that a task works on at a time; a longer text is a batch of its own
BATCH_TEXTS = 1 << 12

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_HASH = _BYTE_VALUE[LOWER]  # A-Z count as a-z

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything but ASCII letters and digits and the bytes of non-ASCII characters.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of ``column`` (or one row) and ``BATCH_TEXTS`` rows."""
    for batch in batches:
        offsets = text_buffer(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            end = min(at + BATCH_TEXTS, max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1))
            yield batch.slice(at, end - at)
            at = end


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array without nulls, and the n + 1 offsets of its texts."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def word_bounds(raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never reaches over the end of its text."""
    inside = ~separators[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) <= n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each word: a polynomial over its lower-cased bytes, from running sums."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, base + WINDOW, side="right")))
        size = int(ends[end - 1] - base)
        up, down = _power_table(max(size, WINDOW))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_HASH[raw[base:base + size]] * up[:size], out=sums[1:])
        s, e = starts[at:end] - base, ends[at:end] - base
        out[at:end] = (sums[e] - sums[s]) * down[s]
        at = end
    return mix(out)


def words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the n + 1 offsets of each text's words."""
    raw, offsets = text_buffer(texts)
    starts, ends = word_bounds(raw, offsets, separators)
    return hash_words(raw, starts, ends), np.searchsorted(starts, offsets)


_ORDER = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingles(hashes: np.ndarray, offsets: np.ndarray, n: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within each text, and the text that each belongs to.

    A text of fewer words gives one run, its whole sequence, or none if
    ``whole_if_short`` is off.  Equal runs have equal hashes, whichever ``n`` found them.
    """
    counts = np.diff(offsets)
    runs = np.maximum(counts - n + 1, 0)
    text_of = np.repeat(np.arange(len(counts)), runs)
    size = np.full(len(text_of), n)
    first = np.repeat(offsets[:-1] - np.cumsum(runs) + runs, runs) + np.arange(len(text_of))
    short = np.flatnonzero((counts > 0) & (counts < n)) if whole_if_short else np.zeros(0, np.int64)
    if len(short):
        text_of, size, first = (np.concatenate(x) for x in ((text_of, short), (size, counts[short]), (first, offsets[short])))
        order = np.argsort(text_of, kind="stable")
        text_of, size, first = text_of[order], size[order], first[order]
    out = size.astype(np.uint64) * _ORDER[63]
    for k in range(n):
        if len(short):
            has = np.flatnonzero(size > k)
            out[has] += hashes[first[has] + k] * _ORDER[k]
        else:
            out += hashes[first + k] * _ORDER[k]
    return mix(out), text_of


SET_BITS = 52


def set_tokens(hashes: np.ndarray) -> np.ndarray:
    """Hashes cut to the width that ``distinct_per_text`` takes."""
    return hashes >> np.uint64(64 - SET_BITS)


def distinct_per_text(tokens: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different tokens of each text, ascending within the text, and the text of each.

    Text number and token share one 64-bit key, so a single plain sort does it.
    """
    key = (text_of.astype(np.uint64) << np.uint64(SET_BITS)) | tokens
    key.sort()
    keep = np.ones(len(key), bool)
    keep[1:] = key[1:] != key[:-1]
    key = key[keep]
    return (key & np.uint64((1 << SET_BITS) - 1)).astype(np.int64), (key >> np.uint64(SET_BITS)).astype(np.int64)
