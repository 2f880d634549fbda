"""Recognise licence texts by the digest of their canonical form.

The canonical form has neither case nor punctuation, leaves out copyright lines and
writes equivalent spellings one way.  A licence matches as an entire text, alone in
its document or whole within it from the beginning of a line; a changed word is no match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.license_texts import EQUIVALENT_WORDS, LICENSE_TEXTS
from blotter.llm.tokens import PUNCTUATION, hash_words, slices, text_buffer, word_bounds, words


def _hashes(texts: Iterable[str]) -> np.ndarray:
    return words(pa.array(list(texts), pa.string()), PUNCTUATION)[0]


_variants = _hashes(v for v, _ in EQUIVALENT_WORDS)
_order = np.argsort(_variants)
_VARIANTS, _CANONICAL = _variants[_order], _hashes(c for _, c in EQUIVALENT_WORDS)[_order]
_COPYRIGHT = _hashes(["copyright"])[0]
_SIGNS = _hashes(["©", "c"])
_DIGIT_OR_YEAR = np.arange(48, 58)


def canonical(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of the canonical texts, the n + 1 offsets of each text, and which words begin a line.

    A copyright line begins with "copyright", the sign, or "(c)" and a year.  Within a
    paragraph "copyright" must also have a year or a sign after it, or such a line before
    it: in a long licence other lines begin with that word, depending on their width.
    """
    raw, offsets = text_buffer(texts)
    starts, ends = word_bounds(raw, offsets, PUNCTUATION)
    hashes = hash_words(raw, starts, ends)
    breaks = np.flatnonzero(raw == 10)
    line = np.searchsorted(breaks, starts) + 2 * np.searchsorted(offsets[1:-1], starts, side="right")
    down = np.full(len(starts), 2)  # lines down from the word before; 2 and more: a new paragraph or text
    down[1:] = np.diff(line)
    first = down > 0
    year, sign = np.zeros(len(starts), bool), np.isin(hashes, _SIGNS)
    year[:-1] = np.isin(raw[starts[1:]], _DIGIT_OR_YEAR) & ~first[1:]
    signed = year.copy()
    signed[:-1] |= sign[1:] & ~first[1:]
    word = hashes == _COPYRIGHT
    word[word] = raw[np.maximum(starts[word] - 1, 0)] != 34  # after a quotation mark it is being defined
    named = word[first]
    notice = ((hashes == _SIGNS[0]) | ((hashes == _SIGNS[1]) & year) | (word & signed))[first]
    follows = down[first] > 1
    follows[1:] |= (named | notice)[:-1]
    notice |= named & follows
    keep = ~notice[np.cumsum(first) - 1] if len(starts) else first
    at = np.minimum(np.searchsorted(_VARIANTS, hashes), len(_VARIANTS) - 1)
    hashes = np.where(_VARIANTS[at] == hashes, _CANONICAL[at], hashes)
    return hashes[keep], np.searchsorted(starts[keep], offsets), first[keep]


def digest(hashes: np.ndarray) -> str:
    return hashlib.sha256(hashes.astype("<u8").tobytes()).hexdigest()


def known_digests(licenses: Iterable[tuple[str, str]] = LICENSE_TEXTS) -> list[tuple[str, int, int, str]]:
    """(digest, number of words, first word, licence) of every licence text that has words."""
    out = []
    for name, text in licenses:
        hashes = canonical(pa.array([text], pa.string()))[0]
        if len(hashes):
            out.append((digest(hashes), len(hashes), int(hashes[0]), name))
    return out


def scan_licenses(docs: DataFrame, licenses: Iterable[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """Every document's canonical digest and the licences in it.

    Returns ``doc_id``, ``digest`` (of the entire text), ``whole_license`` (the licence
    that the entire text is, else null) and ``licenses``, the distinct names of all
    whole licence texts in the document, sorted.  ``licenses`` is a list of names and
    texts that someone maintains, so it travels with the tasks.  Null and empty texts
    have the digest of nothing and no licence.
    """
    known = known_digests(licenses)
    names = {d: name for d, _, _, name in known}
    by_start: dict[int, set[int]] = {}
    for _, n, start, _ in known:
        by_start.setdefault(start, set()).add(n)
    begins = np.sort(np.array(list(by_start), np.uint64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, offsets, first = canonical(batch.column("text"))
            found: list[set[str]] = [set() for _ in range(batch.num_rows)]
            for at in np.flatnonzero(first & np.isin(hashes, begins)):
                doc = int(np.searchsorted(offsets, at, side="right")) - 1
                for n in by_start[int(hashes[at])]:
                    if at + n <= offsets[doc + 1] and (name := names.get(digest(hashes[at:at + n]))):
                        found[doc].add(name)
            digests = [digest(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(digests, pa.string()), pa.array([names.get(d) for d in digests], pa.string()),
                pa.array([sorted(x) for x in found], pa.list_(pa.string()))], ["doc_id", "digest", "whole_license", "licenses"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(scan, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, digest string, whole_license string, licenses array<string>")
