"""Find benchmark items inside documents of any length.

MinHash containment search: an item's sketch is its lowest shingle hashes.  A
document that holds the demanded part of an item lacks too few shingles to miss
the whole sketch, if the sketch is longer than what may be lacking.  Items are
partitioned by size and each size class has its own sketch length, so no item in
a document is missed and short items keep short sketches.  Candidates are then
verified by exact shingle containment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tokens import PUNCTUATION, distinct_per_text, set_tokens, shingles, slices, words
from blotter.session import cut_lineage

WIDTH = 5
CONTAINMENT = 0.8
FILTER_BITS = 25  # size of the bitmap that each task gets, whatever the size of the benchmark: 4 MB
CLASS_GROWTH = 1.5


def sketch_length(n: int, containment: float) -> int:
    """Lowest hashes that an item of ``n`` shingles needs, by the largest size of its class."""
    largest = math.ceil(CLASS_GROWTH ** math.ceil(math.log(n, CLASS_GROWTH) - 1e-9))
    return min(n, largest - math.ceil(containment * largest - 1e-9) + 1)


def item_shingles(benchmark: DataFrame, width: int, containment: float) -> DataFrame:
    """A row per item and distinct shingle: item_id, n, words in the shingle, token, and whether the sketch holds it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, offsets = words(batch.column("text"), PUNCTUATION)
            runs, item = shingles(hashes, offsets, width)
            tokens, item = distinct_per_text(set_tokens(runs), item)
            n = np.bincount(item, minlength=batch.num_rows)
            rank = np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)  # tokens ascend within an item
            sketch = np.array([sketch_length(int(x), containment) if x else 0 for x in n])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(item)), pa.array(n[item].astype(np.int64)),
                 pa.array(np.minimum(np.diff(offsets)[item], width).astype(np.int32)), pa.array(tokens), pa.array(rank < sketch[item])],
                ["item_id", "n", "width", "token", "in_sketch"])

    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    return items.mapInArrow(cut, f"item_id {items.schema['item_id'].dataType.simpleString()}, n bigint, width int, token bigint, in_sketch boolean")


def _bitmap(tokens: DataFrame) -> np.ndarray:
    """Bits set for the tokens' low bits; at most 2**FILTER_BITS of them reach the driver, 64 to a row."""
    low = F.col("token").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = tokens.select(F.shiftright(low, 6).alias("at"), F.expr("shiftleft(1L, CAST(token & 63 AS INT))").alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``containment``.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` of the item, ``n_found`` and
    ``containment``.  Shingles are runs of ``width`` words without regard to ASCII
    case and punctuation; an item of fewer words is one shingle.  Items and documents
    without words match nothing.  Items with equal text are all reported; rows with
    equal ids count as one.
    """
    items = cut_lineage(item_shingles(benchmark, width, containment))
    widths = sorted(r["width"] for r in items.select("width").distinct().collect())  # at most ``width`` values
    every, sketch = _bitmap(items), _bitmap(items.where("in_sketch"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def held(bitmap, tokens):
            low = tokens & ((1 << FILTER_BITS) - 1)
            return (bitmap[low >> 6] >> (low & 63).astype(np.uint64)) & np.uint64(1) > 0

        for batch in slices(batches):
            hashes, offsets = words(batch.column("text"), PUNCTUATION)
            for w in widths:
                runs, doc = shingles(hashes, offsets, w, whole_if_short=False)
                tokens = set_tokens(runs)
                hit = held(every, tokens.astype(np.int64))
                tokens, doc = distinct_per_text(tokens[hit], doc[hit])
                candidate = np.zeros(batch.num_rows, bool)
                candidate[doc[held(sketch, tokens)]] = True
                keep = candidate[doc]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc[keep])), pa.array(tokens[keep])], ["doc_id", "token"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hits = texts.mapInArrow(scan, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, token bigint")
    found = hits.join(items, "token").groupBy("doc_id", "item_id", "n").agg(
        F.count_distinct("token").alias("n_found"), F.max("in_sketch").alias("candidate"))
    return found.where(F.col("candidate") & (F.col("n_found") >= F.ceil(F.col("n") * F.lit(containment) - 1e-9))).select(
        "doc_id", "item_id", F.col("n").alias("n_shingles"), "n_found", (F.col("n_found") / F.col("n")).alias("containment"))
