"""Groups of near-duplicate documents: connected components of exact shingle-set similarity.

Set relations save most of the work.  Documents with equal sets are one set from
the start.  Index lists hold only sets that share a rare token, and sizes and
positions skip what cannot match.  A set that is linked to a similar one takes over
that one's group as its answer, so afterwards only sets of different groups are
compared, and a large group of near copies never yields all its pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import similar_sets as S
from blotter.llm.text_sets import described, rarity, whole_sets
from blotter.operators.dbscan import connected_components
from blotter.session import cut_lineage

WIDTH = 5
PERCENT = 80
PARITIES = 4


def _whole_sets(texts: DataFrame, pairs: DataFrame, width: int, levels: np.ndarray) -> DataFrame:
    return whole_sets(S.rows_with(texts, pairs.select(F.explode(F.array("id", "other")).alias("id")), "id"), width, levels)


def _groups(edges: DataFrame) -> DataFrame:
    """``id`` and ``label``, the smallest id of its component, of every end of an edge."""
    ends = edges.select(F.explode(F.array("id", "other")).alias("v")).distinct()
    return connected_components(ends, edges.select(F.col("id").alias("src"), F.col("other").alias("dst"))).select(F.col("v").alias("id"), "label")


def near_duplicate_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if 100 * intersection >= ``percent`` * union of their
    sets of ``width``-word shingles (words by ASCII white space, A-Z as a-z; a shorter
    text is one shingle).  ``component_id`` is the smallest ``doc_id`` reachable by links.
    Null, empty and blank texts have no shingles and are linked with nothing.  Every
    input row gives one row; ``doc_id`` is a whole number and not null.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    levels = rarity(texts, width)
    rows = cut_lineage(described(texts, width, percent, levels, PARITIES))
    kept = [*(f"b{i}" for i in range(PARITIES)), "prefix"]
    sets = cut_lineage(rows.where("n > 0").groupBy("s0", "s1", "n").agg(F.min("id").alias("id"), *(F.any_value(c).alias(c) for c in kept)))
    lists = cut_lineage(S.token_lists(sets))

    likely = cut_lineage(S.close_spreads(S.neighbour_pairs(lists, percent), rows, percent))
    first = _groups(cut_lineage(S.similar(likely, _whole_sets(texts, likely, width, levels), percent)))
    first = cut_lineage(first)
    grouped = cut_lineage(lists.join(first, "id", "left").withColumn("label", F.coalesce("label", "id")))
    open_pairs = cut_lineage(S.close_spreads(S.list_pairs(grouped, grouped, percent, F.col("x.label") < F.col("y.label")), rows, percent))
    links = S.similar(open_pairs, _whole_sets(texts, open_pairs, width, levels), percent)

    # Links between groups join whole groups.
    label = {k: first.select(F.col("id").alias(k), F.col("label").alias(f"{k}_label")) for k in ("id", "other")}
    between = links.join(label["id"], "id", "left").join(label["other"], "other", "left").select(
        F.coalesce("id_label", "id").alias("id"), F.coalesce("other_label", "other").alias("other")).distinct()
    second = _groups(cut_lineage(between)).select(F.col("id").alias("label"), F.col("label").alias("joined"))
    answers = sets.select("s0", "s1", "n", "id").join(first, "id", "left").withColumn("label", F.coalesce("label", "id")).join(second, "label", "left").select(
        "s0", "s1", "n", F.coalesce("joined", "label").alias("component_id"))
    return rows.select(F.col("id").alias("doc_id"), "n", "s0", "s1").join(answers, ["s0", "s1", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
