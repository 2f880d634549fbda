"""Remove lines that repeat or nearly repeat an earlier line of any document.

An exact set-similarity join: a line is the set of its word shingles, ordered by
rarity; lines meet under their rarest shingles, size, position and parity filters
thin out the pairs, and the whole sets verify the rest.  All of it is DataFrame
functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import similar_sets as S
from blotter.session import cut_lineage

WIDTH = 5
PERCENT = 80
PARITIES = 4  # a power of two
WORD_BUCKETS = 1 << 14
EARLIER = 8  # tokens by which list rows tell that their sets have met before


def document_lines(docs: DataFrame) -> DataFrame:
    """``id`` (doc_id, line_no from 0) and ``text`` of all lines that aren't blank."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
    return lines.where(F.col("text").rlike(r"\S")).select(F.struct("doc_id", "line_no").alias("id"), "text")


def line_words(lines: DataFrame) -> DataFrame:
    """``id`` and ``words`` in lower case."""
    plain = F.replace(F.replace(F.lower("text"), F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    plain = F.when(F.contains(plain, F.lit("  ")), F.regexp_replace(plain, " +", " ")).otherwise(plain)
    return lines.select("id", F.split(F.trim(plain), " ").alias("words"))


def signed(words: DataFrame) -> DataFrame:
    """``id`` and the signature ``s0`` and ``s1`` of each line's words."""
    return words.select("id", F.xxhash64("words").alias("s0"), F.xxhash64(F.lit(1), "words").alias("s1"))


def rarity(lines: DataFrame) -> np.ndarray:
    """Rarity level of each hash bucket of words, from all lines; at most a row for each bucket reaches the driver."""
    # The outer form: for the other Spark adds a filter that splits all lines once more.
    words = line_words(lines).select(F.explode_outer("words").alias("word"))
    counts = words.groupBy(_bucket(F.xxhash64("word")).alias("bucket")).count().toPandas()
    return S.rarity_levels(counts, WORD_BUCKETS)


def _bucket(word: Column) -> Column:
    return F.shiftrightunsigned(word, 64 - WORD_BUCKETS.bit_length() + 1).cast("int")


def line_sets(lines: DataFrame, width: int, levels: np.ndarray) -> DataFrame:
    """``id``, signature ``s0`` and ``s1`` of its words, and ``tokens`` of every line: its distinct shingles, rarest first.

    A shingle is a run of ``width`` words, and a shorter line is one.  It counts as
    rare if its first word is: that takes far fewer counts than the shingles themselves, and
    any order that all lines share finds the same pairs.
    """
    table = F.split(F.lit(",".join(map(str, levels))), ",").cast("array<bigint>")
    hashes = line_words(lines).select("id", F.xxhash64("words").alias("s0"), F.xxhash64(F.lit(1), "words").alias("s1"), F.transform("words", lambda word: F.xxhash64(word)).alias("words"))

    def token(word: Column, i: Column) -> Column:
        run = F.xxhash64(word, *(F.get("words", i + k) for k in range(1, width)))  # a hash skips the nulls past the end
        rare = F.shiftleft(F.get(table, _bucket(word)), S.HASH_BITS)
        return F.coalesce(rare.bitwiseOR(F.shiftrightunsigned(run, 64 - S.HASH_BITS)), F.lit(0))  # never null, which lets Spark sort plain numbers

    runs = F.slice(F.transform("words", token), 1, F.greatest(F.size("words") - width + 1, F.lit(1)))
    return hashes.select("id", "s0", "s1", F.sort_array(F.array_distinct(runs)).alias("tokens"))


def described(sets: DataFrame, percent: int) -> DataFrame:
    """Size, signature, parities and prefix of every set; sets too small to be similar and yet different have no prefix."""
    n = F.size("tokens")
    # The last six bits of a token choose a bit, those before them its word.
    parities = [F.expr(f"aggregate(tokens, 0L, (bits, t) -> bits ^ IF((t & {64 * (PARITIES - 1)}) = {64 * i}, shiftleft(1L, CAST(t & 63 AS INT)), 0L))").alias(f"b{i}")
                for i in range(PARITIES)]
    prefix = F.slice("tokens", 1, F.when(n * (100 - percent) >= percent, S.prefix_length(n, percent)).otherwise(0))
    return sets.select("id", n.alias("n"), "s0", "s1", *parities, prefix.alias("prefix"))


def _verified(pairs: DataFrame, firsts: DataFrame, docs: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Similar pairs as ``id``, the set that comes later, ``other`` and ``similarity``; pairs hold signatures."""
    ends = pairs.select(F.col("id").alias("s0")).distinct().union(pairs.select("other").distinct()).distinct()
    sets = cut_lineage(firsts.join(ends, "s0"))
    owners = S.rows_with(docs, sets.select("first.doc_id"), "doc_id")
    lines = document_lines(owners).join(sets.select(F.col("first").alias("id")), "id", "left_semi")
    tokens = line_sets(lines, width, levels).select(F.col("id").alias("first"), "tokens").join(sets, "first")
    found = S.similar(pairs, cut_lineage(tokens.select(F.col("s0").alias("id"), "tokens")), percent)
    first = {k: sets.select(F.col("s0").alias(k), F.col("first").alias(f"{k}_first")) for k in ("id", "other")}
    later = F.col("id_first") > F.col("other_first")
    return found.join(first["id"], "id").join(first["other"], "other").select(
        F.when(later, F.col("id")).otherwise(F.col("other")).alias("id"), F.least("id_first", "other_first").alias("match"), "similarity")


def repeated_lines(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Every line that has an earlier similar line, with the one that it matches.

    Returns ``doc_id``, ``line_no``, ``match_doc_id``, ``match_line_no`` and
    ``similarity``.  Lines are in the order of ``doc_id`` and number.  Two lines are
    similar if 100 * intersection >= ``percent`` * union of their ``width``-word
    shingles; a shorter line is one shingle, so it matches only its copies.  Blank lines
    are never reported.  Null texts have no lines.  ``doc_id`` is unique.
    """
    docs = docs.select("doc_id", "text")
    texts = document_lines(docs)
    levels = rarity(texts)
    lines = described(line_sets(texts, width, levels), percent)
    kept = ["n", *(f"b{i}" for i in range(PARITIES)), "prefix"]
    sets = cut_lineage(lines.groupBy("s0", "s1").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"), *(F.any_value(c).alias(c) for c in kept)).select("s0", "s1", "first.*", "lines", *kept))
    first = F.struct("doc_id", "line_no").alias("first")
    lists = cut_lineage(S.token_lists(sets.select(F.col("s0").alias("id"), "doc_id", "line_no", *kept), EARLIER))
    firsts = cut_lineage(lists.select(F.col("id").alias("s0"), first).distinct())

    # Most near copies are settled by a few comparisons each; only sets without an
    # earlier match yet are then compared with all others that the filters leave.
    likely = cut_lineage(S.neighbour_pairs(lists, percent))
    settled = cut_lineage(_verified(likely, firsts, docs, width, percent, levels).groupBy("id").agg(F.min(F.struct("match", "similarity")).alias("found")))
    probes = S.rows_with(lists, settled, "id", "left_anti")
    rest = cut_lineage(S.list_pairs(probes, lists, percent, F.struct("y.doc_id", "y.line_no") < F.struct("x.doc_id", "x.line_no")))
    more = _verified(rest, firsts, docs, width, percent, levels).groupBy("id").agg(F.min(F.struct("match", "similarity")).alias("found"))
    near = settled.union(more).join(firsts.withColumnRenamed("s0", "id"), "id").select(F.col("first").alias("id"), "found.*")
    # Signatures are cheap to compute again; kept for all lines, they would take a third of the texts' size.
    several = cut_lineage(sets.where("lines > 1").select("s0", "s1", first))
    copies = S.rows_with(signed(line_words(texts)), several, "s0").join(several, ["s0", "s1"]).where("id != first").select("id", F.col("first").alias("match"), F.lit(1.0).alias("similarity"))
    return copies.union(near).select(
        "id.doc_id", "id.line_no", F.col("match.doc_id").alias("match_doc_id"), F.col("match.line_no").alias("match_line_no"), "similarity")


def without_lines(docs: DataFrame, repeated: DataFrame, least_words: int = WIDTH) -> DataFrame:
    """The documents without their repeated lines, short ones such as footers too, same columns.

    A document that loses its last line of at least ``least_words`` words is dropped;
    one that had none stays as it is, for its short lines may repeat by chance.
    """
    def has_text(lines: Column) -> Column:
        return F.exists(lines, lambda line: line.rlike(r"^\s*(\S+\s+){%d}\S" % (least_words - 1)))

    gone = repeated.groupBy(F.col("doc_id").alias("gone_doc_id")).agg(F.collect_set("line_no").alias("gone_lines"))
    row = docs.select(F.struct(*docs.columns).alias("row"))
    joined = row.join(gone, F.col("row.doc_id") == F.col("gone_doc_id"), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("gone_lines", i))
    left = joined.withColumn("kept", F.when(F.col("gone_lines").isNotNull() & has_text(F.split("row.text", "\n")), kept))
    left = left.where(F.col("kept").isNull() | has_text(F.col("kept")))
    return left.select(*(F.coalesce(F.array_join("kept", "\n"), "row.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
