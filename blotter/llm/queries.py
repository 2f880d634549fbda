"""One job for each operator, over the text tables in a folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.decontaminate import find_benchmark_items
from blotter.llm.licenses import scan_licenses
from blotter.llm.lines import repeated_lines
from blotter.llm.markov import score_texts
from blotter.llm.mixing import mix_sources
from blotter.llm.near_duplicates import near_duplicate_groups
from blotter.llm.neighbours import nearest
from blotter.llm.secrets import KINDS, STRONG, find_secrets
from blotter.llm.set_sketches import near_copies
from blotter.llm.toxicity import score_toxicity, train_toxicity
from blotter.sources.tables import read_table

TOXIC = 0.7


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds == 1


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"), 3))
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id"), 3).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed so that large sources weigh less, as long as the input."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans as text, and a digest of the strong ones."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed(of(*STRONG)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, percent=90)


def sketched_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, found by set sketches."""
    return near_copies(read_table(spark, data_dir, "documents"), width=4, percent=80)


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier line of any document, exactly or nearly."""
    return repeated_lines(read_table(spark, data_dir, "documents"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document's text by a model of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held = held_out(F.col("doc_id"), 5)
    return score_texts(docs, docs.where(~held)).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
