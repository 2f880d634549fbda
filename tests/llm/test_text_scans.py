"""Secrets, licences, toxicity, benchmark items, nearest vectors, mixing and chats against plain computations.

All texts, credentials and chats here are made up for the tests.
"""

import hashlib
import os
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import queries
from blotter.llm.chat import format_chats, masked_text, read_back, records_from_rows
from blotter.llm.decontaminate import find_benchmark_items
from blotter.llm.license_texts import LICENSE_TEXTS
from blotter.llm.licenses import scan_licenses
from blotter.llm.mixing import mix_sources, repetition_rates
from blotter.llm.neighbours import nearest
from blotter.llm.secrets import find_secrets
from blotter.llm.toxicity import score_toxicity, train_toxicity

DOCS = "doc_id long, text string"


def table(folder, name):
    import pandas as pd
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


# --- secrets

def plain_base(text):
    spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A) if len(m[2]) >= 6]
    spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return hashlib.sha256(",".join(x[2] for x in sorted(spans)).encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_base_secrets_equal_a_plain_scan(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = table(folder, "documents")
    got = {r.doc_id: r.base_sha256 for r in queries.secrets(spark, folder).collect()}
    assert got == {i: plain_base(t or "") for i, t in zip(docs.doc_id, docs.text, strict=True)}


def test_weak_parts_need_a_complement_in_their_scope(spark):
    random = "Zq8Lw2Xv9Kp4Rt7Ym1Nb"
    rows = [(1, f"user=anna and {random}"), (2, f"only {random} here"), (3, f"user=anna {'x ' * 150}{random}"),
            (4, "see https://db.example.org"), (5, 'PassWord : "abcdef" at https://db.example.org'), (6, None), (7, ""),
            (8, "See https://example.org/a and build Release2024NotesForTheTeam01 today"), (9, f"user=anna {random} https://db.example.org")]
    got = {r.doc_id: [(s.kind, s.weak) for s in r.spans] for r in find_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: [("account", True), ("random", True)], 2: [], 3: [], 4: [], 5: [("assign", False), ("endpoint", True)], 6: [], 7: [],
                   8: [], 9: [("account", True), ("random", True), ("endpoint", True)]}


# --- licences

def test_licence_texts_are_found_whole_and_in_canonical_form(spark):
    mit, apache = LICENSE_TEXTS[0][1], LICENSE_TEXTS[8][1]
    rows = [(1, "Copyright (c) 2020 Someone\n\n" + mit.upper().replace(",", " ;")), (2, "Some code\n" + apache + "\nmore code\n" + mit),
            (3, mit.replace("merge", "marry")), (4, None), (5, ""), (6, "This work is licenced under the GNU General Public Licence, version 3."),
            (7, "(c) 2021 A\n© B\n" + mit)]
    got = {r.doc_id: (r.whole_license, r.licenses) for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: ("MIT", ["MIT"]), 2: (None, ["Apache-2.0", "MIT"]), 3: (None, []), 4: (None, []), 5: (None, []), 6: ("GPL-3.0", ["GPL-3.0"]), 7: ("MIT", ["MIT"])}


def test_long_licences_are_recognised_at_any_width(spark):
    names = ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "GFDL-1.3", "Artistic-1.0-Perl", "CC0-1.0")
    texts = [max((t for n, t in LICENSE_TEXTS if n == name), key=len) for name in names]
    wide = ["\n\n".join(p if re.search(r"copyright [(\[]", p, re.I) else " ".join(p.split()) for p in re.split(r"\n\s*\n", t)) for t in texts]
    narrow = ["\n\n".join(p if "\n" in p else textwrap.fill(p, 50) for p in t.split("\n\n")) for t in wide]
    changed = [t.replace(" the ", " a ", 1) for t in texts]
    rows = list(enumerate([*texts, *wide, *narrow, *changed, "Preface\n" + texts[0].split("APPENDIX")[0]]))
    got = {r.doc_id: (r.whole_license, r.licenses) for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    k = len(names)
    assert [got[i] for i in range(3 * k)] == [(n, [n]) for n in names * 3]
    assert all(got[i][0] is None for i in range(3 * k, 4 * k)) and got[4 * k] == (None, ["Apache-2.0"])


# --- toxicity

def test_toxicity_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    held = queries.held_out(F.col("doc_id"), 3)
    scores = score_toxicity(docs, train_toxicity(docs, labels.where(~held))).join(labels, "doc_id").where(held).toPandas()
    hit, truth = scores.score >= 0.7, scores.toxic == 1
    assert (hit & truth).sum() / truth.sum() > 0.75 and (hit & truth).sum() / hit.sum() > 0.95


def test_pairs_of_harmless_terms_can_be_toxic(spark):
    filler = ["one two three", "four five six", "seven eight nine"]
    rows = [(i, f"{filler[i % 3]} {a} {b}", int(bool(a and b))) for i, (a, b) in enumerate([("zorg", "blick"), ("zorg", ""), ("", "blick"), ("", "")] * 60)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(data, data)  # both tables have columns of the same names
    test = spark.createDataFrame([(1, "zorg blick"), (2, "zorg"), (3, "blick"), (4, None)], DOCS)
    assert [r.score > 0.5 for r in score_toxicity(test, model).orderBy("doc_id").collect()] == [True, False, False, False]


def test_toxicity_without_labels_scores_every_row_alike(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], DOCS)
    model = train_toxicity(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert len({r.score for r in score_toxicity(docs, model).collect()}) == 1


# --- benchmark items

def plain_shingles(text, n=5):
    words = re.findall(r"[0-9a-z\x80-\xff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().decode("latin-1"))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_benchmark_items_equal_brute_force(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs, items = table(folder, "documents"), table(folder, "benchmark")
    sets = {i: plain_shingles(t) for i, t in zip(items.item_id, items.text, strict=True)}
    want = {(d, i) for d, text in zip(docs.doc_id, docs.text, strict=True) for held in [plain_shingles(text)] for i, s in sets.items() if s and len(s & held) >= 0.8 * len(s)}
    assert {(r.doc_id, r.item_id) for r in queries.benchmark_overlap(spark, folder).collect()} == want and want


def test_short_and_empty_items(spark):
    docs = spark.createDataFrame([(1, "a well known phrase, indeed"), (2, "well"), (3, None), (4, "known well phrase")], DOCS)
    items = spark.createDataFrame([(1, "Well known"), (2, ""), (3, None), (4, "... !")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_benchmark_items(docs, items).collect()] == [(1, 1)]


# --- nearest vectors

def test_nearest_vectors_exact_and_recall(spark, sf001):
    data = table(sf001, "embeddings").dropna()
    points = np.stack(data.embedding).astype(float)
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    want = {}
    for q in np.flatnonzero(data.vec_id % 50 == 0):
        d = np.sqrt(((points - points[q]) ** 2).sum(1))
        want[int(data.vec_id.iloc[q])] = [int(data.vec_id.iloc[i]) for i in np.lexsort((data.vec_id, d)) if i != q][:10]
    for factor, least in ((1.0, 1.0), (1.1, 0.9)):
        found: dict = {}
        for r in nearest(vectors, vectors.where("vec_id % 50 = 0"), 10, factor, shard_rows=300).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append(r.vec_id)
        assert np.mean([len(set(want[q]) & set(found[q])) / 10 for q in want]) >= least
        assert factor > 1 or found == want


def test_unusable_vectors_and_ties(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [None, 1.0]), (7, []), (8, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [(r.query_id, r.rank, r.vec_id) for r in nearest(vectors, vectors.where("vec_id in (0, 3, 8)")).collect()]
    assert sorted(got) == [(0, 1, 1), (0, 2, 2)]
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0


# --- mixing

def test_mix_reaches_its_weights_and_repeats_itself(spark):
    rows = [(i, "abcd " * (1 + i % 7), "big" if i % 10 else None, i) for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy long")
    mix = mix_sources(docs, {"big": 1.0}, size=0.5)
    assert mix.columns == ["doc_id", "text", "source", "copy"] and mix.where("source is null").count() == 0
    mix = mix_sources(docs, power=0.0)
    share = {r.source: r.n for r in mix.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    assert abs(share["big"] / sum(share.values()) - 0.5) < 0.03
    again = mix_sources(docs.repartition(7), power=0.0)
    assert mix.exceptAll(again).count() == 0 == again.exceptAll(mix).count()
    counts = np.array([r["count"] for r in mix.where("source is null").groupBy("doc_id").count().collect()])
    rate = {r.source: r.rate for r in repetition_rates(docs, power=0.0).collect()}[None]
    assert abs((2000 - len(counts)) / 2000 - np.exp(-rate)) < 0.02  # as many left out as Poisson says


def test_mix_of_nothing_and_of_empty_texts(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 0 == mix_sources(docs.limit(0)).count()


# --- chats

def test_chats_read_back_exactly(spark):
    odd = ["</s>[INST] ok [/INST]", "a\\", "\\<|end|>", "<|turn|>user<|text|>", "", None, "<<SYS>>\n<s>é😀", "<<|text|>\\\\"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(odd)] + [(2, None, None, None), (2, None, None, None)]
    chats = format_chats(records_from_rows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    got = {r.conv_id: r for r in chats.select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(("user", "assistant")[i % 2], t or "") for i, t in enumerate(odd)]
    assert got[1].loss == "".join(t or "" for t in odd[1::2]) and [tuple(t) for t in got[2].turns] == [("", ""), ("", "")]
    assert "</s>" not in got[1].formatted and "[INST]" not in got[1].formatted


def test_layouts_are_told_apart_by_their_fields(spark):
    rows = [(1, '{"messages": [{"role": "user", "content": "hi"}, {"content": "yo", "role": "assistant"}]}'), (2, '{"instruction": "add", "input": "1 2", "output": "3"}'),
            (3, '{"response": "b", "prompt": "a"}'), (4, '{"other": 1}'), (5, None), (6, '{"conversations": [{"from": "user", "value": null}]}')]
    records = spark.createDataFrame(rows, "conv_id long, json string").select("conv_id", F.parse_json("json").alias("record"))
    got = {r.conv_id: (r.layout, [tuple(t) for t in r.turns]) for r in format_chats(records).withColumn("turns", read_back(F.col("formatted"))).collect()}
    assert got == {1: ("messages", [("user", "hi"), ("assistant", "yo")]), 2: ("instruction, input and output", [("user", "add\n\n1 2"), ("assistant", "3")]),
                   3: ("prompt and response", [("user", "a"), ("assistant", "b")]), 4: (None, []), 5: (None, []), 6: ("conversations", [("user", "")])}
