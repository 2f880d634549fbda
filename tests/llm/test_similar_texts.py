"""Line dedup, near-duplicate groups and language scores against brute force.  All texts are made up."""

import collections
import math
import os
import random
import re
import zlib

import pandas as pd
import pytest

from blotter.llm import queries
from blotter.llm.lines import repeated_lines, without_lines
from blotter.llm.markov import score_texts
from blotter.llm.near_duplicates import near_duplicate_groups

DOCS = "doc_id long, text string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def shingles(w, n):
    return frozenset(tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset()


def similar(a, b, percent):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def made_up_texts(seed, copies=40):
    """Unrelated texts, exact copies, and near copies with one to many changed words."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(60)]
    base = rng.choices(vocabulary, k=50)
    for i in range(copies):
        changed = list(base)
        for _ in range(i % 6):
            changed[rng.randrange(50)] = rng.choice(vocabulary)
        texts.append(" ".join(changed))
    rng.shuffle(texts)
    return [*texts, None, "", "  \n", texts[0], texts[0].upper()]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_brute_force(spark, seed):
    texts = [*made_up_texts(seed), "celecwrfua", "ixszowgbis"]  # the last two differ, but short hashes of them don't
    sets = [shingles(words(t), 3) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if similar(sets[i], sets[j], 90):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), DOCS), width=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_groups_of_an_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0 == repeated_lines(spark.createDataFrame([], DOCS)).count()


@pytest.mark.parametrize("seed", [3, 4])
def test_repeated_lines_equal_brute_force(spark, seed):
    lines = made_up_texts(seed)
    docs = [(i, None if i == 7 else "\n".join(x or "" for x in lines[i * 5:i * 5 + 5])) for i in range(21)]
    flat = [((i, k), words(line)) for i, text in docs if text is not None for k, line in enumerate(text.split("\n"))]
    sets = [(key, shingles(w, 5)) for key, w in flat]
    want = {key for n, (key, s) in enumerate(sets) if any(similar(s, t, 80) for _, t in sets[:n])}
    found = repeated_lines(spark.createDataFrame(docs, DOCS)).collect()
    assert {(r.doc_id, r.line_no) for r in found} == want and len(found) == len(want)
    by_key = dict(sets)
    assert all((r.match_doc_id, r.match_line_no) < (r.doc_id, r.line_no) and similar(by_key[r.match_doc_id, r.match_line_no], by_key[r.doc_id, r.line_no], 80) for r in found)


def test_lines_are_taken_out_and_empty_documents_dropped(spark):
    long = "one line of more than five words"
    docs = spark.createDataFrame([(1, f"{long}\nshort", 0), (2, f"own words in a second document\n{long}\n", 1), (3, f"{long}\nshort", 2), (4, None, 3), (5, "short", 4)], "doc_id long, text string, row int")
    got = without_lines(docs, repeated_lines(docs))
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == {1: f"{long}\nshort", 2: "own words in a second document\n", 4: None, 5: "short"}


def test_short_lines_repeat_too(spark):
    rows = [(1, "own words in the first document\nAll rights reserved."), (2, "quite other words in the second\n\nall  rights reserved.\n"), (3, "Rights reserved."), (4, "All rights reserved.")]
    docs = spark.createDataFrame(rows, DOCS)
    found = repeated_lines(docs)
    assert {(r.doc_id, r.line_no, r.match_doc_id, r.match_line_no) for r in found.collect()} == {(2, 2, 1, 1), (4, 0, 1, 1)}
    assert {r.doc_id: r.text for r in without_lines(docs, found).collect()} == {**dict(rows), 2: "quite other words in the second\n\n"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_language_scores(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = pd.read_parquet(os.path.join(folder, "documents.parquet"))
    tokens = {i: [*words(t), None] for i, t in zip(docs.doc_id, docs.text, strict=True)}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    c = collections.Counter(w for i, text in tokens.items() if not held[i] for w in text)
    total, got = sum(c.values()), queries.language_scores(spark, folder).toPandas().set_index("doc_id")
    for i, text in tokens.items():
        r, base = got.loc[i], sum(math.log10((c[w] + 0.5) / (total + 0.5 * (len(c) + 1))) for w in text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(text), sum(c[w] > 0 for w in text), total)
        assert abs(r.base_score - base) < 1e-6 * max(1.0, abs(base))
    test = got[got.held_out]
    assert test.score.sum() > test.base_score.sum()


def test_states_tell_languages_apart_and_nothing_to_learn_from_is_no_error(spark):
    rng = random.Random(5)
    one, two = ([f"{a}{b}{end}" for a in "klmn" for b in "aeiou"] for end in ("ung", "ción"))
    train = spark.createDataFrame([(i, " ".join(rng.choices((one, two)[i % 2], k=60))) for i in range(200)], DOCS)
    docs = spark.createDataFrame([(1, " ".join(one)), (2, " ".join(two)), (3, " ".join(one[::2] + two[::2])), (4, " ".join(one[1::2] + two[1::2])), (5, None)], DOCS)
    got = {r.doc_id: r for r in score_texts(docs, train).collect()}
    assert got[1].base_score + got[2].base_score == pytest.approx(got[3].base_score + got[4].base_score)
    assert got[1].score + got[2].score > got[3].score + got[4].score + 1 and got[5].n_tokens == 1
    assert score_texts(docs, train.limit(0)).where("n_known = 0").count() == 5
    assert score_texts(docs.limit(0), train).count() == 0


def test_language_scores_do_not_depend_on_the_order_of_rows(spark):
    # Made-up words in two languages, one after the other.
    rng = random.Random(6)
    one, two = ([f"{a}{b}{end}" for a in "klmn" for b in "aeiou" for end in ends] for ends in (("ung", "heit", "lich"), ("ción", "dad", "mente")))
    rows = [(i, " ".join(rng.choices(two if i >= 300 else one, k=40))) for i in range(600)]
    docs = spark.createDataFrame(rows[::60], DOCS)
    up, down = ({r.doc_id: r.score for r in score_texts(docs, spark.createDataFrame(order, DOCS)).collect()} for order in (rows, rows[::-1]))
    assert up == pytest.approx(down, abs=1e-3)


def test_long_near_copies_with_different_bucket_counts_are_linked(spark):
    # Made-up words; the sets have 1,020 and 1,040 shingles, on both sides of a change in the number of buckets.
    words = [f"w{i}" for i in range(1044)]
    other = [f"v{i}" for i in range(1044)]
    docs = spark.createDataFrame([(1, " ".join(words[:1024])), (2, " ".join(words)), (3, " ".join(other))], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {1: (1020, 1), 2: (1040, 1), 3: (1040, 3)}
