"""Spelling variants against a comparison of all pairs of words.  All words are made up."""

import collections
import random
import re

import pytest

from blotter.llm.spelling import spelling_variants

DOCS = "doc_id long, text string"


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    count = collections.Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.translate(lower)))
    words = {w: n for w, n in count.items() if n >= 5 and len(w) >= 6}
    forms, rows = {}, {}
    for w, n in words.items():
        close = [o for o in words if near(w, o)]
        best = min(close, key=lambda o: (-words[o], o), default=None)
        forms[w] = best if best and words[best] >= 5 * n else None
        rows[w] = (n, len(close), words.get(forms[w]))
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        rows[w] = (forms[w], root, *rows[w])
    return rows


@pytest.mark.parametrize("task_words", [8000, 20])
def test_variants_equal_a_comparison_of_all_pairs(spark, task_words):
    rng = random.Random(3)
    texts = [None, "", "  12 34 ", "short words do not count", "Étément÷ " * 6]
    for _ in range(60):
        word = "".join(rng.choices("abcdeé", k=rng.randint(6, 9)))
        times = 700
        while times >= 5 and len(word) > 5:  # a chain of ever rarer variants
            texts.append(" ".join([word, word.capitalize()][i % 2] for i in range(times)))
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + rng.choice("abcdeé")[:kind] + word[at + (kind != 2):]
            times //= rng.choice([2, 6])
    rng.shuffle(texts)
    want = expected(texts)
    got = spelling_variants(spark.createDataFrame(list(enumerate(texts)), DOCS), task_words=task_words).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want and len(got) == len(want) > 100
    assert sum(r.root != r.form and r.form is not None for r in got) > 5


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(1, None), (2, "a b")], DOCS)).count() == 0
