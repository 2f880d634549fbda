"""Set sketches and the groups found with them against brute force.  All texts are made up."""

import numpy as np
import pytest
from test_similar_texts import DOCS, made_up_texts, shingles, similar, words

from blotter.llm.set_sketches import likely_similarity, near_copies, registers


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_groups_equal_brute_force(spark, seed):
    # The last texts differ, but short hashes of them don't.
    texts = [*made_up_texts(seed, 80), "celecwrfua", "ixszowgbis", "a b a b a b a b", "b a b a b a b", "a b c d e", "a b c d e", "A  b c d f"]
    sets = [shingles(words(t), 4) for t in texts]
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similar(sets[i], sets[j], 80) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = near_copies(spark.createDataFrame(list(enumerate(texts)), DOCS), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, component))}


def test_an_empty_table_and_other_columns(spark):
    assert near_copies(spark.createDataFrame([], DOCS)).count() == 0
    docs = spark.createDataFrame([(1, "a b", 5, 6), (2, "a b", 7, 8)], DOCS + ", id int, kept int")
    assert [tuple(r) for r in near_copies(docs).orderBy("doc_id").collect()] == [(1, 1, 1, True), (2, 1, 1, False)]


def test_sketches_merge_and_estimate_similarity():
    rng = np.random.default_rng(4)
    errors = []
    for shared in (0, 50, 400, 900, 1000):
        tokens = rng.integers(0, 1 << 52, 2000 - shared)
        a, b = tokens[:1000], tokens[1000 - shared:]
        one, two, both = (registers(x, np.array([0])) for x in (a, b, tokens))
        assert (np.maximum(one, two) == both).all()
        estimate = likely_similarity(one, two, np.array([len(a)]), np.array([len(b)]))[0]
        errors.append(abs(estimate - shared / len(tokens)))
    assert max(errors) < 0.12 and errors[-1] < 1e-9
