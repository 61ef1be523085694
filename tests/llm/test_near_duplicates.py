"""Near-duplicate groups against a comparison of all pairs. All texts are made up."""

import random

import pytest

from cohort_analytics.llm import near_duplicates as module
from cohort_analytics.llm.graph import components
from cohort_analytics.llm.near_duplicates import near_duplicates


def brute_force(rows, width):
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
        n = len(words) - width + 1
        sets[i] = {tuple(words[j:j + width]) for j in range(n)} if n > 0 else {tuple(words)} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def corpus(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 9, 60, 200]))) for _ in range(60)]
    common = " ".join(rng.choices(words, k=50))
    texts += [common + " " + t for t in texts[:20]]
    base = rng.choices(words, k=150)
    for _ in range(120):
        copy = list(base)
        for _ in range(rng.randrange(14)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [texts[5], texts[5].upper(), "one", "One", "two words", "", None, " \t\n", "é É", "É é"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("width", [2, 5])
def test_same_groups_as_all_pairs(spark, width):
    rows = corpus(width)
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, hub long, sketch string")
    found = near_duplicates(docs, width=width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows, width)


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 16)
    rows = corpus(7)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs, width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows, 2)


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c")], schema)
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert found == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(70)] + [(100, 90), (None, 5)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(71)} | {90: 90, 100: 90}
