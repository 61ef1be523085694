"""The audit equals one that applies every order of filters to every document. Texts are made up for the test."""

import random
import re
from collections import Counter
from itertools import permutations

from cohort_analytics.llm.filter_audit import audit_filters
from cohort_analytics.llm.term_matrix import row_totals, term_matrix

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, words string"


def documents():
    rng = random.Random(3)
    vocabulary = ["tea", "Tea", "sea", "été", "中", "A b", "x", "Y"] + [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary[:rng.choice([8, 60, 308])], k=rng.choice([3, 49, 50, 51, 120]))) for _ in range(150)]
    texts += ["LOUD " * 60, "a\tb\n\nc\x0bd\x0c e\x1f", "", None, " \n ", "cost $5 " * 30, " ".join(f"v{i}" for i in range(20_000))]
    texts += rng.choices(texts, k=60) + ["", None]
    return [(i, t, rng.choice(["web", "books", None, ""]), "x") for i, t in enumerate(texts, 1)]


def fails(rows):
    first = {}
    for doc_id, text, _, _ in sorted(rows):
        first.setdefault(text or "", doc_id)
    for doc_id, text, source, _ in rows:
        words = WORDS.findall(text := text or "")
        yield doc_id, source or "", {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] != doc_id}


def audit(rows, labels):
    found, shapley, judged = {}, Counter(), list(fails(rows))
    for order in map("".join, permutations("ABCDE")):
        for doc_id, part, failed in judged:
            for step, name in enumerate(order, 1):
                row = found.setdefault((part, order, step), Counter())
                gone = any(failed[f] for f in order[:step - 1])
                row["kept"] += not gone and not failed[name]
                row["redundant"] += gone and failed[name]
                row["unique_fails"] += failed[name] and sum(failed.values()) == 1
                if failed[name] and not gone:
                    row["removed"] += 1
                    row["good_lost"] += labels.get(doc_id, (0, 0))[0] == 1
                    row["toxic_lost"] += labels.get(doc_id, (0, 0))[1] == 1
                    shapley[part, name] += 1
    for (part, order, step), row in found.items():
        row["shapley"] = shapley[part, order[step - 1]]
    return found


def test_every_order(spark):
    rows = documents()
    labels = {i: (i % 3 % 2, i % 5 % 2) for i in range(1, 160)}
    label_rows = [(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1), (161, None, None)]
    found = audit_filters(spark.createDataFrame(rows, SCHEMA),
                          spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")).collect()
    expected = audit(rows, labels)
    assert len(found) == len(expected) == 600 * 3
    for row in found:
        counts = expected[row.part, row.filter_order, row.step]
        assert all(row[name] == counts[name] for name in row.asDict() if name not in ("part", "filter_order", "step")), row


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a", "s", ""), (1, "a", "s", ""), (None, "a", "s", "")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed) for r in rows] == [(3, 0)]
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_matrix_holds_every_word_once(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    matrix = term_matrix(docs, shard_bytes=3000)
    words = {r.column: r.word for r in matrix.dictionary.collect()}
    assert len(words) == len(set(words.values()))
    seen = 0
    for shard in matrix.with_dictionary_numbers().collect():
        for i, row in enumerate(shard.rows):
            a, b = shard.starts[i:i + 2]
            entries = {words[c]: n for c, n in zip(shard.columns[a:b], shard.counts[a:b])}
            assert entries == Counter(WORDS.findall(rows[row.doc_id - 1][1] or ""))
            seen += 1
    assert seen == len(rows)
    totals = {r.doc_id: (r.n_words, r.n_distinct) for r in row_totals(matrix.shards).collect()}
    assert totals[157] == (20_000, 20_000)


def test_matrix_is_stored_without_an_element_for_each_entry(spark):
    """Entries written one by one took longer than all other work on a large corpus."""
    matrix = term_matrix(spark.createDataFrame(documents(), SCHEMA))
    types = dict(matrix.shards.dtypes) | {f"numbers.{name}": kind for name, kind in matrix.numbers.dtypes}
    assert {types[c] for c in ("columns", "counts", "numbers.places", "numbers.columns")} == {"binary"}
