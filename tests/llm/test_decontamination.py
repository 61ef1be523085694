"""Benchmark hits against a search of every window at every place. All texts are made up."""

import random
import re

from cohort_analytics.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def brute_force(docs, items, width=10):
    out = {}
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            for s in range(max(1, len(w) - width + 1)) if w else ():
                window = w[s:s + width]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        out[i] = (len(own), len(hit), sorted(found), bool(hit))
    return out


def test_same_hits_as_full_search(spark):
    rng = random.Random(4)
    vocabulary = ["ba", "Ké", "li", "É", "é", "x1", "n", "the", "of"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 9, 10, 25])))) for i in range(12)]
    items += [(90, None), (91, "..."), (11, items[3][1]), (92, items[4][1].upper() + "!")]
    docs = []
    for i in range(80):
        text = rng.choices(vocabulary, k=rng.randrange(40))
        if i % 3 == 0:
            text[len(text) // 2:len(text) // 2] = rng.choice(items[:12])[1].split()[:rng.choice([5, 10, 30])]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    docs += [(100, None), (101, ""), (102, "?!"), (103, docs[0][1])]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_contamination(table, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == brute_force(docs, items)
    assert find_contamination(table, benchmark.limit(0)).where("contaminated").count() == 0
    assert find_contamination(table.limit(0), benchmark).count() == 0
