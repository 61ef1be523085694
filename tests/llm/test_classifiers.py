"""Held-out accuracy of the text classifiers, and their results on odd rows. All texts are made up."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from cohort_analytics.llm.language import identify_language, learn_profiles
from cohort_analytics.llm.quality import learn_quality, score_quality
from cohort_analytics.llm.toxicity import character_features, learn_toxicity, score_toxicity

LABELS = "doc_id long, quality int, toxic int"
SYLLABLES = {"xa": "ba ke li mo nu sta the".split(), "yb": "zor grü vek ält pfi osch uk".split()}
ODD = [(9001, None), (9002, ""), (9003, " \n"), (9004, "12 34 ?!"), (9005, "ba" * 50_000), (9006, "\U0001f600 \x00 İ")]


def corpus(count=900):
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(count):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(20, 120))]
        good, rude = i % 3 != 0, i % 5 == 0
        if rude:  # invented insults
            words.insert(rng.randrange(len(words)), rng.choice(["snorkwit", "glumpface"]))
        if not good:
            words = [w.upper() + "!!" for w in words]
        docs.append((i, " ".join(words), lang if i % 7 else None, len(words)))
        labels.append((i, int(good), int(rude)))
    return docs, labels


def frames(spark):
    docs, labels = corpus()
    docs += [(i, t, None, None) for i, t in ODD]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, score long")
    return table, spark.createDataFrame(labels + [(None, 1, 1), (5, None, None)], LABELS), labels


def test_quality_and_toxicity_on_held_out_documents(spark):
    docs, labels, truth = frames(spark)
    train = docs.where("doc_id % 4 != 1")
    quality = score_quality(docs, learn_quality(train, labels, metadata=["score"]), ["score"], keep=["doc_id"])
    toxic = score_toxicity(docs, learn_toxicity(train, labels))
    assert toxic.columns == ["doc_id", "text", "lang", "score", "predicted"]
    for scored, at in ((quality, 1), (toxic, 2)):
        rows = {r.doc_id: r for r in scored.collect()}
        assert len(rows) == len(truth) + len(ODD)
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows.values())
        held = [t for t in truth if t[0] % 4 == 1]
        assert sum(rows[t[0]].predicted == t[at] for t in held) >= 0.97 * len(held)


def test_one_label_or_none(spark):
    docs, labels, _ = frames(spark)
    only = labels.where("quality = 1 and toxic = 1")
    for found in (score_quality(docs, learn_quality(docs, only)), score_toxicity(docs, learn_toxicity(docs, only))):
        assert found.agg(F.min("score")).first()[0] > 0.99
    none = labels.limit(0)
    for found in (score_quality(docs, learn_quality(docs, none)), score_toxicity(docs, learn_toxicity(docs, none))):
        assert {r.score for r in found.select("score").distinct().collect()} == {0.5}
    assert score_toxicity(docs.limit(0), learn_toxicity(docs, labels)).count() == 0


def test_language_on_held_out_documents(spark):
    docs, _, _ = frames(spark)
    profiles = learn_profiles(docs.where("doc_id % 4 != 1"))
    found = {r.doc_id: r for r in identify_language(docs.withColumn("lang_pred", F.lit(1)), profiles).collect()}
    held = [r for r in found.values() if r.doc_id % 4 == 1 and r.lang]
    assert len(held) > 100 and all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in held)
    assert [found[i].lang_pred for i, _ in ODD] == ["und", "und", "und", "und", "xa", found[9006].lang_pred]
    assert found[9001].score == 0
    empty = learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in identify_language(docs, empty).collect()} == {"und"}


def test_toxicity_features_are_runs_of_characters():
    texts = ["Abcd", "ab, d", "ab  d", "яжук", "яжу", "漢字仮名交", "漢字仮名", None, "", "abcdabcd", "\U0001f600\U0001f601é\U0001f602"]
    found = [set(f.tolist()) for f in character_features(pa.array(texts))]
    plain = ["".join(c.lower() if c.isalnum() or c > "\x7f" else " " for c in t or "") for t in texts]
    runs = [{t[i:i + n] for n in (2, 3, 4) for i in range(len(t) - n + 1)} for t in plain]
    assert [len(f) for f in found] == [len(r) for r in runs]
    assert found[1] == found[2] and found[4] < found[3] and found[6] < found[5] and found[0] < found[9]
