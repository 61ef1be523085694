"""The stages keep good documents whole and drop what they should. All texts are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("ba ke li mo nu sta the".split(), k=rng.randint(1, 4)))
    good = [" ".join(word() for _ in range(80)) for _ in range(200)]
    junk = [" ".join(word().upper() + "!!" for _ in range(80)) for _ in range(100)]
    item = " ".join(word() for _ in range(20))
    texts = good + junk + [good[0], good[1] + " more", good[2] + " " + item, None, "", "123 ..."]
    rows = [(i, t, "xx" if i % 2 else None, "s", len(t or ""), i) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).count() == 0
        docs = kept
        sizes.append(docs.count())
    assert sizes == [303, 203, 201, 200]
    assert docs.agg(F.max("doc_id")).first()[0] == 199
    final = corpus_pipeline.run(spark, str(tmp_path))
    texts_by_id = {r.doc_id: r.text for r in docs.withColumn("text", F.sha2("text", 256)).collect()}
    assert {r.doc_id: r.decoded_sha256 for r in final.collect()} == texts_by_id


def test_language_stage_knows_scripts_only_from_profiles(spark, tmp_path):
    rows = [(1, "ba ke li mo", "xx"), (2, "ke li", None), (3, "\u0436\u0443\u043a \u0438 \u0434\u043e\u043c", None), (4, "12 ...", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda d: sorted(r.doc_id for r in corpus_pipeline.known_language(spark, d, str(tmp_path)).collect())
    assert kept(docs) == [1, 2]
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == [1, 2, 3]


def test_tokens_take_one_python_worker_a_task(spark, tmp_path):
    docs = spark.createDataFrame([(1, "ba ke li mo"), (2, None)], "doc_id long, text string")
    found = corpus_pipeline.tokenised(spark, docs, str(tmp_path))
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: (r.n_tokens, len(r.ids)) for r in found.collect()}[2] == (0, 0)
