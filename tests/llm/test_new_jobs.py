"""Jobs return, for whole tables, what plain Python makes of them."""

import hashlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from cohort_analytics.llm import forced_cuts, jobs


def test_fragment_digests(spark, sf001):
    whole = Tokenizer.from_file(forced_cuts.default_tokenizer())
    texts = {r.doc_id: r.text or "" for r in jobs.read(spark, sf001, "documents").collect()}
    found = jobs.document_fragments(spark, sf001)
    assert found.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    rows = found.collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        ids = whole.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_filter_audit_accounts_for_every_document(spark, odd):
    sources = Counter(r.source or "" for r in jobs.read(spark, odd, "documents").collect())
    rows = jobs.audited_filters(spark, odd).collect()
    assert len(rows) == 600 * len(sources)
    removed, kept = Counter(), {}
    for r in rows:
        removed[r.part, r.filter_order] += r.removed
        if r.step == 5:
            kept[r.part, r.filter_order] = r.kept
    assert all(removed[key] + kept[key] == sources[key[0]] for key in kept)


def test_whitened_embeddings(spark, odd):
    found = jobs.whitened_embeddings(spark, odd)
    assert dict(found.dtypes)["deviation"] == "bigint"
    assert {r.component for r in found.select("component").distinct().collect()} == set(range(1, 17))
    assert found.first().identity_error < 1e-9
