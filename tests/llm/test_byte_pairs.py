"""Token ids equal those of the tokenizer run on the whole text, wherever it is cut. Texts are made up."""

import random

import pytest

from cohort_analytics.llm.byte_pairs import BytePairs, decode_documents, default_ranks, encode_documents, read_ranks, stitches


def texts():
    rng = random.Random(1)
    parts = ["the", " ", "  ", "\n", "\n\n", "'ll", "'", "é", "ß", "123", "...", "$", "word", "\t", "　", "\U0001f600", "<|endoftext|>"]
    out = ["".join(rng.choices(parts, k=n)) for n in (1, 5, 30, 200, 900) for _ in range(8)]
    return out + [None, "", "a" * 700, " " * 500, "x " * 300, "\n" * 99 + "y", out[-1], "ab" * 40 + " " * 90 + "c" * 90]


@pytest.mark.parametrize(("chunk", "overlap"), [(40, 12), (64, 64), (1 << 17, 1 << 11)])
def test_ids_and_round_trip(spark, chunk, overlap):
    pairs = BytePairs(read_ranks(default_ranks()))
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    encoded = encode_documents(docs, pairs, chunk, overlap)
    found = {r.doc_id: r for r in decode_documents(encoded, pairs).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        assert found[i].ids == pairs.encoding().encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()
    assert encode_documents(docs.limit(0), pairs).count() == 0


def test_every_text_is_stitched_from_chunks():
    pairs = BytePairs(read_ranks(default_ranks()))
    for text in texts():
        for chunk, overlap in ((1, 1), (7, 3), (16, 16), (50, 80), (4096, 128)):
            assert pairs.encode(text, chunk, overlap).tolist() == pairs.encoding().encode_ordinary(text or "")
    prose = "Some words, and 12 more. " * 2_000
    assert len(stitches(prose, pairs.pattern, 4096, 128)) == -(-len(prose) // 4096)
    assert stitches("a" * 9_000, pairs.pattern, 4096, 128) == [0]  # one word stays whole
