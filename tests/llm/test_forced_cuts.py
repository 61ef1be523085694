"""Ids equal those of the tokenizer run on the whole text. Texts are made up for the test."""

import random

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from cohort_analytics.llm.forced_cuts import (FragmentTokenizer, byte_letters, decode_fragments, default_tokenizer,
                                              encode_fragments, forced_cuts)

PARTS = ["the", " ", "  ", "\n", "\n\n", "'ll", "'", "'s", "'re", "\u2019s", "\u00e9", "\u00df", "123", "4", "...", "!", "$",
         "word", "\t", "\u3000", "\u00a0", "\u0085", "\u2003", "\u2028", "\x1c", "\x1f", "\U0001f600", "<|endoftext|>", "<|", "|>",
         "\u041f\u0440\u0438\u0432\u0435\u0442", "\u043c\u0438\u0440", "\u4e2d\u6587\u5b57", "\u0301", "s", "re", "ll", "x", "\x00",
         "\ufeff", "\u200b"]


def texts():
    rng = random.Random(1)
    out = ["".join(rng.choices(PARTS, k=n)) for n in (1, 2, 3, 5, 9, 30, 200, 3000) for _ in range(60)]
    return out + [None, "", " ", "a" * 70_000, " " * 5000, "x " * 40_000, "\u4e2d" * 30_000, "\n" * 99 + "y", out[-1], out[-1]]


def test_ids_equal_the_tokenizers(spark):
    rows = list(enumerate(texts()))
    whole = Tokenizer.from_file(default_tokenizer())
    tokenizer = FragmentTokenizer(default_tokenizer())
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in decode_fragments(encode_fragments(docs, tokenizer), tokenizer).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids, text[:80]
        assert found[i].decoded == whole.decode(ids, skip_special_tokens=False) == (text or "")


def test_empty_tables_repeated_ids_and_unknown_tokens(spark):
    tokenizer = FragmentTokenizer(default_tokenizer())
    docs = spark.createDataFrame([(1, "a b"), (1, "c"), (None, "a b")], "doc_id long, text string")
    assert encode_fragments(docs.limit(0), tokenizer).count() == 0
    rows = encode_fragments(docs, tokenizer, keep=["doc_id"]).collect()
    assert sorted((r.doc_id or 0, len(r.ids)) for r in rows) == [(0, 8), (1, 4), (1, 8)]
    odd = spark.createDataFrame([(1, bytearray(b"\xff\xff\xff\xff")), (2, None)], "doc_id long, ids binary")
    assert [r.decoded for r in decode_fragments(odd, tokenizer).collect()] == ["", ""]


def test_letters_and_cuts():
    assert set(byte_letters()) == set(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = FragmentTokenizer(default_tokenizer())
    text = ("Every word ends where the next space begins, as no token spans it. " * 3).encode()
    places = forced_cuts(np.frombuffer(text, np.uint8), tokenizer.cuts, step=7)
    assert places.tolist() == forced_cuts(np.frombuffer(text, np.uint8), tokenizer.cuts).tolist()
    assert {i for i, b in enumerate(text) if b == 32} <= set(places.tolist()) | {text.index(b".") + 1}
