"""Token counts against a search of every split of each word. Pieces and texts are made up."""

import random

from cohort_analytics.llm.token_counts import SPACE, count_pieces, count_tokens, default_pieces, read_pieces


def best(word, pieces):
    byte = min(pieces.values()) - 10
    if not word:
        return 0.0, 0
    size = len(word[0].encode())
    score, tokens = best(word[1:], pieces)
    options = [(score + size * byte, tokens - size)]
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            score, tokens = best(word[end:], pieces)
            options.append((score + pieces[word[:end]], tokens - 1))
    return max(options)


def test_counts_equal_full_search(spark):
    rng = random.Random(5)
    pieces = {SPACE: -4, SPACE + "a": -3, "a": -3, "b": -3, "ab": -5, "aba": -8, "bb": -5, "abab": -9, SPACE + "ab": -6}
    texts = [" ".join("".join(rng.choices("aabbé", k=rng.randrange(1, 8))) for _ in range(rng.randrange(9))) for _ in range(40)]
    texts += [None, "", " \n ", "  ab\tab ", "a" * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r.doc_id: r for r in count_tokens(docs, pieces).collect()}
    for i, text in enumerate(texts[:-1]):
        words = (text or "").split()
        assert (found[i].n_words, found[i].n_tokens) == (len(words), sum(-best(SPACE + w, pieces)[1] for w in words))
    assert found[len(texts) - 1].n_tokens > 0
    assert count_tokens(docs.limit(0), pieces).count() == 0


def test_real_vocabulary():
    pieces = read_pieces(default_pieces())
    assert len(pieces) > 30_000 and all(score < 0 for score in pieces.values())


def test_words_met_in_an_earlier_batch_and_a_certain_piece(spark):
    assert count_pieces(["aa", "ab"], {"a": 0.0}) == [2, 2]
    docs = spark.createDataFrame([(i, f"same word{i % 7} again") for i in range(1500)], "doc_id long, text string").coalesce(1)
    pieces = read_pieces(default_pieces())
    words = sorted({w for r in docs.collect() for w in r.text.split()})
    sizes = dict(zip(words, count_pieces([SPACE + w for w in words], pieces)))
    for r in count_tokens(docs, pieces).collect():
        assert r.n_tokens == sum(sizes[w] for w in r.text.split())
