"""Token counts under a unigram vocabulary, without encoding the texts.

A word's tokens are the pieces with the highest total score. The best score of a prefix does
not depend on what follows, so the distinct words of many documents form a trie in which each
prefix is scored once. The trie is walked in sorted order: only the scores along the current
path are held, and a word's count is stored where it ends.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from .text import add_from_text

SPACE = "▁"
KNOWN_WORDS = 1 << 20  # a task that has met more starts its list anew


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a tokenizer file with log-probabilities.

    Files that rank their pieces instead of scoring them get scores by Zipf's law: the n-th
    piece is 1/n as likely as the first.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    order = sorted(ids, key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / n for n in range(1, len(order) + 1)))
    return {model.id_to_piece(i): -math.log(n) - total for n, i in enumerate(order, 1)}


def piece_endings(pieces: dict[str, float]) -> dict[str, float | None]:
    """Every text that some piece ends with; its score if it is a piece itself, else None."""
    endings = {piece[i:]: None for piece in pieces for i in range(1, len(piece))}
    return endings | pieces


def count_pieces(words: list[str], pieces: dict[str, float], endings: dict[str, float | None] | None = None) -> list[int]:
    """Number of tokens of each of the distinct ``words``, which must be sorted.

    A character that no piece covers counts as its UTF-8 bytes, each less likely than any
    piece. Of equally likely splits the one with fewer tokens counts.
    """
    endings = piece_endings(pieces) if endings is None else endings
    byte = min(pieces.values(), default=0.0) - 10
    best: list[tuple[float, int]] = [(0.0, 0)]  # score and minus the tokens of each prefix of the path
    before, counts = "", []
    for word in words:
        shared = len(os.path.commonprefix((before, word)))
        del best[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            score, tokens = best[end - 1]
            size = len(word[end - 1].encode())
            top = (score + size * byte, tokens - size)
            for start in range(end - 1, -1, -1):
                own = endings.get(word[start:end], False)
                if own is False:  # no piece ends like this, so no longer one does
                    break
                if own is not None:
                    score, tokens = best[start]
                    if (score + own, tokens - 1) > top:
                        top = (score + own, tokens - 1)
            best.append(top)
        counts.append(-best[-1][1])
        before = word
    return counts


def count_tokens(docs: DataFrame, pieces: dict[str, float], keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` of each whole ``text`` to ``docs``.

    Words are separated by white space and carry a leading space mark. Null, empty and blank
    texts have neither words nor tokens. A task scores each distinct word once.
    """
    endings, known = piece_endings(pieces), {}

    def count(texts: pa.Array) -> list[pa.Array]:
        words = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = sorted({w for w in distinct if w not in known})
        if len(known) > KNOWN_WORDS:
            known.clear()
            new = sorted(set(distinct))
        known.update(zip(new, count_pieces([SPACE + w if w else "" for w in new], pieces, endings)))
        sizes = np.array([known[w] for w in distinct], np.int64)
        real = np.array([bool(w) for w in distinct], np.int64)
        codes, ends = coded.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()
        totals = [np.append(0, np.cumsum(table[codes])) for table in (real, sizes)]
        return [pa.array(t[ends[1:]] - t[ends[:-1]]) for t in totals]

    return add_from_text(docs, "text", count, "n_words bigint, n_tokens bigint", keep)
