"""Language identification by rank-order profiles of letter n-grams.

A profile lists the most frequent runs of one to three letters, most frequent first, with
any stretch of other characters as one blank. A document gets the language whose profile
ranks its own most frequent n-grams most alike: the out-of-place distance adds up by how
many places each n-gram is displaced.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import add_from_text, in_short_batches

PROFILE = 300
UNKNOWN = "und"
_SALTS = 64
_FLUSH = 2_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point itself if it is a letter, else 1, which stands for a blank."""
    return np.array([c if chr(c).isalpha() else 1 for c in range(0x110000)], np.int64)


def letter_grams(text: str) -> np.ndarray:
    """Every run of one to three letters of ``text`` as a number; blanks alone are left out."""
    letters = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    letters = letters[np.append(True, (letters[1:] > 1) | (letters[:-1] > 1))]
    if len(letters) < 3:
        return letters[:0]
    pairs = letters[:-1] << 21 | letters[1:]
    return np.concatenate([letters[letters > 1], pairs, pairs[:-1] << 21 | letters[2:]])


def _most_frequent(grams: np.ndarray, size: int) -> np.ndarray:
    keys, counts = np.unique(grams, return_counts=True)
    return keys[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class LanguageProfiles:
    """Rank of each known n-gram (sorted ``grams``) in each language; ``size`` where it is absent."""
    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its closeness: 1 for an identical ranking, 0 for none in common."""
        own = _most_frequent(letter_grams(text or ""), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], self.size)
        moved = np.where(ranks < self.size, np.abs(ranks - np.arange(len(own))[:, None]), self.size)
        distance = moved.sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (self.size * len(own))


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> LanguageProfiles:
    """Build profiles from all rows of ``docs(text, lang)`` that have both values.

    Tasks count n-grams before they are shuffled. Only ``size`` n-grams per language reach
    the driver. Equally frequent n-grams are ordered by their letters, languages by name.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, amount = defaultdict(list), 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                keys, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)],
                    ["lang", "gram", "n"])
            held.clear()

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                grams = letter_grams(text.as_py())
                held[lang].append(grams)
                amount += len(grams)
                if amount > _FLUSH:
                    yield from flush()
                    amount = 0
        yield from flush()

    named = docs.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = (in_short_batches(named)
              .mapInArrow(count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .withColumn("salt", F.pmod("gram", F.lit(_SALTS))))
    order = [F.desc("n"), F.asc("gram")]
    for keys in (["lang", "salt"], ["lang"]):  # the first pass leaves the second little to sort
        counts = counts.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        counts = counts.where(F.col("rank") <= size)
    rows = counts.select("lang", "gram", "rank").collect()
    languages = sorted({r.lang for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], np.int64))
    ranks = np.full((len(grams), len(languages)), size)
    for r in rows:
        ranks[np.searchsorted(grams, r.gram), languages.index(r.lang)] = r.rank - 1
    return LanguageProfiles(languages, grams, ranks, size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, reading only the ``text`` column.

    Texts that are null or hold no letter are ``und`` with score 0; so is every text when no
    profile was learned. Of equally near languages the first by name wins.
    """
    def identify(texts: pa.Array) -> list[pa.Array]:
        found = [profiles.identify(t.as_py()) for t in texts]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return add_from_text(docs, "text", identify, "lang_pred string, score double", keep)
