"""Text quality by a factorisation machine.

A document's features are its distinct words, hashed into a fixed table, the bins of its
structure statistics (shares of upper case, digits, symbols and blanks, word and line
lengths, repetition) and of numeric metadata columns. Besides a weight, each feature has a
short vector; two features interact by the product of their vectors. All pairs together
cost linear time, since their sum is half of (sum of vectors) squared less the sum of
squared vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .learning import labelled_sample
from .text import LOWER, SPACE, add_from_text, hash_spans, list_array, text_slices, word_spans

WORD_BITS = 16
FACTORS = 8
TRAINING_ROWS = 10_000
_BINS = 32
_STATISTICS = 10
_WORDS = 1 << WORD_BITS

_KIND = np.zeros(256, np.int64)  # 0 letters and other bytes, 1 upper case, 2 digits, 3 symbols, 4 blanks
_KIND[33:128] = 3
_KIND[48:58] = 2
_KIND[65:91] = 1
_KIND[97:123] = 0
_KIND[SPACE] = 4


def _share_bin(share: float) -> int:
    """Finer bins for small shares."""
    return min(_BINS - 1, int(share ** 0.5 * _BINS))


def _size_bin(value: float) -> int:
    return min(_BINS - 1, int(2 * np.log2(1 + value)))


def text_features(texts: pa.Array, *metadata: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """For each text its distinct feature slots, and how many of them (the first) are words."""
    extra = [m.cast(pa.float64()).to_numpy(zero_copy_only=False) for m in metadata]
    row = 0
    for _, _, data, offsets in text_slices(texts):
        starts, ends, first = word_spans(data, offsets)
        slots = (hash_spans(LOWER[data], starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        lengths, kinds, lines = ends - starts, _KIND[data], np.cumsum(np.append(0, data == 10))
        for a, b, i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist(), first[:-1].tolist(), first[1:].tolist()):
            words, counts = np.unique(slots[i:j], return_counts=True)
            size, total = max(1, b - a), max(1, j - i)
            shares = np.bincount(kinds[a:b], minlength=5) / size
            bins = [_share_bin(s) for s in shares[1:]]
            bins.append(_size_bin(j - i))
            bins.append(_size_bin(4 * float(lengths[i:j].mean())) if j > i else 0)
            bins.append(_share_bin(len(words) / total))
            bins.append(_share_bin(counts.max() / total) if j > i else 0)
            bins.append(_size_bin((j - i) / (1 + int(lines[b] - lines[a]))))
            bins.append(_share_bin(float((lengths[i:j] == 1).mean())) if j > i else 0)
            bins += [_size_bin(max(0.0, m[row])) if np.isfinite(m[row]) else _BINS - 1 for m in extra]
            yield np.concatenate([words, _WORDS + np.arange(len(bins)) * _BINS + bins]), len(words)
            row += 1


def _values(words: int, total: int) -> np.ndarray:
    """Words share a weight of one between them, however many there are; each bin has one."""
    values = np.ones(total, np.float32)
    values[:words] = 1 / max(1, words) ** 0.5
    return values


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, slots: np.ndarray, values: np.ndarray) -> float:
        scaled = self.vectors[slots] * values[:, None]
        together = scaled.sum(axis=0)
        return float(self.bias + self.weights[slots] @ values + 0.5 * (together @ together - (scaled * scaled).sum()))


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int,
        epochs: int = 6, batch: int = 64, seed: int = 7) -> FactorisationMachine:
    """Fit by AdaGrad on (slots, values) of each document and its 0/1 label.

    Without examples of both labels every text scores the share of label 1 (0.5 without any).
    """
    rng = np.random.default_rng(seed)
    share = min(max(float(labels.mean()) if len(labels) else 0.5, 1e-6), 1 - 1e-6)
    weights, vectors = np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32)
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return FactorisationMachine(bias, weights, vectors)
    vectors += rng.normal(0, 0.05, vectors.shape).astype(np.float32)
    speed, vector_speed = np.full(size, 1e-6, np.float32), np.full(vectors.shape, 1e-6, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(documents))
        for low in range(0, len(order), batch):
            chosen = order[low:low + batch]
            slots = np.concatenate([documents[i][0] for i in chosen])
            values = np.concatenate([documents[i][1] for i in chosen])
            lengths = np.array([len(documents[i][0]) for i in chosen])
            starts = np.cumsum(lengths) - lengths
            scaled = vectors[slots] * values[:, None]
            together = np.add.reduceat(scaled, starts)
            margin = (bias + np.add.reduceat(weights[slots] * values, starts)
                      + 0.5 * ((together ** 2).sum(axis=1) - np.add.reduceat((scaled ** 2).sum(axis=1), starts)))
            error = (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - labels[chosen]) / len(chosen)
            pull = np.repeat(error, lengths) * values
            slope = pull[:, None] * (np.repeat(together, lengths, axis=0) - scaled)
            used, inverse = np.unique(slots, return_inverse=True)
            by_slot = np.argsort(inverse, kind="stable")
            edges = np.searchsorted(inverse[by_slot], np.arange(len(used)))
            step = np.add.reduceat(pull[by_slot], edges) + 1e-5 * weights[used]
            vector_step = np.add.reduceat(slope[by_slot], edges) + 1e-5 * vectors[used]
            speed[used] += step ** 2
            vector_speed[used] += vector_step ** 2
            weights[used] -= 0.1 * step / np.sqrt(speed[used])
            vectors[used] -= 0.03 * vector_step / np.sqrt(vector_speed[used])
            bias -= 0.1 * float(error.sum())
    return FactorisationMachine(bias, weights, vectors)


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", metadata: list[str] | None = None,
                  rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Train on about ``rows`` labelled documents; their features, not their texts, reach the driver."""
    metadata = metadata or []
    sample = labelled_sample(docs.select("doc_id", "text", *metadata), labels, label, rows)

    def features(texts: pa.Array, *extra: pa.Array) -> list[pa.Array]:
        found = list(text_features(texts, *extra))
        return [list_array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.int32())]

    found = add_from_text(sample, "text", features, "slots array<int>, words int", ["label"], metadata).toArrow()
    slots = [s.values.to_numpy() for s in found["slots"]]
    documents = [(s, _values(w, len(s))) for s, w in zip(slots, found["words"].to_pylist())]
    return fit(documents, found["label"].to_numpy(), _WORDS + _BINS * (_STATISTICS + len(metadata)))


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: list[str] | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier label 1) and ``predicted`` (score >= 0.5) to ``docs``.

    Reads ``text`` and the numeric ``metadata`` columns that the model was trained with. A null
    text counts as empty; missing metadata has a bin of its own.
    """
    def score(texts: pa.Array, *extra: pa.Array) -> list[pa.Array]:
        margins = np.array([model.margin(s, _values(w, len(s))) for s, w in text_features(texts, *extra)], np.float64)
        scores = 1 / (1 + np.exp(-np.clip(margins, -40, 40)))
        return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

    return add_from_text(docs, "text", score, "score double, predicted int", keep, metadata)
