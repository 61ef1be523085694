"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Features are the distinct runs of two to four characters of the lower-cased text, hashed into a
fixed table, with ASCII punctuation and white space as blanks. A feature's
value is the log of how much more often it occurs in toxic than in other documents, so
ordinary n-grams count for almost nothing however long a text is. A logistic regression on
these values sets the weights. N-grams that are rare in training, or about as common in toxic as
in other documents, are left out of the regression; ``RatioRule`` says from where on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .learning import labelled_sample
from .text import LOWER, add_from_text, list_array, text_slices

BITS = 18
LENGTHS = (2, 3, 4)
TRAINING_ROWS = 8_000
_PLAIN = LOWER.copy()
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


@dataclass(frozen=True)
class RatioRule:
    """Which n-grams the regression takes: those in ``documents`` or more training documents whose
    log-count ratio is beyond ``ratio`` on either side. The rest is noise that adds up in long texts;
    (0, 1) takes them all."""
    ratio: float = 1.0
    documents: int = 5


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 texts that lie one after another, and the first place of each text."""
    begins = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return np.frombuffer(_PLAIN[data].tobytes().decode().encode("utf-32-le"), np.uint32), begins[offsets]


def character_features(texts: pa.Array, lengths: tuple[int, ...] = LENGTHS) -> Iterator[np.ndarray]:
    """For each text the distinct slots of its runs of so many characters."""
    last = np.zeros(1 << BITS, np.int64)
    for _, _, data, offsets in text_slices(texts):
        plain, offsets = characters(data, offsets)
        run, hashed = plain, {}
        for n in range(2, max(lengths) + 1):
            run = run[:-1] * np.uint32(0x01000193) + plain[n - 1:]
            if n in lengths:
                hashed[n] = ((run ^ run >> np.uint32(15)) + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            slots = np.concatenate([h[a:max(a, b - n + 1)] for n, h in hashed.items()])
            places = np.arange(len(slots))
            last[slots] = places
            yield slots[last[slots] == places]


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = np.array([self.weights[slots].sum() for slots in character_features(texts)], np.float64)
        return 1 / (1 + np.exp(-np.clip(margins + self.bias, -40, 40)))


def fit(features: list[np.ndarray], labels: np.ndarray, rule: RatioRule = RatioRule(), steps: int = 60) -> ToxicityModel:
    """Fit on the features of each document and its 0/1 label.

    Without examples of both labels every text scores the share of label 1 (0.5 without any).
    """
    size = 1 << BITS
    positive = labels == 1
    if not positive.any() or positive.all():
        share = min(max(positive.mean() if len(labels) else 0.5, 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    lengths = np.array([len(f) for f in features])
    slots = np.concatenate(features)
    rows = np.repeat(np.arange(len(features)), lengths)
    toxic = np.bincount(slots[positive[rows]], minlength=size)
    other = np.bincount(slots[~positive[rows]], minlength=size)
    ratio = np.log((toxic + 1) / (positive.sum() + 2)) - np.log((other + 1) / ((~positive).sum() + 2))
    telling = (np.abs(ratio) > rule.ratio) & (toxic + other >= rule.documents)
    used = telling[slots]
    ratio[~telling] = 0
    slots, rows = slots[used], rows[used]
    values = ratio[slots]
    weights, bias = np.zeros(size), float(np.log(positive.mean() / (1 - positive.mean())))
    speed, bias_speed = np.full(size, 1e-8), 1e-8
    for _ in range(steps):  # AdaGrad on the whole sample
        margin = np.bincount(rows, values * weights[slots], len(features)) + bias
        error = 1 / (1 + np.exp(-np.clip(margin, -40, 40))) - positive
        slope = np.bincount(slots, values * error[rows], size) / len(features) + 1e-5 * weights
        speed += slope * slope
        weights -= 0.1 * slope / np.sqrt(speed)
        bias_speed += error.mean() ** 2
        bias -= 0.1 * error.mean() / np.sqrt(bias_speed)
    return ToxicityModel((weights * ratio).astype(np.float32), float(bias))


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                   rows: int = TRAINING_ROWS, rule: RatioRule = RatioRule()) -> ToxicityModel:
    """Train on about ``rows`` labelled documents; their features, not their texts, reach the driver."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, label, rows)
    found = add_from_text(sample, "text", lambda t: [list_array(list(character_features(t)), pa.int32())],
                          "slots array<int>", ["label"]).toArrow()
    return fit([s.values.to_numpy() for s in found["slots"]], found["label"].to_numpy(), rule)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (score >= 0.5) to ``docs``.

    Only ``text`` is read. Null and empty texts have no features and get the model's base rate.
    """
    def score(texts: pa.Array) -> list[pa.Array]:
        scores = model.scores(texts)
        return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

    return add_from_text(docs, "text", score, "score double, predicted int", keep)
