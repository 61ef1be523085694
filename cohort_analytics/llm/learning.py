"""Labelled rows for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Documents with a 0/1 ``label``: all of them, or about ``rows`` picked by a hash of doc_id.

    ``labels(doc_id, <label>)`` is reduced to that many ids before it meets the texts, so it
    is small enough to broadcast. The pick does not depend on order or partitions.
    """
    known = labels.select(F.col("doc_id").alias("_labelled"), F.col(label).cast("int").alias("label"))
    known = known.where("label in (0, 1) and _labelled is not null")
    share = min(1.0, rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("_labelled"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.join(F.broadcast(picked), F.col("doc_id") == F.col("_labelled")).drop("_labelled")
