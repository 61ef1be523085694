"""Joins on sets of ids whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize

BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(small: DataFrame, rows: int = BROADCAST_ROWS, size: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only when ``small`` has at most ``rows`` rows and ``size`` bytes; a larger one is left to shuffle.

    The bytes are those of the rows as JSON. ``small`` should be cheap to read, such as a stored table.
    """
    widths = small.select(F.octet_length(F.to_json(F.struct("*"))).alias("width")).limit(rows + 1)
    found = widths.agg(F.count("*").alias("rows"), F.sum("width").alias("size")).first()
    return F.broadcast(small) if found["rows"] <= rows and (found["size"] or 0) <= size else small


def restrict(rows: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows whose ``key`` is in ``ids``.

    The ids are stored first, so they are computed once for the count and the join.
    """
    ids = materialize(ids.select(F.col(ids.columns[0]).alias(key)).distinct(), "ids")
    return rows.join(broadcast_if_small(ids), key, how)
