"""Small tables built by the tests, with the declared schemas.

Rows are dicts naming only the columns a test cares about; the rest are NULL.
All names, receipts and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cohort_analytics.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 1, 10, 8, 0, 0)


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, unknown
    data = [tuple(_conv(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def _conv(v, dtype):
    if v is None:
        return None
    if dtype.typeName() == "decimal":
        return Decimal(str(v))
    if dtype.typeName() == "timestamp" and isinstance(v, str):
        return dt.datetime.fromisoformat(v)
    return v


def ts(minutes: int = 0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)
