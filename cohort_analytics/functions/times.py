"""Run times. A job's ``as_of`` is an instant; text without a zone means UTC,
whatever the session's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_datetime(as_of) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        value = as_of
    else:
        value = dt.datetime.fromisoformat(str(as_of).strip().replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def instant(as_of) -> Column:
    """The run time as a timestamp literal."""
    return F.lit(as_datetime(as_of)).cast("timestamp")


def utc_date(as_of) -> Column:
    """The run's calendar date in UTC."""
    return F.lit(as_datetime(as_of).astimezone(dt.timezone.utc).date())


def utc_text(as_of) -> str:
    """The run time as ISO text in UTC, e.g. 2027-01-01T00:00:00Z."""
    return as_datetime(as_of).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
