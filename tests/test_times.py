"""Run times are UTC instants whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohort_analytics.functions.times import instant, utc_date, utc_text


def test_run_time_is_utc_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(F.unix_seconds(instant("2027-01-01 00:00:00")).alias("s"),
                                    F.unix_seconds(instant("2027-01-01T00:00:00Z")).alias("z"),
                                    utc_date("2027-01-01 03:00:00+05:00").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.s == row.z == 1798761600
    assert str(row.d) == "2026-12-31"
    assert utc_text("2027-01-01 05:30:00+05:30") == "2027-01-01T00:00:00Z"
