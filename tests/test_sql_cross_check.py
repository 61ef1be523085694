"""Every library job against its cross-check SQL, run by DuckDB over the same tables.

The SQL is written join-then-aggregate, independent of the Spark plans.
Runs on the smallest scale and on the odd copy (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest
from cohort_analytics.operators import ( changes, ledger, payments,
                                        quality)
from cohort_analytics.plans import (
                                     quality_jobs)

from sqlcheck import assert_same

AS_OF = "2027-01-01 00:00:00"


def test_ledger_repair_matches_cross_check_sql_except_new_ids(spark, odd):
    got = quality_jobs.ledger_repair(spark, odd, AS_OF)
    created = got.where("origin = 'created'")
    assert created.where("id IS NULL").count() == 0
    assert created.select("id").distinct().count() == created.count()
    assert_same(got.drop("id"), odd, "SELECT student_id, fee_structure_id, expected_amount, origin"
                                     " FROM (" + quality.LEDGER_REPAIR_SQL + ")")
