"""Price events in any order, repeated or replayed after a failure, lead to the same bills."""

from __future__ import annotations

import random
import tempfile
from decimal import Decimal

import pytest

from cohort_analytics.streaming.prices import FEED_SCHEMA, PriceFeedJob

from builders import table, ts

STUDENTS = [{"id": 1, "class_id": 10, "status": "active"}, {"id": 2, "class_id": 10, "status": "active"},
            {"id": 3, "class_id": 10, "status": "graduated"}, {"id": 4, "class_id": 20, "status": "active"}]
BILLS = [{"id": 50, "student_id": 1, "fee_structure_id": 7, "expected_amount": 90},
         {"id": 51, "student_id": 3, "fee_structure_id": 7, "expected_amount": None},
         {"id": 52, "student_id": 4, "fee_structure_id": 9, "expected_amount": 5}]
# made-up price events for the test
EVENTS = [(7, "added", 10, Decimal("100.00"), ts(0)), (7, "changed", 10, Decimal("120.00"), ts(5)),
          (7, "changed", 10, Decimal("130.00"), ts(9)), (8, "added", 20, Decimal("40.00"), ts(3)),
          (8, "added", 20, Decimal("40.00"), ts(3)), (None, "added", 10, Decimal("1.00"), ts(1))]
EXPECTED = {(1, 7, Decimal("130.00"), "repriced"), (2, 7, Decimal("130.00"), "created"),
            (3, 7, Decimal("130.00"), "repriced"), (4, 8, Decimal("40.00"), "created"),
            (4, 9, Decimal("5.00"), "kept")}


def school(spark, folder):
    table(spark, "students", STUDENTS).write.parquet(f"{folder}/students.parquet")
    table(spark, "fee_accounts", BILLS).write.parquet(f"{folder}/fee_accounts.parquet")


def result(job):
    rows = job.bills().collect()
    assert len({r.id for r in rows}) == len(rows)
    return {(r.student_id, r.fee_structure_id, r.expected_amount, r.origin) for r in rows}, len(rows)


@pytest.mark.parametrize("seed", [0, 1])
def test_order_and_repetition_do_not_matter(spark, seed):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    school(spark, folder)
    job = PriceFeedJob(spark, folder, f"{folder}/feed/*", f"{folder}/state")
    events = random.Random(seed).sample(EVENTS, len(EVENTS))
    for k, part in enumerate([events[:2], events[2:], events[:3]]):
        spark.createDataFrame(part, FEED_SCHEMA).write.parquet(f"{folder}/feed/{k}")
        job.run()
    assert result(job) == (EXPECTED, 5)


def test_restart_after_a_failed_batch_creates_no_bill_twice(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    school(spark, folder)
    spark.createDataFrame(EVENTS, FEED_SCHEMA).write.parquet(f"{folder}/feed/0")
    stopped = PriceFeedJob(spark, folder, f"{folder}/feed/*", f"{folder}/state")
    create = stopped._create_bills

    def create_then_stop(prices, batch_id):
        create(prices, batch_id)
        raise RuntimeError("stopped for the test")

    stopped._create_bills = create_then_stop
    with pytest.raises(Exception, match="stopped for the test"):
        stopped.run()
    assert stopped._created().count() == 2
    job = PriceFeedJob(spark, folder, f"{folder}/feed/*", f"{folder}/state")
    job.run()
    assert result(job) == (EXPECTED, 5)
    job.run()
    assert result(job) == (EXPECTED, 5)
