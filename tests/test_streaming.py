"""Streaming jobs equal their batch counterparts after restarts and redelivery.

The feed is written as arrival-ordered slices; the job runs after each slice
(every run restarts from the checkpoint), and one slice is delivered twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from cohort_analytics.operators import changes, ledger
from cohort_analytics.plans.context import School
from cohort_analytics.session import checkpoint_root
from cohort_analytics.sources.tables import read_table
from cohort_analytics.streaming.changes import ChangeFeedJob
from cohort_analytics.streaming.payments import PaymentFeedJob

from sqlcheck import spark_rows


def _replay(spark, base, table, arrival, make_job, slices=3):
    run = f"{checkpoint_root(spark)}/test-stream-{uuid.uuid4().hex}"
    job = make_job(f"{run}/feed/*", f"{run}/state")
    df = read_table(spark, base, table)
    lo, hi = df.agg(F.min(arrival).cast("long"), F.max(arrival).cast("long")).first()
    width = (hi - lo) // slices + 1
    df = df.withColumn("_slice", ((F.col(arrival).cast("long") - lo) / width).cast("int"))
    for k in range(slices):
        part = df.where(F.col("_slice") == k).drop("_slice")
        part.write.parquet(f"{run}/feed/slice_{k:03d}")
        job.run()
    # redeliver the middle slice as a new file, then run again
    df.where(F.col("_slice") == 1).drop("_slice").write.parquet(f"{run}/feed/slice_redo")
    job.run()
    job.run()  # nothing new: a no-op restart
    return job


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_change_feed_stream_equals_batch(spark, odd):
    job = _replay(spark, odd, "student_changes", "ingested_at",
                  lambda feed, state: ChangeFeedJob(spark, odd, feed, state, buckets=4,
                                                    as_of="2027-01-01 00:00:00"))
    feed = read_table(spark, odd, "student_changes")
    assert job.audit_log().count() == feed.select("change_id").distinct().count()
    _same(job.snapshot(), changes.apply_student_changes(feed))
    school = School(spark, odd)
    _same(job.provisioned(),
          changes.provision_on_change(feed, school.structures, school.accounts))
    bills = job.created_bills()
    assert bills.select("student_id", "fee_structure_id").distinct().count() == bills.count()
    assert bills.select("id").distinct().count() == bills.count()


def test_payment_stream_equals_batch(spark, odd):
    job = _replay(spark, odd, "fee_payments", "created_at",
                  lambda feed, state: PaymentFeedJob(spark, odd, feed, state, buckets=4))
    school = School(spark, odd)
    want = ledger.account_balances(school.positions).select(
        "id", "student_id", "fee_structure_id", "expected_amount", "total_paid", "balance",
        "status")
    _same(job.balances(), want)
    _same(job.dashboard(), ledger.dashboard_row(school.positions))
    assert job.ledger().count() == school.ledger.count()
    assert job.quarantine().count() + job.ledger().count() == \
        school.payments.select("id").distinct().count()


def test_a_replayed_micro_batch_changes_nothing(spark, odd):
    run = f"{checkpoint_root(spark)}/test-replay-{uuid.uuid4().hex}"
    pays = read_table(spark, odd, "fee_payments")
    cut = pays.agg(F.expr("percentile_approx(cast(created_at as long), 0.5)")).first()[0]
    first = pays.where(F.col("created_at").cast("long") <= cut)
    second = pays.where(F.col("created_at").cast("long") > cut)
    job = PaymentFeedJob(spark, odd, f"{run}/feed", f"{run}/state", buckets=4)
    job._batch(first, 0)
    job._batch(first, 0)          # the same micro-batch handled again after a failure
    job._batch(second, 1)
    school = School(spark, odd)
    _same(job.dashboard(), ledger.dashboard_row(school.positions))

    feed = read_table(spark, odd, "student_changes")
    cut = feed.agg(F.expr("percentile_approx(cast(ingested_at as long), 0.5)")).first()[0]
    cjob = ChangeFeedJob(spark, odd, f"{run}/cfeed", f"{run}/cstate", buckets=4,
                         as_of="2027-01-01 00:00:00")
    early = feed.where(F.col("ingested_at").cast("long") <= cut)
    cjob._batch(early, 0)
    cjob._batch(early, 0)
    cjob._batch(feed.where(F.col("ingested_at").cast("long") > cut), 1)
    _same(cjob.snapshot(), changes.apply_student_changes(feed))
