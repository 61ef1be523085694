"""Repairs lose no payment and no creation time; searches read no more than they show."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cohort_analytics.operators import payments, quality
from cohort_analytics.plans import roster_jobs
from cohort_analytics.plans.context import School

BILLS = ("id bigint, student_id bigint, fee_structure_id bigint, expected_amount decimal(12,2), "
         "created_at timestamp, updated_at timestamp")
OLD, NEW = datetime(2024, 1, 1), datetime(2024, 2, 1)


def _bills(spark, *rows):
    return spark.createDataFrame(
        [(i, s, p, None if a is None else Decimal(a), t, t) for i, s, p, a, t in rows], BILLS)


def _prices(spark, *rows):
    return spark.createDataFrame([(i, 1, Decimal(a)) for i, a in rows],
                                 "id bigint, class_id bigint, expected_amount decimal(12,2)")


def test_payments_moved_to_a_bill_without_price_stay_accepted(spark):
    bills = _bills(spark, (1, 10, 5, "100.00", OLD), (2, 10, 5, "0.00", NEW), (3, 11, 6, None, NEW))
    prices = _prices(spark, (5, "0.00"), (6, "70.00"))
    paid = spark.createDataFrame(
        [(7, 1, Decimal("40.00"), "R1", date(2024, 1, 5))],
        "id bigint, student_fee_account_id bigint, amount decimal(12,2), receipt_number string, "
        "payment_date date")
    for column in payments.PAYMENT_COLUMNS[5:]:
        paid = paid.withColumn(column, F.lit(None).cast(
            "timestamp" if column.endswith("_at") else "string"))
    merged = quality.merged_accounts(bills, prices)
    assert {(r.id, r.expected_amount) for r in merged.collect()} == {(2, Decimal("100.00")), (3, None)}
    survivors = quality.survivor_map(bills).selectExpr("id AS account_id", "kept_id")
    moved = quality.repoint_payments(paid, survivors)
    judged = payments.judge_payments(moved, merged, prices).collect()
    assert [(r.student_fee_account_id, r.outcome) for r in judged] == [(2, "accepted")]


def test_stored_bills_keep_their_times_and_those_without_price_stay(spark):
    survivors = _bills(spark, (1, 10, 5, "100.00", OLD), (2, 11, 5, "0.00", OLD), (3, 12, 9, "30.00", OLD))
    repaired = spark.createDataFrame(
        [(10, 5, 1, Decimal("100.00"), "kept"), (11, 5, 2, Decimal("90.00"), "repaired"),
         (13, 5, 4, Decimal("90.00"), "created")],
        "student_id bigint, fee_structure_id bigint, id bigint, expected_amount decimal(12,2), origin string")
    stored = quality.bills_after_repair(repaired, survivors, "2024-03-01 00:00:00")
    now = datetime(2024, 3, 1)
    got = {r.id: (r.expected_amount, r.created, r.updated) for r in stored.select(
        "id", "expected_amount", F.date_format("created_at", "yyyy-MM-dd").alias("created"),
        F.date_format("updated_at", "yyyy-MM-dd").alias("updated")).collect()}
    old, today = f"{OLD:%Y-%m-%d}", f"{now:%Y-%m-%d}"
    assert got == {1: (Decimal("100.00"), old, old), 2: (Decimal("90.00"), old, today),
                   3: (Decimal("30.00"), old, old), 4: (Decimal("90.00"), today, today)}


def test_counts_and_pages_read_no_payments(spark, sf001):
    for result in (roster_jobs.student_count(spark, sf001, "Mar"), roster_jobs.student_page(spark, sf001, "Mar")):
        files = " ".join(result.inputFiles())
        assert "students" in files
        assert "fee_" not in files and "judged_payments" not in files


def test_a_teacher_finds_active_students_of_assigned_classes_only(spark, sf001):
    school = School(spark, sf001)
    pairs = (school.profiles.where("role = 'TEACHER' and is_active")
             .join(school.assignments, F.col("teacher_id") == school.profiles["id"])
             .select("teacher_id", F.col("class_id").alias("taught")).distinct().collect())
    teacher = min(r.teacher_id for r in pairs)
    taught = [r.taught for r in pairs if r.teacher_id == teacher]
    found = roster_jobs.search_readable_students(spark, sf001, teacher, "")
    assert not {"balance", "fee_expected", "total_paid"} & set(found.columns)
    want = school.students.where(F.col("class_id").isin(taught) & (F.col("status") == "active"))
    assert {r.id for r in found.collect()} == {r.id for r in want.select("id").collect()}
    assert roster_jobs.search_readable_students(spark, sf001, -1, "").count() == 0
