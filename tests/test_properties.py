"""Properties on the odd tables: reruns change nothing, payments are never lost,
results do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohort_analytics.operators import ledger, payments, quality
from cohort_analytics.plans.context import School

from sqlcheck import spark_rows


def test_zero_repair_twice_leaves_only_zero_prices(spark, odd):
    s = School(spark, odd)
    once = quality.apply_zero_repair(s.accounts, s.structures)
    again = quality.repair_zero_amounts(once, s.structures)
    assert again.where(F.col("new_amount") != 0).count() == 0


def test_dedupe_on_survivors_keeps_them_all(spark, odd):
    s = School(spark, odd)
    survivors = quality.surviving_accounts(s.accounts)
    mapped = quality.dedupe_accounts(survivors, s.ledger)
    assert mapped.where(~F.col("is_kept")).count() == 0
    pairs = s.accounts.select("student_id", "fee_structure_id").distinct().count()
    assert survivors.count() == pairs


def test_moving_payments_to_survivors_loses_none(spark, odd):
    s = School(spark, odd)
    survivors = quality.survivor_map(s.accounts).selectExpr("id AS account_id", "kept_id")
    moved = quality.repoint_payments(s.payments, survivors)
    assert moved.count() == s.payments.count()
    before = s.payments.join(s.accounts.select(F.col("id").alias("student_fee_account_id"),
                                               "student_id", "fee_structure_id"),
                             "student_fee_account_id").groupBy("student_id", "fee_structure_id") \
        .agg(F.sum("amount").alias("total"))
    after = moved.join(s.accounts.select(F.col("id").alias("student_fee_account_id"),
                                         "student_id", "fee_structure_id"),
                       "student_fee_account_id").groupBy("student_id", "fee_structure_id") \
        .agg(F.sum("amount").alias("total"))
    assert sorted(spark_rows(before), key=repr) == sorted(spark_rows(after), key=repr)


def test_ledger_repair_second_run_changes_nothing(spark, odd):
    s = School(spark, odd)
    first = quality.ledger_repair(s.accounts, s.structures, s.students)
    bills = first.select("id", "student_id", "fee_structure_id", "expected_amount",
                         F.lit(None).cast("timestamp").alias("created_at"),
                         F.lit(None).cast("timestamp").alias("updated_at"))
    second = quality.ledger_repair(bills, s.structures, s.students)
    assert second.where(F.col("origin") == "created").count() == 0
    prices = s.structures.select(F.col("id").alias("fee_structure_id"),
                                 F.col("expected_amount").alias("price"))
    assert second.where(F.col("origin") == "repaired").join(prices, "fee_structure_id") \
        .where(F.col("price") != 0).count() == 0
    report = {r.check_no: r.problem_count for r in quality.readiness_report(
        bills, s.structures, s.students,
        payments.payment_totals(s.ledger.limit(0))).collect()}
    zero_price_bills = first.join(prices, "fee_structure_id").where(F.col("price") == 0).count()
    assert report[1] == 0 and report[3] == 0 and report[2] == zero_price_bills


def test_results_do_not_depend_on_partitioning(spark, odd):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(ledger.account_balances(School(spark, odd).positions))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = spark_rows(ledger.account_balances(School(spark, odd).positions))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(one, key=repr) == sorted(seven, key=repr)


def test_repair_keeps_the_accepted_set(spark, odd):
    s = School(spark, odd)
    repaired = quality.ledger_repair(s.accounts, s.structures, s.students)
    bills = repaired.select("id", "student_id", "fee_structure_id", "expected_amount",
                            F.lit(None).cast("timestamp").alias("created_at"),
                            F.lit(None).cast("timestamp").alias("updated_at"))
    survivors = quality.survivor_map(s.accounts).selectExpr("id AS account_id", "kept_id")
    moved = quality.repoint_payments(s.payments, survivors)
    rejudged = payments.payment_totals(payments.accepted_payments(
        payments.judge_payments(moved, bills, s.structures)))
    repointed = payments.payment_totals(quality.repoint_payments(s.ledger, survivors))
    live = bills.select(F.col("id").alias("account_id"))
    a = rejudged.join(live, "account_id", "left_semi")
    b = repointed.join(live, "account_id", "left_semi")
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)
