"""Student history, month-end balances and price edits, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cohort_analytics.operators import billing, changes, ledger
from cohort_analytics.plans import change_jobs, ledger_jobs, quality_jobs
from cohort_analytics.sources.schemas import SCHEMAS

from builders import table, ts


def change(i, op, student, minute, cls=None, status="active", arrives=0):
    # made-up changes for the test
    after = None if op == "DELETE" else ("Ada Example", "ADM-1", cls, status, None, None)
    return (f"c{i:04d}" if SCHEMAS["student_changes"]["change_id"].dataType.typeName() == "string" else i,
            op, student, None, after, ts(minute), None, ts(minute + arrives))


def history(spark, rows):
    found = changes.student_history(spark.createDataFrame(rows, SCHEMAS["student_changes"])).collect()
    return sorted((r.student_id, r.valid_from, r.valid_to, r.class_id, r.status) for r in found)


def test_periods(spark):
    rows = [change(1, "INSERT", 1, 0, 10), change(2, "UPDATE", 1, 5, 10), change(3, "UPDATE", 1, 9, 20, arrives=500),
            change(4, "UPDATE", 1, 9, 30), change(5, "DELETE", 1, 20), change(6, "DELETE", 1, 21),
            change(7, "INSERT", 1, 30, 30), change(8, "DELETE", 2, 1), change(9, "UPDATE", 3, 1, None, None)]
    rows.append(rows[1])  # delivered twice
    assert history(spark, rows) == [
        (1, ts(0), ts(9), 10, "active"), (1, ts(9), ts(20), 30, "active"), (1, ts(30), None, 30, "active"),
        (3, ts(1), None, None, None)]


def test_one_student_over_many_partitions(spark):
    rows = [change(i, "UPDATE", 1, i, i // 7) for i in range(1000)]
    expected = [(1, ts(7 * c), ts(7 * c + 7) if c < 142 else None, c, "active") for c in range(143)]
    assert history(spark, rows) == expected


def test_open_periods_are_the_current_students(spark, odd):
    open_now = change_jobs.student_history(spark, odd).where("valid_to IS NULL").select("student_id", "class_id", "status")
    current = change_jobs.apply_student_changes(spark, odd).select("student_id", "class_id", "status")
    assert open_now.exceptAll(current).isEmpty() and current.exceptAll(open_now).isEmpty()


def test_month_end_carries_the_balance(spark):
    paid = [(1, Decimal("60.00"), "accepted", dt.datetime(2026, 2, 3)), (2, Decimal("5.00"), "bad_amount", dt.datetime(2026, 2, 28)),
            (3, Decimal("50.00"), "accepted", dt.datetime(2026, 5, 1))]
    judged = spark.createDataFrame(paid, "id long, amount decimal(12,2), outcome string, created_at timestamp")
    bills = table(spark, "fee_accounts", [{"id": 1, "expected_amount": 100, "created_at": "2026-01-31T23:59:59"},
                                          {"id": 2, "created_at": "2026-05-02T00:00:00"}])
    rows = sorted(ledger.month_end_reconciliation(judged, bills).collect())
    assert [(r.month.month, r.submitted_count, r.rejected_count, r.rejected_amount, r.opening_balance, r.closing_balance) for r in rows] == [
        (1, 0, 0, 0, 0, 100), (2, 2, 1, 5, 100, 40), (5, 1, 0, 0, 40, -10)]


def test_last_closing_balance_is_what_all_bills_owe(spark, odd):
    rows = sorted(ledger_jobs.month_end_reconciliation(spark, odd).collect())
    assert all(r.submitted_amount == r.accepted_amount + r.rejected_amount for r in rows)
    assert rows[-1].closing_balance == quality_jobs.payment_integrity(spark, odd).selectExpr("sum(balance)").first()[0]


def test_price_edits(spark):
    key = dict(academic_year="2026", term="TERM_1", expected_amount=100)
    structures = table(spark, "fee_structures", [
        {"id": 1, "class_id": 10, **key}, {"id": 2, "class_id": 20, **key}, {"id": 3, "class_id": 30, **key},
        {"id": 4, "class_id": 40, "archived": True, **key}, {"id": 5, "class_id": 50, **key}])
    classes = table(spark, "classes", [{"id": c} for c in (10, 20, 30, 40, 50, 60)])
    bills = table(spark, "fee_accounts", [{"id": 7, "student_id": 1, "fee_structure_id": 3, "expected_amount": 100},
                                          {"id": 8, "student_id": 1, "fee_structure_id": 2, "expected_amount": 90}])
    asked = spark.createDataFrame(
        # 1 asks for the key of 2, which stays there; 3 and 5 ask for a free one
        [(1, 20, 150), (2, 20, 150), (3, 60, 170), (4, 60, 170), (5, 60, 170), (9, 60, 170)],
        "fee_structure_id long, class_id long, expected_amount int").selectExpr(
        "*", "'2026' AS academic_year", "'TERM_1' AS term")
    judged = billing.edit_fee_structures(asked, structures, classes, bills)
    rows = {r.fee_structure_id: (r.outcome, r.class_id, r.bills_repriced) for r in judged.collect()}
    assert rows == {1: ("taken", 10, 0), 2: ("edited", 20, 1), 3: ("edited", 60, 1), 4: ("archived", 40, 0),
                    5: ("taken", 50, 0), 9: ("unknown", None, 0)}
    after = billing.apply_edits(structures, judged, "2027-01-01")
    assert after.select(*billing.PRICE_KEY).distinct().count() == 5
    priced = billing.apply_prices(bills, billing.edited_prices(judged), "fee_structure_id", "2027-01-01")
    assert {r.id: r.expected_amount for r in priced.collect()} == {7: Decimal("170.00"), 8: Decimal("150.00")}
