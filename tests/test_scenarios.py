"""End-to-end school scenarios: billing and paying, promotion billing, registration."""

from __future__ import annotations

from decimal import Decimal

from cohort_analytics.operators import billing, intake, ledger, lifecycle, payments, quality

from builders import table, ts

AS_OF = "2026-01-15 08:00:00"


def _pp_classes(spark):
    return table(spark, "classes", [{"id": 1, "name": "PP1", "level_order": 1},
                                    {"id": 2, "name": "PP2", "level_order": 2}])


def test_price_bill_pay_and_owe(spark):
    classes = _pp_classes(spark)
    students = table(spark, "students", [{"id": 7, "full_name": "Ada Example", "status": "active",
                                          "class_id": 1}])
    structures = table(spark, "fee_structures", [])
    accounts = table(spark, "fee_accounts", [])
    req = spark.createDataFrame([(1, 1, "2026", "TERM_1", Decimal("25000"))],
                                "request_id long, class_id long, academic_year string, "
                                "term string, expected_amount decimal(12,2)")
    judged = billing.create_fee_structures(req, structures, students)
    new_s = billing.created_structures(judged, structures, AS_OF).select(*structures.columns)
    bills = billing.bills_for_new_structures(new_s, students, accounts, AS_OF)
    pay = table(spark, "fee_payments", [{"id": 1, "student_fee_account_id": bills.first().id,
                                         "amount": 10000, "receipt_number": "REC-001",
                                         "payment_date": ts(0), "created_at": ts(0)},
                                        {"id": 2, "student_fee_account_id": bills.first().id,
                                         "amount": 10000, "receipt_number": "REC-001",
                                         "payment_date": ts(1), "created_at": ts(1)}])
    judged_pay = payments.judge_payments(pay, bills, new_s)
    assert {r.id: r.outcome for r in judged_pay.collect()} == {1: "accepted",
                                                               2: "duplicate_receipt"}
    pos = ledger.bill_positions(bills, new_s, classes,
                                payments.payment_totals(payments.accepted_payments(judged_pay)))
    row = ledger.account_balances(pos).collect()[0]
    assert (row.expected_amount, row.total_paid, row.balance, row.status) == (
        Decimal("25000.00"), Decimal("10000.00"), Decimal("15000.00"), "Partial")


def test_promotion_bills_the_next_class_and_keeps_old_bills(spark):
    classes = _pp_classes(spark)
    structures = table(spark, "fee_structures", [
        {"id": 11, "class_id": 1, "academic_year": "2026", "term": "TERM_1",
         "expected_amount": 25000},
        {"id": 12, "class_id": 2, "academic_year": "2026", "term": "TERM_1",
         "expected_amount": 30000}])
    students = table(spark, "students", [{"id": 7, "status": "active", "class_id": 1}])
    accounts = table(spark, "fee_accounts", [{"id": 1, "student_id": 7, "fee_structure_id": 11,
                                              "expected_amount": 25000}])
    req = spark.createDataFrame([(1, 1, 7)], "batch_id long, current_class_id long, student_id long")
    moves = lifecycle.promote(req, students, classes)
    after = lifecycle.apply_moves(students, moves, AS_OF)
    assert after.collect()[0].class_id == 2
    owed = lifecycle.bills_for_moves(moves, after, structures, accounts)
    all_bills = accounts.unionByName(quality.new_bills(owed, accounts, AS_OF))
    pos = ledger.bill_positions(all_bills, structures, classes,
                                payments.payment_totals(table(spark, "fee_payments", [])))
    student = ledger.student_balances(pos).collect()[0]
    assert (student.account_count, student.fee_expected) == (2, Decimal("55000.00"))


def test_first_registration_number_follows_the_sequence(spark):
    # made-up registration request and staff for the test
    changes = table(spark, "student_changes", [{
        "change_id": 1, "op": "INSERT", "student_id": 0, "changed_by": 9,
        "after": {"full_name": "  New Pupil ", "admission_number": None, "class_id": 4,
                  "status": None, "parent_phone": " ", "notes": None},
        "changed_at": ts(0), "ingested_at": ts(0)}])
    classes = table(spark, "classes", [{"id": 4, "name": "Grade 4A", "level_order": 4}])
    profiles = table(spark, "staff_profiles", [{"id": 9, "role": "OWNER"}])
    structures = table(spark, "fee_structures", [{"id": 1, "class_id": 4, "expected_amount": 10}])
    students = table(spark, "students", [])
    judged = intake.register_students(changes, students, classes, profiles,
                                      table(spark, "class_assignments", []), structures)
    row = judged.collect()[0]
    assert (row.outcome, row.admission_number, row.accounts_created) == (
        "registered", "ADM-001001", 1)
    new = intake.registered_rows(judged, students, AS_OF).collect()[0]
    assert (new.full_name, new.status, new.parent_phone, str(new.date_joined)) == (
        "New Pupil", "active", None, "2026-01-15")
