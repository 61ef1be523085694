"""The tables that jobs write: moved students, transitions, prices, bills, payments, marks."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from cohort_analytics.operators import billing, intake, lifecycle

from builders import table, ts

AS_OF = "2027-01-01 00:00:00"


def _classes(spark):
    return table(spark, "classes", [{"id": 100, "name": "Nursery", "level_order": 0},
                                    {"id": 101, "name": "Reception", "level_order": 1}])


def test_moves_update_students_and_log_transitions(spark):
    classes = _classes(spark)
    students = table(spark, "students", [
        {"id": 7, "full_name": "Ada", "status": "active", "class_id": 100, "updated_at": ts(0)},
        {"id": 8, "full_name": "Bo", "status": "active", "class_id": 101, "updated_at": ts(0)},
        {"id": 9, "full_name": "Cy", "status": "inactive", "class_id": 100, "updated_at": ts(0)}])
    req = spark.createDataFrame([(1, 100, 7), (2, 101, 8), (3, 100, 9)],
                                "batch_id long, current_class_id long, student_id long")
    moves = lifecycle.promote(req, students, classes)
    after = {r.id: (r.class_id, r.status) for r in
             lifecycle.apply_moves(students, moves, AS_OF).collect()}
    assert after == {7: (101, "active"), 8: (101, "graduated"), 9: (100, "inactive")}
    transitions = table(spark, "student_transitions", [{"id": 500, "student_id": 1,
                                                        "new_status": "active"}])
    rows = {r.student_id: r for r in
            lifecycle.move_transitions(moves, classes, transitions, 1, AS_OF).collect()}
    assert set(rows) == {7, 8} and {r.id for r in rows.values()} == {501, 502}
    assert json.loads(rows[7].transition_data) == {
        "from_class_id": 100, "to_class_id": 101, "from_class_name": "Nursery",
        "to_class_name": "Reception"}
    assert rows[8].transition_reason == "Promoted to graduated"
    assert json.loads(rows[8].transition_data)["to_class_name"] == "Graduated"


def test_transfers_clear_the_class_and_log_both_kinds(spark):
    students = table(spark, "students", [{"id": 7, "status": "active", "class_id": 100},
                                         {"id": 8, "status": "active", "class_id": 100}])
    balances = spark.createDataFrame([(8, Decimal("10.00"))], "student_id long, balance decimal(18,2)")
    req = spark.createDataFrame([(7, "Harbor School", "Moving away"),
                                 (8, "Harbor School", "Moving away")],
                                "student_id long, transfer_to_school string, transfer_reason string")
    out = lifecycle.transfer(req, students, balances)
    after = {r.id: r for r in lifecycle.apply_transfers(students, out, AS_OF).collect()}
    assert (after[7].status, after[7].class_id, after[7].transferred_to_school) == \
        ("transferred", None, "Harbor School")
    assert after[7].transfer_date is not None and after[8].status == "active"
    transitions = table(spark, "student_transitions", [])
    logged = {r.student_id: r for r in
              lifecycle.transfer_transitions(out, transitions, 1, AS_OF).collect()}
    assert logged[7].new_status == "transferred"
    assert json.loads(logged[7].transition_data) == {"school_name": "Harbor School",
                                                     "transferred_from_class": 100}
    assert (logged[8].old_status, logged[8].new_status) == ("active", "active")
    assert json.loads(logged[8].transition_data)["requires_payment_before_transfer"] is True


def test_deletion_keeps_a_tombstone(spark):
    students = table(spark, "students", [{"id": 8, "status": "inactive",
                                          "admission_number": "ADM-001008"}])
    outcomes = spark.createDataFrame([(8, "deleted", 3, "duplicate record", "inactive")],
                                     "student_id long, outcome string, deleted_records long, "
                                     "deletion_reason string, old_status string")
    row = lifecycle.purge_transitions(outcomes, students, table(spark, "student_transitions", []),
                                      1, AS_OF).collect()[0]
    assert (row.new_status, row.transition_reason) == ("inactive",
                                                       "Record deleted - no payment history")
    assert json.loads(row.transition_data) == {"deletion_reason": "duplicate record",
                                               "had_payment_history": False,
                                               "admission_number": "ADM-001008"}


def test_repricing_overwrites_every_linked_bill(spark):
    structures = table(spark, "fee_structures", [
        {"id": 1, "class_id": 100, "expected_amount": 100},
        {"id": 2, "class_id": 100, "expected_amount": 90, "archived": True}])
    accounts = table(spark, "fee_accounts", [
        {"id": 1, "student_id": 7, "fee_structure_id": 1, "expected_amount": 100},
        {"id": 2, "student_id": 8, "fee_structure_id": 1, "expected_amount": 0},
        {"id": 3, "student_id": 8, "fee_structure_id": 2, "expected_amount": 90}])
    req = spark.createDataFrame([(1, Decimal("150")), (2, Decimal("95")), (3, Decimal("1"))],
                                "fee_structure_id long, new_price decimal(12,2)")
    judged = billing.reprice_structures(req, structures, accounts)
    assert {r.fee_structure_id: (r.outcome, r.accounts_repriced) for r in judged.collect()} == {
        1: ("repriced", 2), 2: ("archived", 0), 3: ("unknown", 0)}
    bills = {r.id: r.expected_amount for r in
             billing.apply_prices(accounts, judged, "fee_structure_id", AS_OF).collect()}
    assert bills == {1: Decimal("150.00"), 2: Decimal("150.00"), 3: Decimal("90.00")}


def test_retirement_archives_paid_prices_and_deletes_the_rest(spark):
    structures = table(spark, "fee_structures", [
        {"id": 1, "class_id": 100, "expected_amount": 100},
        {"id": 2, "class_id": 100, "expected_amount": 100}])
    accounts = table(spark, "fee_accounts", [
        {"id": 1, "student_id": 7, "fee_structure_id": 1}, {"id": 2, "student_id": 8,
                                                          "fee_structure_id": 1},
        {"id": 3, "student_id": 7, "fee_structure_id": 2}])
    ledger_rows = table(spark, "fee_payments", [{"id": 1, "student_fee_account_id": 2,
                                                 "amount": 5, "receipt_number": "R"}])
    req = spark.createDataFrame([(1,), (2,)], "fee_structure_id long")
    judged = billing.retire_structures(req, structures, accounts, ledger_rows)
    assert {r.fee_structure_id: (r.outcome, r.accounts_deleted) for r in judged.collect()} == {
        1: ("archived", 0), 2: ("deleted", 1)}
    new_s, new_a = billing.apply_retirements(structures, accounts, judged, AS_OF)
    assert {(r.id, r.archived) for r in new_s.collect()} == {(1, True)}
    assert {r.id for r in new_a.collect()} == {1, 2}


def test_amend_and_void_keep_receipts_unique(spark):
    ledger_rows = table(spark, "fee_payments", [
        {"id": 1, "student_fee_account_id": 5, "amount": 300, "receipt_number": "A",
         "payment_date": ts(0)},
        {"id": 2, "student_fee_account_id": 5, "amount": 50, "receipt_number": "B",
         "payment_date": ts(0)},
        {"id": 3, "student_fee_account_id": 6, "amount": 300, "receipt_number": "C-A",
         "payment_date": ts(0)}])
    req = spark.createDataFrame(
        [(1, Decimal("200"), " A-A ", ts(1)), (2, Decimal("-50"), "B-A", ts(1)),
         (3, Decimal("200"), "C-A", ts(1)), (4, Decimal("200"), "D-A", ts(1))],
        "payment_id long, amount decimal(12,2), receipt_number string, payment_date timestamp")
    judged = {r.payment_id: (r.outcome, r.amount, r.receipt_number)
              for r in billing.amend_payments(req, ledger_rows).collect()}
    assert judged == {1: ("amended", Decimal("200.00"), "A-A"),
                      2: ("bad_amount", Decimal("50.00"), "B"),
                      3: ("amended", Decimal("200.00"), "C-A"),
                      4: ("unknown_payment", None, None)}
    clash = spark.createDataFrame([(1, Decimal("200"), "B", ts(1))],
                                  "payment_id long, amount decimal(12,2), receipt_number string, "
                                  "payment_date timestamp")
    assert billing.amend_payments(clash, ledger_rows).collect()[0].outcome == "duplicate_receipt"
    voids = spark.createDataFrame([(1,), (9,)], "payment_id long")
    assert {r.payment_id: r.outcome for r in billing.void_payments(voids, ledger_rows).collect()} \
        == {1: "voided", 9: "not_found"}


def test_marks_update_in_place_or_insert(spark):
    marks = table(spark, "marks", [{"id": 1, "student_id": 7, "subject_id": 1, "term": "TERM_1",
                                    "score": 40, "max_score": 50, "updated_by": 3}])
    students = table(spark, "students", [{"id": 7, "class_id": 100}])
    profiles = table(spark, "staff_profiles", [{"id": 2, "role": "TEACHER"},
                                               {"id": 3, "role": "OWNER", "is_active": False}])
    assignments = table(spark, "class_assignments", [{"id": 1, "teacher_id": 2, "class_id": 100}])
    req = spark.createDataFrame(
        [(1, 7, 1, "TERM_1", Decimal("45"), Decimal("50"), 2),
         (2, 7, 2, "TERM_1", Decimal("30"), Decimal("50"), 2),
         (3, 7, 3, "TERM_1", Decimal("30"), Decimal("50"), 3),
         (4, 7, 4, "TERM_1", Decimal("1000.5"), Decimal("50"), 2),
         (5, 7, 5, "TERM_1", Decimal("10"), Decimal("0"), 2),
         (6, 9, 1, "TERM_1", Decimal("10"), Decimal("50"), 2)],
        "mark_id long, student_id long, subject_id long, term string, score decimal(7,2), "
        "max_score decimal(5,2), actor_id long")
    judged = intake.upsert_marks(req, marks, students, profiles, assignments)
    assert {r.mark_id: r.outcome for r in judged.collect()} == {
        1: "updated", 2: "inserted", 3: "denied", 4: "bad_score", 5: "bad_max",
        6: "unknown_student"}
    new = {(r.subject_id): (r.score, r.updated_by) for r in
           intake.apply_marks(marks, judged, AS_OF).collect()}
    assert new == {1: (Decimal("45.00"), 2), 2: (Decimal("30.00"), 2)}


def test_new_prices_bill_the_active_students(spark):
    structures = table(spark, "fee_structures", [
        {"id": 10, "class_id": 100, "academic_year": "2026", "term": "TERM_1",
         "expected_amount": 100}])
    students = table(spark, "students", [{"id": 7, "status": "active", "class_id": 100},
                                         {"id": 8, "status": "graduated", "class_id": 100}])
    req = spark.createDataFrame(
        [(1, 100, "2027", "TERM_1", Decimal("120")), (2, 100, "2027", "TERM_1", Decimal("130")),
         (3, 100, "2026", "TERM_1", Decimal("1")), (4, 100, " 27", "TERM_1", Decimal("5")),
         (5, 100, "2027", "TERM_2", Decimal("0"))],
        "request_id long, class_id long, academic_year string, term string, "
        "expected_amount decimal(12,2)")
    judged = billing.create_fee_structures(req, structures, students)
    assert {r.request_id: (r.outcome, r.accounts_created) for r in judged.collect()} == {
        1: ("created", 1), 2: ("exists", 0), 3: ("exists", 0), 4: ("bad_year", 0),
        5: ("bad_amount", 0)}
    new_s = billing.created_structures(judged, structures, AS_OF)
    accounts = table(spark, "fee_accounts", [{"id": 50, "student_id": 7, "fee_structure_id": 10}])
    bills = billing.bills_for_new_structures(new_s, students, accounts, AS_OF).collect()
    assert [(b.id, b.student_id, b.fee_structure_id, b.expected_amount) for b in bills] == [
        (51, 7, 11, Decimal("120.00"))]
    assert new_s.select(F.col("id")).collect()[0].id == 11
