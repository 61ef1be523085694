"""Promotion batches, the ladder gap, transfers, guarded deletion, the change feed."""

from __future__ import annotations

import re
from decimal import Decimal

from cohort_analytics.operators import changes, ledger, lifecycle, payments

from builders import table, ts


def _ladder(spark, levels):
    return table(spark, "classes", [{"id": 100 + lvl, "name": f"Level {lvl}", "level_order": lvl}
                                    for lvl in levels])


def _req(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, current_class_id long, student_id long")


def test_ladder_gap_graduates_and_keeps_class(spark):
    classes = _ladder(spark, [0, 1, 3])
    succ = {r.class_id: r.next_class_id for r in lifecycle.class_successor(classes).collect()}
    assert succ == {100: 101, 101: None, 103: None}
    students = table(spark, "students", [{"id": 7, "status": "active", "class_id": 101},
                                         {"id": 8, "status": "active", "class_id": 100}])
    out = {r.student_id: (r.outcome, r.new_class_id, r.new_status) for r in lifecycle.promote(
        _req(spark, [(1, 101, 7), (2, 100, 8)]), students, classes).collect()}
    assert out == {7: ("graduated", 101, "graduated"), 8: ("promoted", 101, "active")}


def test_one_bad_member_fails_the_whole_batch(spark):
    classes = _ladder(spark, [0, 1])
    students = table(spark, "students", [{"id": 7, "status": "active", "class_id": 100},
                                         {"id": 8, "status": "inactive", "class_id": 100},
                                         {"id": 9, "status": "active", "class_id": 100},
                                         {"id": 10, "status": "active", "class_id": 100}])
    req = _req(spark, [(1, 100, 7), (1, 100, 8),       # inactive member
                       (2, 100, 9), (2, 100, 9),       # repeated id
                       (3, 100, 10)])                  # fine
    out = {}
    for r in lifecycle.promote(req, students, classes).collect():
        out.setdefault(r.student_id, set()).add((r.outcome, r.new_class_id))
    assert out == {7: {("batch_failed", 100)}, 8: {("batch_failed", 100)},
                   9: {("batch_failed", 100)}, 10: {("promoted", 101)}}


def test_transfer_blocked_by_net_balance_only(spark):
    students = table(spark, "students", [{"id": 7, "status": "active", "class_id": 100},
                                         {"id": 8, "status": "active", "class_id": 100},
                                         {"id": 9, "status": "graduated", "class_id": 100}])
    balances = spark.createDataFrame([(7, Decimal("5000.00")), (8, Decimal("-10.00"))],
                                     "student_id long, balance decimal(18,2)")
    req = spark.createDataFrame([(i, "Harbor School", "Moving away") for i in (7, 8, 9, 10)],
                                "student_id long, transfer_to_school string, "
                                "transfer_reason string")
    out = {r.student_id: (r.outcome, r.new_status, r.from_class_id)
           for r in lifecycle.transfer(req, students, balances).collect()}
    assert out == {7: ("blocked", "active", 100), 8: ("transferred", "transferred", 100),
                   9: ("not_active", "graduated", 100), 10: ("unknown_student", None, None)}


def test_purge_archives_payers_and_deletes_the_rest(spark):
    students = table(spark, "students", [{"id": 7, "status": "inactive"},
                                         {"id": 8, "status": "inactive"},
                                         {"id": 9, "status": "active"}])
    accounts = table(spark, "fee_accounts", [
        {"id": 1, "student_id": 7, "fee_structure_id": 1, "expected_amount": 100},
        {"id": 2, "student_id": 8, "fee_structure_id": 1, "expected_amount": 100},
        {"id": 3, "student_id": 8, "fee_structure_id": 1, "expected_amount": 100}])
    ledger_rows = table(spark, "fee_payments", [
        {"id": 1, "student_fee_account_id": 1, "amount": 10, "receipt_number": "R"}])
    marks = table(spark, "marks", [{"id": 1, "student_id": 8}])
    req = spark.createDataFrame([(i, "duplicate record") for i in (7, 8, 9)],
                                "student_id long, deletion_reason string")
    out = {r.student_id: (r.outcome, r.deleted_records)
           for r in lifecycle.purge(req, students, accounts, ledger_rows, marks).collect()}
    assert out == {7: ("archived", 1), 8: ("deleted", 4), 9: ("active_student", 0)}
    archived = lifecycle.apply_archives(
        table(spark, "students", [{"id": 7, "status": "inactive", "notes": "old note"}]),
        lifecycle.purge(req, students, accounts, ledger_rows, marks), 1,
        "2027-01-01 00:00:00").collect()[0]
    assert archived.notes == "old note\n[DELETED: duplicate record at 2027-01-01T00:00:00Z]"


def _change(cid, op, sid, minute, status="active", cls=10, ingested=None, before=None):
    after = None if op == "DELETE" else {"full_name": f"Name {cid}", "admission_number": None,
                                         "class_id": cls, "status": status,
                                         "parent_phone": None, "notes": None}
    return {"change_id": cid, "op": op, "student_id": sid, "before": before, "after": after,
            "changed_at": ts(minute), "ingested_at": ts(ingested if ingested is not None
                                                          else minute + 1)}


def test_change_feed_event_time_wins_over_arrival(spark):
    feed = table(spark, "student_changes", [
        _change(1, "INSERT", 7, 0),
        _change(3, "UPDATE", 7, 20, status="inactive"),
        _change(2, "UPDATE", 7, 10, status="graduated", ingested=90),   # late and older
        _change(2, "UPDATE", 7, 10, status="graduated", ingested=95),   # redelivered
        _change(4, "DELETE", 8, 5), _change(5, "INSERT", 8, 30),        # re-created later
        _change(6, "INSERT", 9, 0), _change(7, "DELETE", 9, 40)])
    snap = {r.student_id: (r.status, r.last_change_id, r.change_count)
            for r in changes.apply_student_changes(feed).collect()}
    assert snap == {7: ("inactive", 3, 3), 8: ("active", 5, 2)}


def test_bills_owed_on_change(spark):
    before = {"full_name": "x", "admission_number": None, "class_id": 10, "status": "active",
              "parent_phone": None, "notes": None}
    feed = table(spark, "student_changes", [
        _change(1, "INSERT", 7, 0, cls=10),
        _change(2, "UPDATE", 8, 0, cls=10, before=before),              # nothing moved
        _change(3, "UPDATE", 9, 0, cls=11, before=before),              # class moved
        _change(4, "INSERT", 10, 0, status="inactive")])                # not active
    structures = table(spark, "fee_structures", [
        {"id": 1, "class_id": 10, "expected_amount": 100},
        {"id": 2, "class_id": 11, "expected_amount": 120},
        {"id": 3, "class_id": 11, "expected_amount": 130, "archived": True}])
    accounts = table(spark, "fee_accounts", [])
    owed = {(r.student_id, r.fee_structure_id, r.first_change_id)
            for r in changes.provision_on_change(feed, structures, accounts).collect()}
    assert owed == {(7, 1, 1), (9, 2, 3)}


def test_owed_bills_are_not_sorted_by_price(spark):
    """A class with many prices makes many bills of one change; only the changes are shuffled."""
    before = {"full_name": "x", "admission_number": None, "class_id": 11, "status": "active",
              "parent_phone": None, "notes": None}
    feed = table(spark, "student_changes", [
        _change(2, "UPDATE", 7, 9, cls=10, before=before), _change(1, "INSERT", 7, 0, cls=10), _change(3, "INSERT", 8, 0, cls=10)])
    structures = table(spark, "fee_structures", [{"id": i, "class_id": 10, "expected_amount": i} for i in range(1, 60)])
    accounts = table(spark, "fee_accounts", [{"id": i, "student_id": 7, "fee_structure_id": i} for i in range(1, 58)] * 2)
    owed = changes.provision_on_change(feed, structures, accounts)
    rows = {tuple(r) for r in owed.select("student_id", "fee_structure_id", "first_change_id").collect()}
    assert rows == {(7, 58, 1), (7, 59, 1)} | {(8, i, 3) for i in range(1, 60)}
    plan = owed._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(student_id#\d+L?, fee_structure_id#", plan)


def test_zero_bill_repaired_when_it_takes_a_payment(spark):
    accounts = table(spark, "fee_accounts", [
        {"id": 1, "student_id": 7, "fee_structure_id": 1, "expected_amount": 0},
        {"id": 2, "student_id": 7, "fee_structure_id": 1, "expected_amount": 0}])
    structures = table(spark, "fee_structures", [{"id": 1, "class_id": 10, "expected_amount": 80}])
    pays = table(spark, "fee_payments", [
        {"id": 1, "student_fee_account_id": 1, "amount": 10, "receipt_number": "R",
         "payment_date": ts(0), "created_at": ts(0)}])
    judged = payments.judge_payments(pays, accounts, structures)
    fixed = {r.id: r.expected_amount for r in payments.repair_on_payment(accounts, judged).collect()}
    assert fixed == {1: Decimal("80.00"), 2: Decimal("0.00")}
    classes = table(spark, "classes", [{"id": 10, "name": "Year One", "level_order": 1}])
    pos = ledger.bill_positions(accounts, structures, classes,
                                payments.payment_totals(payments.accepted_payments(judged)))
    assert {r.id for r in pos.collect()} == {1, 2}
