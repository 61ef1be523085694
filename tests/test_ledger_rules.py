"""Hand-computed ledger cases: legacy figures, netting, zero bills, intake rules."""

from __future__ import annotations

from decimal import Decimal

from cohort_analytics.operators import ledger, payments, quality

from builders import table, ts


def _school(spark, bills, pays, prices=None):
    structures = table(spark, "fee_structures", prices or [
        {"id": 1, "class_id": 10, "academic_year": "2026", "term": "TERM_1",
         "expected_amount": 100}])
    classes = table(spark, "classes", [{"id": 10, "name": "Year One", "level_order": 1}])
    accounts = table(spark, "fee_accounts", bills)
    judged = payments.judge_payments(table(spark, "fee_payments", pays), accounts, structures)
    totals = payments.payment_totals(payments.accepted_payments(judged))
    return accounts, structures, classes, judged, ledger.bill_positions(accounts, structures,
                                                                        classes, totals)


def _pay(pid, bill, amount, receipt, minute=0, date=True):
    return {"id": pid, "student_fee_account_id": bill, "amount": amount, "receipt_number": receipt,
            "payment_date": ts(minute) if date else None, "created_at": ts(minute),
            "updated_at": ts(minute)}


def test_unpaid_price_shows_outstanding_but_legacy_zero(spark):
    bills = [{"id": 1, "student_id": 7, "fee_structure_id": 1, "expected_amount": 100},
             {"id": 2, "student_id": 8, "fee_structure_id": 1, "expected_amount": 100}]
    _, structures, classes, _, pos = _school(spark, bills, [])
    row = ledger.fee_structure_overview(structures, classes, pos).collect()[0]
    assert row.total_outstanding == Decimal("200.00")
    assert row.total_outstanding_legacy == Decimal("0.00")


def test_dashboard_fan_out_and_debtor_counts(spark):
    bills = [{"id": 1, "student_id": 7, "fee_structure_id": 1, "expected_amount": 100},
             {"id": 2, "student_id": 9, "fee_structure_id": 1, "expected_amount": 100},
             {"id": 3, "student_id": 9, "fee_structure_id": 1, "expected_amount": 100}]
    pays = [_pay(1, 1, 30, "R1"), _pay(2, 1, 20, "R2", 1)]
    *_, pos = _school(spark, bills, pays)
    row = ledger.dashboard_row(pos).collect()[0]
    assert row.total_outstanding == Decimal("250.00")
    # bill 1 at 100 counted once per payment (twice), bills 2 and 3 once each
    assert row.total_outstanding_legacy == Decimal("350.00")
    assert row.students_with_balance == 2
    assert row.students_with_balance_legacy == 3


def test_credit_nets_against_debt(spark):
    bills = [{"id": 1, "student_id": 7, "fee_structure_id": 1, "expected_amount": 100},
             {"id": 2, "student_id": 7, "fee_structure_id": 1, "expected_amount": 100}]
    *_, pos = _school(spark, bills, [_pay(1, 1, 200, "R1")])
    status = {r.id: r.status for r in ledger.account_balances(pos).collect()}
    assert status == {1: "Cleared", 2: "Not Paid"}
    s = ledger.student_balances(pos).collect()[0]
    assert (s.balance, s.payment_status) == (Decimal("0.00"), "Cleared")


def test_zero_bill_is_cleared_but_overview_uses_price(spark):
    bills = [{"id": 1, "student_id": 7, "fee_structure_id": 1, "expected_amount": 0}]
    *_, pos = _school(spark, bills, [])
    assert ledger.account_balances(pos).collect()[0].status == "Cleared"
    o = ledger.student_fee_overview(pos).collect()[0]
    assert (o.status, o.balance) == ("Not Paid", Decimal("100.00"))


def test_empty_ledger_dashboard_is_one_row_of_zeros(spark):
    *_, pos = _school(spark, [], [])
    rows = ledger.dashboard_row(pos).collect()
    assert len(rows) == 1
    assert rows[0].total_expected == Decimal("0.00") and rows[0].students_with_balance == 0


def test_every_intake_outcome(spark):
    bills = [{"id": 1, "student_id": 7, "fee_structure_id": 1, "expected_amount": 100},
             {"id": 2, "student_id": 8, "fee_structure_id": 2, "expected_amount": 0}]
    prices = [{"id": 1, "class_id": 10, "academic_year": "2026", "term": "TERM_1",
               "expected_amount": 100},
              {"id": 2, "class_id": 10, "academic_year": "2026", "term": "TERM_2",
               "expected_amount": 0}]
    pays = [_pay(1, 99, 10, "A"),                  # no such bill
            _pay(2, 1, 0, "B"),                    # zero amount
            _pay(3, 1, 10, "C", date=False),       # no payment date
            _pay(4, 1, 10, " \t "),                # blank receipt
            _pay(5, 2, 10, "E"),                   # bill and price both zero
            _pay(6, 1, 10, " F ", 1),              # accepted, receipt trimmed
            _pay(7, 1, 10, "F", 2),                # reuses receipt F later
            _pay(8, 1, 10, "f", 3),                # case counts: accepted
            _pay(6, 1, 10, " F ", 1)]              # exact replay of id 6
    _, _, _, judged, _ = _school(spark, bills, pays, prices)
    got = {r.id: (r.outcome, r.receipt_number) for r in judged.collect()}
    assert got == {1: ("unknown_account", "A"), 2: ("bad_amount", "B"),
                   3: ("missing_date", "C"), 4: ("empty_receipt", ""),
                   5: ("zero_price", "E"), 6: ("accepted", "F"), 7: ("duplicate_receipt", "F"),
                   8: ("accepted", "f")}


def test_reused_receipt_first_valid_submission_wins(spark):
    bills = [{"id": 1, "student_id": 7, "fee_structure_id": 1, "expected_amount": 100}]
    # the earliest holder of R is rejected for its amount, so the next one keeps R
    pays = [_pay(1, 1, -5, "R", 0), _pay(2, 1, 10, "R", 1), _pay(3, 1, 10, "R", 2)]
    _, _, _, judged, _ = _school(spark, bills, pays)
    got = {r.id: r.outcome for r in judged.collect()}
    assert got == {1: "bad_amount", 2: "accepted", 3: "duplicate_receipt"}


def test_balances_law_holds(spark):
    bills = [{"id": i, "student_id": i % 3, "fee_structure_id": 1,
              "expected_amount": None if i == 4 else 50 * i} for i in range(1, 8)]
    pays = [_pay(i, 1 + i % 7, 7 * i, f"R{i}", i) for i in range(1, 20)]
    *_, pos = _school(spark, bills, pays)
    rows = ledger.account_balances(pos).collect()
    assert sum(r.balance for r in rows) == sum(r.expected_amount for r in rows) - sum(
        r.total_paid for r in rows)
    stmt = ledger.term_statement(pos).collect()
    for sid in {r.student_id for r in stmt}:
        detail = [r for r in stmt if r.student_id == sid and not r.is_total]
        tot = [r for r in stmt if r.student_id == sid and r.is_total]
        assert len(tot) == 1 and tot[0].balance == sum(r.balance for r in detail)


def test_duplicate_bill_payments_move_to_survivor(spark):
    bills = [{"id": 1, "student_id": 7, "fee_structure_id": 1, "expected_amount": 100,
              "created_at": ts(0)},
             {"id": 2, "student_id": 7, "fee_structure_id": 1, "expected_amount": 100,
              "created_at": ts(5)}]
    accounts, structures, _, judged, _ = _school(spark, bills, [_pay(1, 1, 40, "R1")])
    ledger_rows = payments.accepted_payments(judged)
    mapped = {r.account_id: (r.kept_id, r.moved_payments)
              for r in quality.dedupe_accounts(accounts, ledger_rows).collect()}
    assert mapped == {1: (2, 1), 2: (2, 0)}
    survivors = quality.survivor_map(accounts).selectExpr("id AS account_id", "kept_id")
    moved = quality.repoint_payments(table(spark, "fee_payments", [_pay(1, 1, 40, "R1")]),
                                     survivors).collect()
    assert [r.student_fee_account_id for r in moved] == [2]


def test_provisioning_is_idempotent(spark):
    students = table(spark, "students", [
        {"id": 7, "full_name": "Ada Example", "status": "active", "class_id": 10},
        {"id": 8, "full_name": "Bo Example", "status": "inactive", "class_id": 10},
        {"id": 9, "full_name": "Cy Example", "status": "active", "class_id": None}])
    structures = table(spark, "fee_structures", [
        {"id": 1, "class_id": 10, "academic_year": "2026", "term": "TERM_1", "expected_amount": 100},
        {"id": 2, "class_id": 10, "academic_year": "2026", "term": "TERM_2", "expected_amount": 90,
         "archived": True}])
    accounts = table(spark, "fee_accounts", [])
    owed = quality.provision_accounts(students, structures, accounts)
    assert [(r.student_id, r.fee_structure_id) for r in owed.collect()] == [(7, 1)]
    after = accounts.unionByName(quality.new_bills(owed, accounts, "2027-01-01 00:00:00"))
    assert quality.provision_accounts(students, structures, after).count() == 0
    assert quality.provision_accounts(students, structures, after, include_archived=True) \
        .count() == 1


def test_hot_receipt_and_hot_replays_stay_exact(spark):
    from pyspark.sql import functions as F
    from cohort_analytics.sources.schemas import SCHEMAS
    bills = [{"id": 1, "student_id": 7, "fee_structure_id": 1, "expected_amount": 100}]
    accounts, structures, *_ = _school(spark, bills, [])
    n = 3000
    # made-up feed: every submission reuses receipt "CASH", and id 1 arrives 2000 times
    base = spark.range(n).select(
        (F.col("id") + 1).alias("id"), F.lit(1).cast("bigint").alias("student_fee_account_id"),
        F.lit(10).cast("decimal(12,2)").alias("amount"), F.lit(" CASH ").alias("receipt_number"),
        F.lit(ts(0)).alias("payment_date"), F.lit(None).cast("bigint").alias("recorded_by"),
        F.lit(None).cast("string").alias("payment_method"),
        F.lit(None).cast("string").alias("fee_ledger_id"),
        (F.lit(ts(0)) + F.make_interval(secs=F.col("id"))).alias("created_at"),
        F.lit(ts(0)).alias("updated_at"))
    replays = (base.where("id = 1")
               .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(2000)))).drop("_copy"))
    feed = base.unionByName(replays).select(*SCHEMAS["fee_payments"].fieldNames())
    judged = payments.judge_payments(feed, accounts, structures)
    counts = {r.outcome: r["count"] for r in judged.groupBy("outcome").count().collect()}
    assert counts == {"accepted": 1, "duplicate_receipt": n - 1}
    assert judged.where("outcome = 'accepted'").first().id == 1


def test_pair_billed_many_times_keeps_newest(spark):
    from cohort_analytics.operators import quality
    bills = [{"id": i, "student_id": 7, "fee_structure_id": 1, "expected_amount": 100,
              "created_at": ts(i % 50)} for i in range(1, 401)]
    accounts = table(spark, "fee_accounts", bills)
    kept = {r.kept_id for r in quality.survivor_map(accounts).collect()}
    # newest created_at is minute 49, held by ids 49, 99, ..., 399; the greatest id wins
    assert kept == {399}


def test_payments_carry_columns_of_their_bill(spark):
    """A feed judged in pieces needs no second join of payments with bills, nor with the receipts taken before."""
    accounts = table(spark, "fee_accounts", [{"id": 1, "student_id": 7, "fee_structure_id": 1, "expected_amount": 50}])
    structures = table(spark, "fee_structures", [{"id": 1, "class_id": 10, "expected_amount": 80}])
    pays = table(spark, "fee_payments", [
        {"id": i, "student_fee_account_id": bill, "amount": 10, "receipt_number": receipt, "payment_date": ts(0), "created_at": ts(i)}
        for i, bill, receipt in [(1, 1, "old"), (2, 1, "new"), (3, 1, "new"), (4, 2, "old")]])
    taken = spark.createDataFrame([("old",), ("old",)], "receipt_number string")
    judged = payments.judge_payments(pays, accounts, structures, taken, bill_columns=("student_id",))
    assert {(r.id, r.student_id, r.outcome) for r in judged.collect()} == {
        (1, 7, "duplicate_receipt"), (2, 7, "accepted"), (3, 7, "duplicate_receipt"), (4, None, "unknown_account")}
