"""Payment intake against a plain-Python statement of the rules, on random feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohort_analytics.operators import payments

from builders import table

T0 = dt.datetime(2026, 3, 1, 9, 0, 0)
RECEIPTS = ["R1", " R1", "r1", "R2 ", "\tR2", "", "  ", "R3"]

payment = st.fixed_dictionaries({
    "bill": st.sampled_from([1, 2, 3, 99]),
    "amount": st.sampled_from([Decimal("-5"), Decimal("0"), Decimal("0.01"), Decimal("250")]),
    "receipt": st.sampled_from(RECEIPTS),
    "dated": st.booleans(),
    "minute": st.integers(0, 5),
    "replays": st.integers(0, 2),
})


def brute_force(rows, bills, prices):
    """The intake rules, one submission at a time in (created_at, id) order."""
    taken, out = set(), {}
    for r in sorted(rows, key=lambda r: (r["created_at"], r["id"])):
        if r["id"] in out:
            continue
        receipt = r["receipt_number"].strip()
        bill = bills.get(r["student_fee_account_id"])
        if bill is None:
            outcome = "unknown_account"
        elif r["amount"] <= 0:
            outcome = "bad_amount"
        elif r["payment_date"] is None:
            outcome = "missing_date"
        elif receipt == "":
            outcome = "empty_receipt"
        elif not bill["amount"] and not prices.get(bill["structure"]):
            outcome = "zero_price"
        elif receipt in taken:
            outcome = "duplicate_receipt"
        else:
            outcome = "accepted"
        if outcome in ("accepted", "duplicate_receipt"):
            taken.add(receipt)
        out[r["id"]] = outcome
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payment, min_size=1, max_size=12))
def test_intake_matches_the_rules(spark, feed):
    prices = {1: Decimal("100"), 2: Decimal("0")}
    bills = {1: {"structure": 1, "amount": Decimal("100")},
             2: {"structure": 2, "amount": Decimal("0")},
             3: {"structure": 1, "amount": None}}
    rows = []
    for pid, p in enumerate(feed, start=1):
        row = {"id": pid, "student_fee_account_id": p["bill"], "amount": p["amount"],
               "receipt_number": p["receipt"],
               "payment_date": T0 if p["dated"] else None,
               "created_at": T0 + dt.timedelta(minutes=p["minute"]),
               "updated_at": T0}
        rows.extend([row] * (1 + p["replays"]))
    accounts = table(spark, "fee_accounts", [
        {"id": b, "student_id": 7, "fee_structure_id": v["structure"],
         "expected_amount": v["amount"]} for b, v in bills.items()])
    structures = table(spark, "fee_structures", [
        {"id": s, "class_id": 10, "expected_amount": a} for s, a in prices.items()])
    judged = payments.judge_payments(table(spark, "fee_payments", rows), accounts, structures)
    got = {r.id: r.outcome for r in judged.collect()}
    assert got == brute_force(rows, bills, prices)
