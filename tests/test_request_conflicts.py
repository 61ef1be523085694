"""Requests that compete with one another, and figures worked out by hand. All rows are made up."""

from __future__ import annotations

from decimal import Decimal

from cohort_analytics.operators import academics, access, billing, intake, ledger

from builders import table, ts


def test_long_chain_of_class_requests_is_decided(spark):
    """Each request shares its name with one neighbour and its level with the other."""
    rows = [(i, f"Class {i // 2}", "30", 100 + (i + 1) // 2) for i in range(12)]
    rows += [(50, "Class 9", None, 7), (51, "Class 9", None, 7), (52, "Other", None, 7)]
    requests = spark.createDataFrame(rows, "request_id long, name string, capacity string, level_order int")
    judged = {r.request_id: r.outcome for r in intake.load_classes(requests, table(spark, "classes", [])).collect()}
    names, levels, expected = set(), set(), {}
    for i, name, _, level in rows:
        expected[i] = "duplicate_name" if name in names else "duplicate_level" if level in levels else "created"
        if expected[i] == "created":
            names.add(name)
            levels.add(level)
    assert judged == expected


def test_average_of_thirds_reaches_the_exact_half_cent(spark):
    """10/30 three times and 50.02/100 average 37.505 percent."""
    scores = [(10, 30)] * 3 + [("50.02", 100)]
    marks = table(spark, "marks", [{"id": i, "student_id": 1, "subject_id": 1, "term": "TERM_1", "score": s, "max_score": m}
                                   for i, (s, m) in enumerate(scores)])
    students = table(spark, "students", [{"id": 1, "full_name": "A B", "class_id": 2, "status": "active"}])
    subjects = table(spark, "subjects", [{"id": 1, "name": "Art"}])
    assert academics.student_term_totals(marks, students).first().average_score == Decimal("37.51")
    assert academics.subject_performance(marks, subjects, students).first().average_score == Decimal("37.51")


def test_one_receipt_asked_for_twice_has_one_holder(spark):
    held = table(spark, "fee_payments", [{"id": i, "student_fee_account_id": 1, "amount": 5, "receipt_number": f"R{i}",
                                          "payment_date": ts()} for i in (1, 2, 3)])
    requests = spark.createDataFrame([(2, Decimal(9), " NEW "), (1, Decimal(-1), "NEW"), (3, Decimal(9), "NEW")],
                                     "payment_id long, amount decimal(12,2), receipt_number string")
    judged = billing.amend_payments(requests.selectExpr("*", "timestamp'2026-01-01' as payment_date"), held).collect()
    assert {r.payment_id: r.outcome for r in judged} == {1: "bad_amount", 2: "amended", 3: "duplicate_receipt"}


def test_only_teachers_write_by_assignment(spark):
    profiles = table(spark, "staff_profiles", [{"id": 1, "role": "ADMIN"}, {"id": 2, "role": "TEACHER"}])
    assigned = table(spark, "class_assignments", [{"id": i, "teacher_id": i, "class_id": 7} for i in (1, 2)])
    requests = spark.createDataFrame([(i, i, "INSERT", None, 7) for i in (1, 2)],
                                     "request_id long, actor_id long, op string, old_class_id long, new_class_id long")
    judged = access.authorize_writes(requests, "students", profiles, assigned).collect()
    assert {r.actor_id: r.reason for r in judged} == {1: "out_of_scope", 2: "teacher_scope"}


def test_collection_and_payment_history(spark):
    bills = spark.createDataFrame([("2026", "TERM_1", Decimal(100), Decimal(130)), ("2026", "TERM_1", Decimal(60), Decimal(0)),
                                   ("2026", "TERM_2", Decimal(0), Decimal(5))],
                                  "academic_year string, term string, expected_amount decimal(12,2), total_paid decimal(18,2)")
    found = {r.term: r[2:] for r in ledger.collection_by_term(bills).collect()}
    assert found == {"TERM_1": (160, 130, 30, Decimal("81.3")), "TERM_2": (0, 5, -5, None)}
    history = spark.createDataFrame([(1, 9, ts(5)), (2, 9, ts(5)), (3, 9, ts(9)), (4, 8, ts(1))],
                                    "id long, student_id long, payment_date timestamp")
    history = history.selectExpr("*", *[f"'x' as {c}" for c in ("receipt_number", "amount", "payment_method", "academic_year",
                                                                "term", "class_name")])
    rows = ledger.student_payment_history(history).collect()
    assert {(r.student_id, r.position): r.id for r in rows} == {(9, 1): 3, (9, 2): 2, (9, 3): 1, (8, 1): 4}
