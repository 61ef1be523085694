"""Deletions follow every reference: cascade, clear or refuse."""

from __future__ import annotations

from cohort_analytics.operators.deletion import delete_rows

from builders import table

TABLES = {
    "classes": [{"id": 1}, {"id": 2}],
    "fee_structures": [{"id": 10, "class_id": 1}, {"id": 11, "class_id": 2}, {"id": 12, "class_id": 2}],
    "fee_accounts": [{"id": 20, "fee_structure_id": 10, "student_id": 30}, {"id": 21, "fee_structure_id": 11, "student_id": 31},
                     {"id": 22, "fee_structure_id": 12, "student_id": 31}],
    "fee_payments": [{"id": 40, "student_fee_account_id": 20, "recorded_by": 51}, {"id": 40, "student_fee_account_id": 20, "recorded_by": 51},
                     {"id": 41, "student_fee_account_id": 22, "recorded_by": 52}, {"id": 42, "student_fee_account_id": 99}],
    "students": [{"id": 30, "class_id": 1, "deleted_by": 51}, {"id": 31, "class_id": 2, "deleted_by": 51}, {"id": 32}],
    "student_transitions": [{"id": 60, "student_id": 30, "created_by": 51}, {"id": 61, "student_id": 77, "created_by": 52}],
    "marks": [{"id": 70, "student_id": 30, "updated_by": 53}],
    "staff_profiles": [{"id": 51}, {"id": 52}, {"id": 53}, {"id": 54}],
    "class_assignments": [{"id": 80, "class_id": 1, "teacher_id": 54}, {"id": 81, "class_id": 2, "teacher_id": 51},
                          {"id": 82, "class_id": 2, "teacher_id": 52}],
}


def delete(spark, **requests):
    tables = {name: table(spark, name, rows) for name, rows in TABLES.items()}
    asked = {name: spark.createDataFrame([(i,) for i in ids], "id long") for name, ids in requests.items()}
    summary, kept = delete_rows(tables, asked)
    counts = {r.table_name: (r.rows_deleted, r.rows_cleared, r.rows_refused) for r in summary.collect()}
    return counts, kept


def test_classes_prices_and_staff(spark):
    counts, kept = delete(spark, classes=[1], fee_structures=[11, 999], staff_profiles=[51, 52, 53])
    # 51 recorded only payments that go with their bill; 52 and 53 are still named.
    assert counts == {
        "classes": (1, 0, 0), "fee_structures": (2, 0, 0), "fee_accounts": (2, 0, 0), "fee_payments": (2, 0, 0),
        "students": (0, 2, 0), "student_transitions": (0, 1, 0), "marks": (0, 0, 0), "staff_profiles": (1, 0, 2),
        "class_assignments": (2, 0, 0)}
    assert {(r.id, r.class_id, r.deleted_by) for r in kept["students"].collect()} == {(30, None, None), (31, 2, None), (32, None, None)}
    assert {r.id for r in kept["staff_profiles"].collect()} == {52, 53, 54}
    assert {r.id for r in kept["fee_payments"].collect()} == {41, 42}
    assert kept["students"].columns == table(spark, "students", []).columns


def test_a_student_takes_bills_payments_and_marks_along(spark):
    counts, kept = delete(spark, students=[30])
    assert {t: n[0] for t, n in counts.items() if n[0]} == {
        "students": 1, "fee_accounts": 1, "fee_payments": 2, "marks": 1, "student_transitions": 1}
    assert kept["classes"].count() == 2
