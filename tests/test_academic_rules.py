"""Hand-computed academic cases: mean of percentages, dense ranks, rounding."""

from __future__ import annotations

from decimal import Decimal

from cohort_analytics.operators import academics

from builders import table


def _students(spark, rows):
    return table(spark, "students", [{"id": i, "full_name": f"Student {i}", "class_id": c,
                                      "status": "active", "admission_number": f"ADM-{i:06d}"}
                                     for i, c in rows])


def _marks(spark, rows):
    return table(spark, "marks", [{"id": n, "student_id": s, "subject_id": j, "term": t,
                                   "score": sc, "max_score": mx}
                                  for n, (s, j, t, sc, mx) in enumerate(rows, 1)])


def test_average_is_mean_of_percentages(spark):
    marks = _marks(spark, [(1, 1, "TERM_1", 10, 20), (1, 2, "TERM_1", 90, 100)])
    row = academics.student_term_totals(marks, _students(spark, [(1, 10)])).collect()[0]
    assert (row.total_score, row.average_score) == (Decimal("100.00"), Decimal("70.00"))


def test_dense_rank_ties_share_and_next_is_one_higher(spark):
    # (total, average): (180, 90), (180, 90), (180, 60), (170, 95)
    marks = _marks(spark, [(1, 1, "TERM_1", 90, 50), (1, 2, "TERM_1", 90, 100) ] +
                   [(2, 1, "TERM_1", 90, 50), (2, 2, "TERM_1", 90, 100)] +
                   [(3, 1, "TERM_1", 90, 100), (3, 2, "TERM_1", 90, 300)] +
                   [(4, 1, "TERM_1", 85, 100), (4, 2, "TERM_1", 85, 81.73)])
    students = _students(spark, [(1, 10), (2, 10), (3, 10), (4, 10)])
    rows = {r.student_id: r for r in academics.student_term_totals(marks, students).collect()}
    assert [rows[i].total_score for i in (1, 2, 3, 4)] == [Decimal("180.00")] * 3 + [
        Decimal("170.00")]
    assert [rows[i].position_in_class for i in (1, 2, 3, 4)] == [1, 1, 2, 3]
    assert [rows[i].overall_position for i in (1, 2, 3, 4)] == [1, 1, 2, 3]


def test_null_classes_rank_together_and_school_rank_spans_classes(spark):
    marks = _marks(spark, [(1, 1, "TERM_1", 50, 100), (2, 1, "TERM_1", 60, 100),
                           (3, 1, "TERM_1", 70, 100)])
    students = _students(spark, [(1, None), (2, None), (3, 11)])
    rows = {r.student_id: r for r in academics.student_term_totals(marks, students).collect()}
    assert (rows[1].position_in_class, rows[2].position_in_class) == (2, 1)
    assert rows[3].position_in_class == 1
    assert [rows[i].overall_position for i in (1, 2, 3)] == [3, 2, 1]


def test_half_cent_rounds_away_from_zero(spark):
    # 70.005 exactly: (70.00 + 70.01) / 2 within one term
    marks = _marks(spark, [(1, 1, "TERM_1", 70, 100), (1, 2, "TERM_1", 70.01, 100)])
    row = academics.student_term_totals(marks, _students(spark, [(1, 10)])).collect()[0]
    assert row.average_score == Decimal("70.01")


def test_overall_merit_is_mean_of_rounded_term_averages(spark):
    marks = _marks(spark, [(1, 1, "TERM_1", 70, 100), (1, 1, "TERM_2", 70.01, 100)])
    students = _students(spark, [(1, 10)])
    classes = table(spark, "classes", [{"id": 10, "name": "Year One", "level_order": 1}])
    totals = academics.student_term_totals(marks, students)
    row = academics.overall_merit_list(totals, students, classes).collect()[0]
    assert row.average_score == Decimal("70.01")


def test_repeating_fractions_keep_exact_cents(spark):
    # 1/3 and 2/3 of the maximum: 33.333.. + 66.666.. = 100, mean exactly 50.00
    marks = _marks(spark, [(1, 1, "TERM_1", 20, 60), (1, 2, "TERM_1", 40, 60)])
    row = academics.student_term_totals(marks, _students(spark, [(1, 10)])).collect()[0]
    assert row.average_score == Decimal("50.00")
