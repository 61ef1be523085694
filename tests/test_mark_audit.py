"""Marks written by several requests leave one audit row with the values before."""

from __future__ import annotations

import json

from cohort_analytics.operators import intake

from builders import table


def test_one_audit_row_per_changed_mark(spark):
    marks = table(spark, "marks", [{"id": 7, "student_id": 1, "subject_id": 2, "term": "TERM_1", "score": 40, "max_score": 100,
                                    "updated_by": 5}])
    # made-up requests: two for one stored mark, one new mark, one refused
    judged = spark.createDataFrame(
        [(7, 1, 2, "TERM_1", 50, 100, 8, "updated"), (9, 1, 2, "TERM_1", 60, 100, 9, "updated"),
         (10, 1, 3, "TERM_1", 70, 100, 9, "inserted"), (11, 1, 4, "TERM_1", 70, 100, 9, "denied")],
        "mark_id long, student_id long, subject_id long, term string, score int, max_score int, actor_id long, outcome string")
    rows = {r.record_id: r for r in intake.mark_audit_rows(marks, judged, "2027-01-01").collect()}
    assert {i: (r.action, r.changed_by) for i, r in rows.items()} == {7: ("UPDATE", 9), 10: ("INSERT", 9)}
    assert len({r.id for r in rows.values()}) == 2
    before, after = json.loads(rows[7].before_data), json.loads(rows[7].after_data)
    assert (before["score"], before["updated_by"], after["score"], after["updated_by"]) == (40.0, 5, 60, 9)
    assert rows[10].before_data is None
