"""Plan checks: no Python evaluation, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from cohort_analytics.operators import access, academics, ledger, quality
from cohort_analytics.plans.context import School

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def school(spark, sf001):
    return School(spark, sf001)


@pytest.mark.parametrize("name", ["balances", "dashboard", "terms", "visible", "readiness",
                                  "directory_merit"])
def test_no_python_or_cartesian(school, name):
    s = school
    df = {
        "balances": lambda: ledger.account_balances(s.positions),
        "dashboard": lambda: ledger.dashboard_row(s.positions),
        "terms": lambda: academics.student_term_totals(s.marks, s.students),
        "visible": lambda: access.teacher_visible_students(s.profiles, s.assignments, s.students),
        "readiness": lambda: quality.readiness_report(s.accounts, s.structures, s.students,
                                                      s.payment_totals),
        "directory_merit": lambda: academics.term_merit_list(
            academics.student_term_totals(s.marks, s.students), s.students, s.classes),
    }[name]()
    plan = _plan(df)
    for marker in BAD:
        assert marker not in plan, marker


def test_scans_read_only_needed_columns(school):
    plan = _plan(quality.duplicate_receipts(school.payments))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "fee_payments" in line]
    assert scans
    for line in scans:
        schema = line[line.index("ReadSchema"):]
        assert "payment_method" not in schema and "fee_ledger_id" not in schema


def test_filters_reach_the_scan(school):
    from pyspark.sql import functions as F
    plan = _plan(school.students.where(F.col("status") == "active").select("id"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)]" in plan


def test_ranks_never_gather_a_term_into_one_task(school):
    plan = _plan(academics.student_term_totals(school.marks, school.students))
    assert "SinglePartition" not in plan
    assert "dense_rank" not in plan
