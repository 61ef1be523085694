"""The nightly run over both feeds, published under a name and resumable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes, ledger, payments, quality
from ..sources.releases import Release
from ..sources.tables import SchoolTables


def nightly_refresh(spark: SparkSession, base: str, target: str, run: str, as_of: str) -> DataFrame:
    """Merge the student feed, bill what it makes due, take in the payments, and return each student's fee position.

    Run ``run`` below ``target`` holds students, new_bills, fee_accounts, fee_payments (the ledger), quarantine and
    positions; they are published together. A run that was stopped goes on after its last complete table, and a run
    that is published is only read. The next run starts from the bills, ledger and quarantine of the last published
    one, so changes and payments that it has seen add nothing again.
    """
    t, release = SchoolTables(spark, base), Release(spark, target, run)
    if release.is_committed():
        return release.read("positions")
    before = Release.latest(spark, target)
    accounts = t.accounts if before is None else before.read("fee_accounts")
    students = release.table("students", lambda: changes.apply_student_changes(t.changes))
    new_bills = release.table("new_bills", lambda: quality.new_bills(
        changes.provision_on_change(t.changes, t.structures, accounts), accounts, as_of))
    release.table("fee_accounts", lambda: accounts.unionByName(new_bills))

    def judge() -> DataFrame:
        if before is None:
            return payments.judge_payments(t.payments, accounts, t.structures)
        old, refused = before.read("fee_payments"), before.read("quarantine")
        unseen = t.payments.join(old.select("id").unionByName(refused.select("id")), "id", "left_anti")
        return payments.judge_payments(unseen, accounts, t.structures, prior_receipts=old)

    judged = release.table("judged_payments", judge)
    taken = payments.accepted_payments(judged)
    rejected = judged.where(F.col("outcome") != payments.ACCEPTED).select(*payments.PAYMENT_COLUMNS, "outcome")
    book = release.table("fee_payments", lambda: taken if before is None
                         else before.read("fee_payments").unionByName(taken))
    release.table("quarantine", lambda: rejected if before is None
                  else before.read("quarantine").unionByName(rejected))
    positions = release.table("positions", lambda: ledger.student_positions(
        students, accounts, new_bills, t.structures, payments.payment_totals(book)))
    release.commit()
    return positions


# Cross-check SQL (DuckDB dialect) of a first run.
NIGHTLY_REFRESH_SQL = payments.JUDGED_PAYMENTS_CTE + """,
snapshot AS (""" + changes.APPLY_STUDENT_CHANGES_SQL + """),
owed AS (""" + changes.PROVISION_ON_CHANGE_SQL + """),
paid AS (SELECT student_fee_account_id AS id, sum(amount) AS paid FROM accepted GROUP BY 1),
bills AS (
  SELECT a.student_id, coalesce(a.expected_amount, 0) AS amount, coalesce(p.paid, 0) AS paid, 0 AS new
  FROM fee_accounts a LEFT JOIN paid p USING (id)
  WHERE a.fee_structure_id IN (SELECT id FROM fee_structures)
  UNION ALL SELECT student_id, coalesce(expected_amount, 0), 0, 1 FROM owed
),
sums AS (SELECT student_id, count(*) AS n, sum(new) AS new, sum(amount) AS expected, sum(paid) AS paid FROM bills GROUP BY 1)
SELECT student_id, s.full_name, s.class_id, s.status, coalesce(n, 0) AS bill_count,
       coalesce(new, 0)::BIGINT AS new_bill_count, coalesce(expected, 0)::DECIMAL(18,2) AS expected,
       coalesce(paid, 0)::DECIMAL(18,2) AS paid, (coalesce(expected, 0) - coalesce(paid, 0))::DECIMAL(18,2) AS balance
FROM snapshot s FULL JOIN sums USING (student_id)
"""
