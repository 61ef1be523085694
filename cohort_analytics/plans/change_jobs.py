"""Change-feed jobs in batch form (the streaming forms live in ``streaming``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import instant
from ..operators import changes, quality
from ..session import new_run_dir
from ..sources.sinks import publish_snapshot
from ..sources.tables import SchoolTables


def apply_student_changes(spark: SparkSession, base: str) -> DataFrame:
    """Merge the whole feed into the student snapshot and publish it.

    The snapshot is a pure function of the distinct changes, so a rerun or a
    restart produces the same table and never applies a change twice.
    """
    t = SchoolTables(spark, base)
    snap = changes.apply_student_changes(t.changes)
    return publish_snapshot(spark, new_run_dir(spark, "student_snapshot"),
                            {"student_snapshot": snap})["student_snapshot"]


def audit_changes(spark: SparkSession, base: str, cutoff: str, actor, as_of: str) -> DataFrame:
    """Diff the snapshot as of ``cutoff`` against the current one; publish audit rows."""
    t = SchoolTables(spark, base)
    feed = changes.distinct_changes(t.changes)
    before = changes.apply_student_changes(
        feed.where(F.col("changed_at") < instant(cutoff)))
    after = changes.apply_student_changes(feed)
    diff = changes.audit_changes(before, after)
    diff = publish_snapshot(spark, new_run_dir(spark, "audit_changes_diff"),
                            {"diff": diff})["diff"]
    publish_snapshot(spark, new_run_dir(spark, "audit_changes"), {
        "audit_logs": changes.audit_rows(diff, "students", actor, as_of)})
    return diff


def provision_on_change(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    """Bills owed because of the feed; the bill table is published with them appended."""
    t = SchoolTables(spark, base)
    owed = changes.provision_on_change(t.changes, t.structures, t.accounts)
    owed = publish_snapshot(spark, new_run_dir(spark, "provision_on_change_owed"),
                            {"owed": owed})["owed"]
    publish_snapshot(spark, new_run_dir(spark, "provision_on_change"), {
        "fee_accounts": t.accounts.unionByName(quality.new_bills(owed, t.accounts, as_of))})
    return owed.select("student_id", "fee_structure_id", "expected_amount", "first_change_id")


def student_history(spark: SparkSession, base: str) -> DataFrame:
    """Who was in which class with which status, and when."""
    return changes.student_history(SchoolTables(spark, base).changes)
