"""Reconciliation and repair jobs over the fee ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import payments, quality
from ..session import new_run_dir
from ..sources.sinks import materialize, publish_snapshot
from .context import School


def duplicate_accounts(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_accounts(School(spark, base).accounts)


def dedupe_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Map bills to survivors; publish bills without duplicates and payments re-pointed."""
    school = School(spark, base)
    result = quality.dedupe_accounts(school.accounts, school.ledger)
    out = publish_snapshot(spark, new_run_dir(spark, "dedupe_accounts"), {"survivors": result})
    survivors = out["survivors"]
    publish_snapshot(spark, new_run_dir(spark, "dedupe_accounts_tables"), {
        "fee_accounts": quality.merged_accounts(school.accounts, school.structures),
        "fee_payments": quality.repoint_payments(school.payments, survivors),
    })
    return survivors


def repair_zero_amounts(spark: SparkSession, base: str) -> DataFrame:
    """List zero or missing bill amounts and publish the bills with them repaired."""
    school = School(spark, base)
    fixes = quality.repair_zero_amounts(school.accounts, school.structures)
    publish_snapshot(spark, new_run_dir(spark, "repair_zero_amounts"), {
        "fee_accounts": quality.apply_zero_repair(school.accounts, school.structures)})
    return fixes


def provision_accounts(spark: SparkSession, base: str, as_of: str,
                       include_archived: bool = False) -> DataFrame:
    """Missing bills; the bill table is published with them appended (new ids)."""
    school = School(spark, base)
    owed = quality.provision_accounts(school.students, school.structures, school.accounts,
                                      include_archived)
    out = publish_snapshot(spark, new_run_dir(spark, "provision_accounts"), {"owed": owed})
    owed = out["owed"]
    publish_snapshot(spark, new_run_dir(spark, "provision_accounts_tables"), {
        "fee_accounts": school.accounts.unionByName(
            quality.new_bills(owed, school.accounts, as_of))})
    return owed


def missing_accounts(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    return quality.missing_accounts(school.students, school.structures, school.accounts)


def structure_coverage(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    return quality.structure_coverage(school.structures, school.students, school.accounts)


def structure_activity(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    return quality.structure_activity(school.structures, school.accounts, school.ledger)


def account_health(spark: SparkSession, base: str) -> DataFrame:
    return quality.account_health(School(spark, base).accounts)


def payment_integrity(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    return quality.payment_integrity(school.accounts, school.payment_totals)


def readiness_report(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    return quality.readiness_report(school.accounts, school.structures, school.students,
                                    school.payment_totals)


def students_without_accounts(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    return quality.students_without_accounts(school.students, school.structures, school.accounts)


def duplicate_receipts(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_receipts(School(spark, base).payments)


def transition_validity(spark: SparkSession, base: str) -> DataFrame:
    return quality.transition_validity(School(spark, base).transitions)


def validate_students(spark: SparkSession, base: str) -> DataFrame:
    """Validate every student row; invalid rows are published to a quarantine table."""
    school = School(spark, base)
    checked = quality.validate_students(school.students)
    out = publish_snapshot(spark, new_run_dir(spark, "validate_students"), {
        "validated": checked})
    checked = out["validated"]
    publish_snapshot(spark, new_run_dir(spark, "validate_students_quarantine"), {
        "student_quarantine": checked.where(~F.col("is_valid"))})
    return checked


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    s = School(spark, base)
    return quality.constraint_violations(s.students, s.classes, s.accounts, s.payments, s.marks,
                                         s.transitions)


def ledger_repair(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    """Nightly repair: merge duplicate bills, fix zero amounts, create missing
    bills, move payments to survivors, then report readiness.

    Publishes one complete snapshot: the repaired bills, the re-pointed
    payments and the readiness report over them.
    """
    school = School(spark, base)
    repaired = quality.ledger_repair(school.accounts, school.structures, school.students)
    step = publish_snapshot(spark, new_run_dir(spark, "ledger_repair_bills"),
                            {"repaired": repaired})["repaired"]
    mapped = materialize(quality.survivor_map(school.accounts), "survivors")
    bills = quality.bills_after_repair(
        step, mapped.where(F.col("id") == F.col("kept_id")).drop("kept_id"), as_of)
    survivors = mapped.select(F.col("id").alias("account_id"), "kept_id")
    moved = quality.repoint_payments(school.payments, survivors)
    # Payments keep the outcome they had on the bill they were made for, also
    # where the surviving bill has no price: total the accepted ledger,
    # re-pointed, instead of judging every payment again.
    totals = payments.payment_totals(quality.repoint_payments(school.ledger, survivors))
    publish_snapshot(spark, new_run_dir(spark, "ledger_repair"), {
        "fee_accounts": bills,
        "fee_payments": moved,
        "readiness_report": quality.readiness_report(bills, school.structures, school.students,
                                                     totals),
    })
    return step
