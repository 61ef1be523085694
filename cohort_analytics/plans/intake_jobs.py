"""Intake and ledger-change jobs: judge a request table, publish the changed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sequence import append_ids
from ..operators import billing, intake, merge, quality
from ..session import new_run_dir
from ..sources.sinks import publish_snapshot
from .context import School
from ..functions.times import instant


def _outcomes(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    out = publish_snapshot(spark, new_run_dir(spark, f"{job}_outcomes"), {"outcomes": df})
    return out["outcomes"]


def assign_admission_numbers(spark: SparkSession, base: str, requests: DataFrame,
                             last: int | Column | None = None) -> DataFrame:
    """Consecutive admission numbers for requests (request_id) after ``last``
    (default: the largest number already issued)."""
    school = School(spark, base)
    if last is None:
        last = intake.last_admission_number(school.students)
    return intake.assign_admission_numbers(requests, last)


def register_students(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    """Registrations from the change feed's inserts; registered students are
    appended with new ids and admission numbers, and billed for their class."""
    s = School(spark, base)
    judged = _outcomes(spark, "register_students", intake.register_students(
        s.changes, s.students, s.classes, s.profiles, s.assignments, s.structures))
    new_students = intake.registered_rows(judged, s.students, as_of)
    owed = quality.provision_accounts(new_students, s.structures, s.accounts, active_only=False)
    publish_snapshot(spark, new_run_dir(spark, "register_students"), {
        "students": s.students.unionByName(new_students),
        "fee_accounts": s.accounts.unionByName(quality.new_bills(owed, s.accounts, as_of)),
    })
    return judged.select("request_id", "outcome", "admission_number", "accounts_created")


def update_students(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    """Edits from the change feed's updates; the last valid edit per student wins.
    Students whose class changed are billed for the new class; no transitions."""
    s = School(spark, base)
    judged = _outcomes(spark, "update_students", intake.update_students(
        s.changes, s.students, s.classes, s.profiles, s.assignments))
    after = intake.apply_updates(s.students, judged, as_of)
    moved = after.join(judged.where(F.col("is_final")
                                    & ~F.col("class_id").eqNullSafe(F.col("current_class_id")))
                       .select(F.col("student_id").alias("id")), "id", "left_semi")
    owed = quality.provision_accounts(moved, s.structures, s.accounts, active_only=False)
    publish_snapshot(spark, new_run_dir(spark, "update_students"), {
        "students": after,
        "fee_accounts": s.accounts.unionByName(quality.new_bills(owed, s.accounts, as_of)),
    })
    return judged.select("request_id", "student_id", "outcome", "is_final")


def import_students(spark: SparkSession, base: str, export: DataFrame, actor: int,
                    as_of: str) -> DataFrame:
    """Merge an older student export into the students table and publish it."""
    students = School(spark, base).students
    merged = _outcomes(spark, "import_students", merge.import_students(export, students, actor, as_of))
    publish_snapshot(spark, new_run_dir(spark, "import_students"), {"students": merged.select(*students.columns)})
    return merged


def load_classes(spark: SparkSession, base: str, requests: DataFrame, as_of: str) -> DataFrame:
    """Judge class requests and publish the ladder with created classes appended."""
    s = School(spark, base)
    judged = _outcomes(spark, "load_classes", intake.load_classes(requests, s.classes))
    ts = instant(as_of)
    created = (judged.where(F.col("outcome") == "created")
               .join(requests.select("request_id", "capacity"), "request_id", "inner")
               .select("request_id", "name", F.lit(None).cast("string").alias("section"),
                       F.nullif(F.trim("capacity"), F.lit("")).cast("int").alias("capacity"),
                       "level_order", ts.alias("created_at"), ts.alias("updated_at")))
    created = append_ids(created, s.classes, [F.col("request_id")]).select(*s.classes.columns)
    publish_snapshot(spark, new_run_dir(spark, "load_classes"), {
        "classes": s.classes.unionByName(created)})
    return judged


def upsert_marks(spark: SparkSession, base: str, requests: DataFrame, as_of: str) -> DataFrame:
    """Judge marks; publish marks (one per student, subject and term) and audit rows."""
    s = School(spark, base)
    judged = _outcomes(spark, "upsert_marks", intake.upsert_marks(
        requests, s.marks, s.students, s.profiles, s.assignments))
    new_marks = intake.apply_marks(s.marks, judged, as_of)
    audit = intake.mark_audit_rows(s.marks, judged, as_of)
    publish_snapshot(spark, new_run_dir(spark, "upsert_marks"), {
        "marks": new_marks, "audit_logs": audit})
    return judged.select("mark_id", "student_id", "subject_id", "term", "score", "outcome")


def create_fee_structures(spark: SparkSession, base: str, requests: DataFrame,
                          as_of: str) -> DataFrame:
    """New prices; each created price bills every active student of its class."""
    s = School(spark, base)
    judged = _outcomes(spark, "create_fee_structures",
                       billing.create_fee_structures(requests, s.structures, s.students))
    new_s = billing.created_structures(judged, s.structures, as_of)
    new_s = publish_snapshot(spark, new_run_dir(spark, "create_fee_structures_new"),
                             {"new": new_s})["new"]
    publish_snapshot(spark, new_run_dir(spark, "create_fee_structures"), {
        "fee_structures": s.structures.unionByName(new_s.select(*s.structures.columns)),
        "fee_accounts": s.accounts.unionByName(
            billing.bills_for_new_structures(new_s, s.students, s.accounts, as_of)),
    })
    return judged.select("request_id", "class_id", "academic_year", "term", "outcome",
                         "accounts_created")


def reprice_structures(spark: SparkSession, base: str, requests: DataFrame,
                       as_of: str) -> DataFrame:
    """New prices for structures, overwriting the amount on every linked bill."""
    s = School(spark, base)
    judged = _outcomes(spark, "reprice_structures",
                       billing.reprice_structures(requests, s.structures, s.accounts))
    publish_snapshot(spark, new_run_dir(spark, "reprice_structures"), {
        "fee_structures": billing.apply_prices(s.structures, judged, "id", as_of),
        "fee_accounts": billing.apply_prices(s.accounts, judged, "fee_structure_id", as_of),
    })
    return judged


def edit_fee_structures(spark: SparkSession, base: str, requests: DataFrame,
                        as_of: str) -> DataFrame:
    """Change class, year, term and amount of prices; their bills take the new amount."""
    s = School(spark, base)
    judged = _outcomes(spark, "edit_fee_structures", billing.edit_fee_structures(
        requests, s.structures, s.classes, s.accounts))
    publish_snapshot(spark, new_run_dir(spark, "edit_fee_structures"), {
        "fee_structures": billing.apply_edits(s.structures, judged, as_of),
        "fee_accounts": billing.apply_prices(s.accounts, billing.edited_prices(judged),
                                             "fee_structure_id", as_of),
    })
    return judged


def retire_structures(spark: SparkSession, base: str, requests: DataFrame,
                      as_of: str) -> DataFrame:
    """Archive prices with payments; delete the rest with their bills."""
    s = School(spark, base)
    judged = _outcomes(spark, "retire_structures",
                       billing.retire_structures(requests, s.structures, s.accounts, s.ledger))
    new_s, new_a = billing.apply_retirements(s.structures, s.accounts, judged, as_of)
    publish_snapshot(spark, new_run_dir(spark, "retire_structures"), {
        "fee_structures": new_s, "fee_accounts": new_a})
    return judged


def amend_payments(spark: SparkSession, base: str, requests: DataFrame, actor,
                   as_of: str) -> DataFrame:
    """Amend accepted payments; publish the ledger and one audit row per amendment."""
    s = School(spark, base)
    judged = _outcomes(spark, "amend_payments", billing.amend_payments(requests, s.stored_ledger))
    new_ledger = billing.apply_amendments(s.stored_ledger, judged, as_of)
    amended_ids = judged.where(F.col("outcome") == "amended").select(
        F.col("payment_id").alias("id"))
    publish_snapshot(spark, new_run_dir(spark, "amend_payments"), {
        "fee_payments": new_ledger,
        "audit_logs": billing.payment_audit_rows(
            s.stored_ledger.join(amended_ids, "id", "left_semi"),
            new_ledger.join(amended_ids, "id", "left_semi"), "UPDATE", actor, as_of),
    })
    return judged


def void_payments(spark: SparkSession, base: str, requests: DataFrame, actor,
                  as_of: str) -> DataFrame:
    """Void accepted payments; publish the ledger without them and audit rows."""
    s = School(spark, base)
    judged = _outcomes(spark, "void_payments", billing.void_payments(requests, s.stored_ledger))
    voided = judged.where(F.col("outcome") == "voided").select(F.col("payment_id").alias("id"))
    publish_snapshot(spark, new_run_dir(spark, "void_payments"), {
        "fee_payments": s.stored_ledger.join(voided, "id", "left_anti"),
        "audit_logs": billing.payment_audit_rows(s.stored_ledger.join(voided, "id", "left_semi"), None,
                                                 "DELETE", actor, as_of),
    })
    return judged
