"""Lifecycle jobs. Each judges its requests against one input snapshot and
publishes the changed tables together, marked complete last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import deletion, lifecycle, quality
from ..session import new_run_dir
from ..sources.sinks import publish_snapshot
from .context import School


def class_successor(spark: SparkSession, base: str) -> DataFrame:
    return lifecycle.class_successor(School(spark, base).classes)


def _publish_moves(spark: SparkSession, school: School, moves: DataFrame, job: str, actor,
                   as_of) -> DataFrame:
    moves = publish_snapshot(spark, new_run_dir(spark, f"{job}_outcomes"),
                             {"outcomes": moves})["outcomes"]
    students_after = lifecycle.apply_moves(school.students, moves, as_of)
    owed = lifecycle.bills_for_moves(moves, students_after, school.structures, school.accounts)
    publish_snapshot(spark, new_run_dir(spark, job), {
        "students": students_after,
        "student_transitions": school.transitions.unionByName(
            lifecycle.move_transitions(moves, school.classes, school.transitions, actor, as_of)),
        "fee_accounts": school.accounts.unionByName(
            quality.new_bills(owed, school.accounts, as_of)),
    })
    return moves


def promote_students(spark: SparkSession, base: str, requests: DataFrame, actor,
                     as_of: str) -> DataFrame:
    """Promote batches (batch_id, current_class_id, student_id); a batch with any
    bad member moves nobody."""
    school = School(spark, base)
    moves = lifecycle.promote(requests, school.students, school.classes)
    moves = _publish_moves(spark, school, moves, "promote_students", actor, as_of)
    return moves.select("student_id", "batch_id", "outcome", "new_class_id", "new_status")


def year_end_rollover(spark: SparkSession, base: str, actor, as_of: str) -> DataFrame:
    """Whole-school year end: one batch per class of all its active students."""
    school = School(spark, base)
    requests = school.students.where(
        (F.col("status") == "active") & F.col("class_id").isNotNull()).select(
        F.col("class_id").alias("batch_id"), F.col("class_id").alias("current_class_id"),
        F.col("id").alias("student_id"))
    moves = lifecycle.promote(requests, school.students, school.classes)
    moves = _publish_moves(spark, school, moves, "year_end_rollover", actor, as_of)
    promoted = moves.where(F.col("outcome") == "promoted").select(
        F.col("student_id").alias("id"), F.col("new_class_id").alias("class_id"),
        F.lit("active").alias("status"))
    owed = (quality.provision_accounts(promoted, school.structures, school.accounts)
            .groupBy(F.col("student_id").alias("_s")).agg(F.count("*").alias("_n")))
    return (moves.join(owed, moves["student_id"] == owed["_s"], "left")
            .select("student_id", "old_class_id", "new_class_id", "new_status", "outcome",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("new_bills")))


def transfer_students(spark: SparkSession, base: str, requests: DataFrame, actor,
                      as_of: str) -> DataFrame:
    """Transfer students out unless a net balance is outstanding."""
    school = School(spark, base)
    outcomes = lifecycle.transfer(requests, school.students, school.student_balances)
    outcomes = publish_snapshot(spark, new_run_dir(spark, "transfer_students_outcomes"),
                                {"outcomes": outcomes})["outcomes"]
    publish_snapshot(spark, new_run_dir(spark, "transfer_students"), {
        "students": lifecycle.apply_transfers(school.students, outcomes, as_of),
        "student_transitions": school.transitions.unionByName(
            lifecycle.transfer_transitions(outcomes, school.transitions, actor, as_of)),
    })
    return outcomes.select("student_id", "outcome", "outstanding_balance", "from_class_id",
                           "new_status")


def purge_students(spark: SparkSession, base: str, requests: DataFrame, actor,
                   as_of: str) -> DataFrame:
    """Archive non-active students with payment history; delete the rest with
    their bills and marks. Payments are never removed."""
    school = School(spark, base)
    outcomes = lifecycle.purge(requests, school.students, school.accounts, school.ledger,
                               school.marks)
    outcomes = publish_snapshot(spark, new_run_dir(spark, "purge_students_outcomes"),
                                {"outcomes": outcomes})["outcomes"]
    deleted = outcomes.where(F.col("outcome") == "deleted").select(F.col("student_id").alias("id"))
    archived = lifecycle.apply_archives(school.students, outcomes, actor, as_of)
    publish_snapshot(spark, new_run_dir(spark, "purge_students"), {
        "students": archived.join(deleted, "id", "left_anti"),
        "fee_accounts": school.accounts.join(
            deleted.withColumnRenamed("id", "student_id"), "student_id", "left_anti"),
        "marks": school.marks.join(
            deleted.withColumnRenamed("id", "student_id"), "student_id", "left_anti"),
        "student_transitions": school.transitions.unionByName(
            lifecycle.purge_transitions(outcomes, school.students, school.transitions, actor,
                                        as_of)),
    })
    return outcomes.select("student_id", "outcome", "deleted_records")


def cascade_delete(spark: SparkSession, base: str, student_ids: DataFrame) -> DataFrame:
    """Delete students (column ``id``) and every dependent row; publish the tables."""
    school = School(spark, base)
    summary, remaining = lifecycle.cascade_delete(student_ids, school.students, school.accounts,
                                                  school.payments, school.marks,
                                                  school.transitions)
    remaining["cascade_summary"] = summary
    out = publish_snapshot(spark, new_run_dir(spark, "cascade_delete"), remaining)
    return out["cascade_summary"]


def promotion_history(spark: SparkSession, base: str) -> DataFrame:
    return lifecycle.promotion_history(School(spark, base).transitions)


def promotion_log(spark: SparkSession, base: str) -> DataFrame:
    s = School(spark, base)
    return lifecycle.promotion_log(s.transitions, s.students, s.profiles)


def recent_promotions(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    s = School(spark, base)
    log = lifecycle.promotion_log(s.transitions, s.students, s.profiles)
    return lifecycle.recent_promotions(log, k)


def delete_rows(spark: SparkSession, tables: dict[str, DataFrame],
                requests: dict[str, DataFrame]) -> DataFrame:
    """Delete rows by id with everything that depends on them; publish all tables together.

    ``tables`` should hold every table that refers to a requested one (``deletion.REFERENCES``).
    """
    summary, kept = deletion.delete_rows(tables, requests)
    return publish_snapshot(spark, new_run_dir(spark, "delete_rows"), {**kept, "summary": summary})["summary"]
