"""Fee ledger jobs: each reads a school folder and returns (or publishes) one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sequence import rank_small
from ..operators import ledger, payments
from ..session import new_run_dir
from ..sources.sinks import publish_snapshot
from .context import School


def account_balances(spark: SparkSession, base: str) -> DataFrame:
    """Paid and owed per bill; the balances table is published as a snapshot."""
    school = School(spark, base)
    result = ledger.account_balances(school.positions)
    out = publish_snapshot(spark, new_run_dir(spark, "account_balances"),
                           {"account_balances": result})
    return out["account_balances"]


def student_balances(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    return school.student_balances.select("student_id", "account_count", "fee_expected",
                                          "total_paid", "balance", "payment_status")


def fee_structure_overview(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    return ledger.fee_structure_overview(school.structures, school.classes, school.positions)


def fee_dashboard(spark: SparkSession, base: str) -> DataFrame:
    return ledger.dashboard_row(School(spark, base).positions)


def term_statement(spark: SparkSession, base: str) -> DataFrame:
    return ledger.term_statement(School(spark, base).positions)


def promotion_status(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    return ledger.promotion_status(school.students, school.classes, school.positions)


def student_fee_overview(spark: SparkSession, base: str) -> DataFrame:
    return ledger.student_fee_overview(School(spark, base).positions)


def fee_payment_history(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    return ledger.fee_payment_history(school.ledger, school.accounts, school.structures,
                                      school.classes)


def collection_by_term(spark: SparkSession, base: str) -> DataFrame:
    return ledger.collection_by_term(School(spark, base).positions)


def student_payment_history(spark: SparkSession, base: str) -> DataFrame:
    return ledger.student_payment_history(fee_payment_history(spark, base))


def student_fee_document(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    return ledger.student_fee_document(school.students, school.structures, school.positions)


def statement_export(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    return ledger.statement_export(school.positions, school.students, school.classes)


def recent_payments(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k latest accepted payments by payment date (a top-k report)."""
    school = School(spark, base)
    hist = ledger.fee_payment_history(school.ledger, school.accounts, school.structures,
                                      school.classes)
    order = [F.col("payment_date").desc_nulls_last(), F.col("id").desc()]
    return (rank_small(hist.orderBy(*order).limit(k), order, "rank")
            .select("rank", "id", "student_id", "amount", "receipt_number", "payment_date",
                    "class_name"))


def record_payments(spark: SparkSession, base: str) -> DataFrame:
    """Whole payment intake.

    Judges every submission, then publishes together: the ledger (accepted
    payments, each id once), the quarantine (rejected submissions with their
    outcome) and the bills with zero or NULL amounts repaired where they took
    an accepted payment. The run is a full snapshot, so re-running it over the
    same feed writes the same rows and adds no payment twice.
    """
    school = School(spark, base)
    judged = school.judged_payments
    out = publish_snapshot(spark, new_run_dir(spark, "record_payments"), {
        "fee_payments": payments.accepted_payments(judged),
        "payment_quarantine": judged.where(F.col("outcome") != payments.ACCEPTED)
        .select(*payments.PAYMENT_COLUMNS, "outcome"),
        "fee_accounts": payments.repair_on_payment(school.accounts, judged),
    })
    columns = ["id", "student_fee_account_id", "amount", "receipt_number", "payment_date", "outcome"]
    taken = out["fee_payments"].withColumn("outcome", F.lit(payments.ACCEPTED))
    return taken.select(*columns).unionByName(out["payment_quarantine"].select(*columns))


def recent_payment_entries(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k accepted payments entered most recently (by created_at, ties by
    greater id), as a checklist of the latest ledger entries (a top-k report)."""
    school = School(spark, base)
    hist = ledger.fee_payment_history(school.ledger, school.accounts, school.structures,
                                      school.classes)
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    return (rank_small(hist.orderBy(*order).limit(k), order, "rank")
            .select("rank", "id", "student_id", "amount", "receipt_number", "payment_date",
                    "created_at", "class_name"))


def month_end_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Every payment submission accounted for by month of entry, and what is owed carried forward."""
    school = School(spark, base)
    return ledger.month_end_reconciliation(school.judged_payments, school.accounts)


def daily_takings(spark: SparkSession, base: str) -> DataFrame:
    """What each cashier took in per day of entry and payment method."""
    return ledger.daily_takings(School(spark, base).ledger)


def bill_settlement(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    """When each bill was paid off and by which payment."""
    school = School(spark, base)
    ledger_rows = payments.accept_payments(school.payments, school.accounts, school.structures,
                                           ("id", "student_fee_account_id", "amount", "payment_date"))
    return ledger.bill_settlement(school.accounts, school.structures, ledger_rows, as_of)
