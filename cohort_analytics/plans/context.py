"""Shared derived inputs of the jobs: judged payments, ledger, bill positions."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import ledger, payments
from ..sources.sinks import materialize
from ..sources.tables import SchoolTables


class School(SchoolTables):
    """Tables of one school folder plus the derived ledger views every report uses."""

    def __init__(self, spark: SparkSession, base: str):
        super().__init__(spark, base)

    @cached_property
    def judged_payments(self) -> DataFrame:
        return payments.judge_payments(self.payments, self.accounts, self.structures)

    @cached_property
    def ledger(self) -> DataFrame:
        """Accepted payments, one row per id, for plans that read them once."""
        return payments.accept_payments(self.payments, self.accounts, self.structures)

    @cached_property
    def stored_ledger(self) -> DataFrame:
        """Accepted payments as a stored table, for jobs that read them several times."""
        return materialize(self.ledger, "ledger")

    @cached_property
    def payment_totals(self) -> DataFrame:
        return payments.payment_totals(payments.accept_payments(
            self.payments, self.accounts, self.structures, ("student_fee_account_id", "amount")))

    @cached_property
    def positions(self) -> DataFrame:
        return ledger.bill_positions(self.accounts, self.structures, self.classes,
                                     self.payment_totals)

    @cached_property
    def student_balances(self) -> DataFrame:
        return ledger.student_balances(self.positions)
