"""Streaming intake of the payment feed: ledger, quarantine, balances, dashboard.

Per micro-batch (files arrive in created_at order):

1. one row per payment id, dropping ids judged by earlier batches (replays);
2. judge the rest with the intake rules; receipts taken by earlier batches
   count as earlier submissions;
3. store judged rows (accepted ones are the ledger, the rest the quarantine),
   partitioned by batch and by the bucket of the bill's student;
4. merge the batch's accepted money into per-bill totals (guarded by the
   batch id, so a replay adds nothing twice), recompute the balances of the
   bills in touched buckets and their dashboard partials, then the one-row
   dashboard from the partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import ledger as ledger_ops
from ..operators import payments as pay_ops
from ..sources.schemas import SCHEMAS
from ..sources.sinks import materialize
from ..sources.tables import SchoolTables
from .feeds import (bucket_of, read_or_empty, run_available, start_continuous,
                    write_partitions)

FEED_SCHEMA = SCHEMAS["fee_payments"]


class PaymentFeedJob:
    def __init__(self, spark: SparkSession, tables_dir: str, feed_dir: str, state_dir: str,
                 buckets: int = 16):
        self.spark = spark
        self.tables = SchoolTables(spark, tables_dir)
        self.feed_dir = feed_dir
        self.state = state_dir.rstrip("/")
        self.buckets = buckets

    def _judged_schema(self) -> T.StructType:
        return T.StructType(list(FEED_SCHEMA.fields) + [
            T.StructField("bill_amount", T.DecimalType(12, 2)),
            T.StructField("price", T.DecimalType(12, 2)),
            T.StructField("outcome", T.StringType()),
            T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())])

    def judged(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.state}/judged", self._judged_schema())

    def run(self) -> None:
        """Process every file now in the feed folder, then stop (restartable)."""
        run_available(self.spark, self.feed_dir, FEED_SCHEMA, self.state, self._batch)

    def start(self, every: str = "1 minute"):
        """Run continuously, one micro-batch every ``every``."""
        return start_continuous(self.spark, self.feed_dir, FEED_SCHEMA, self.state, self._batch,
                                every)

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        t = self.tables
        earlier = self.judged().where(F.col("batch") < batch_id)
        subs = batch.dropDuplicates(["id"]).join(earlier.select("id"), "id", "left_anti")
        taken = earlier.where(F.col("outcome") == pay_ops.ACCEPTED).select("receipt_number")
        judged = pay_ops.judge_payments(subs, t.accounts, t.structures, prior_receipts=taken,
                                        bill_columns=("student_id",))
        judged = (judged.withColumn("bucket", F.when(F.col("outcome") == "unknown_account", F.lit(-1))
                                    .otherwise(bucket_of(F.col("student_id"), self.buckets)))
                  .withColumn("batch", F.lit(batch_id).cast("long"))
                  .select(*self._judged_schema().fieldNames()))
        write_partitions(judged, f"{self.state}/judged", ["batch", "bucket"])
        mine = self.judged().where((F.col("batch") == batch_id) & (F.col("bucket") >= 0))
        self._update_balances(mine, batch_id)

    def _update_totals(self, mine: DataFrame, batch_id: int) -> DataFrame:
        """Merge the batch's accepted money into per-bill totals (a sum, guarded
        by ``through_batch`` so a replayed batch is not added twice). The work
        grows with the bills the batch touched, not with the ledger's age."""
        path = f"{self.state}/totals"
        delta = (mine.where(F.col("outcome") == pay_ops.ACCEPTED)
                 .groupBy(F.col("student_fee_account_id").alias("account_id"), "bucket")
                 .agg(F.sum("amount").alias("paid_sum"), F.count("*").alias("payment_count")))
        schema = T.StructType([
            T.StructField("account_id", T.LongType()), T.StructField("bucket", T.IntegerType()),
            T.StructField("paid_sum", T.DecimalType(22, 2)),
            T.StructField("payment_count", T.LongType()),
            T.StructField("through_batch", T.LongType())])
        touched = delta.select("bucket").distinct()
        old = read_or_empty(self.spark, path, schema).join(touched, "bucket", "left_semi")
        o = old.select(*[F.col(c).alias(f"_o_{c}") for c in old.columns])
        j = o.join(delta, o["_o_account_id"] == delta["account_id"], "full_outer")
        applied = F.coalesce(F.col("_o_through_batch") >= F.lit(batch_id), F.lit(False))
        fresh = F.col("account_id").isNotNull() & ~applied
        merged = j.select(
            F.coalesce(F.col("_o_account_id"), F.col("account_id")).alias("account_id"),
            F.coalesce(F.col("_o_bucket"), F.col("bucket")).alias("bucket"),
            F.when(fresh, F.coalesce(F.col("_o_paid_sum"), F.lit(0)) + F.col("paid_sum"))
            .otherwise(F.col("_o_paid_sum")).cast("decimal(22,2)").alias("paid_sum"),
            F.when(fresh, F.coalesce(F.col("_o_payment_count"), F.lit(0))
                   + F.col("payment_count")).otherwise(F.col("_o_payment_count"))
            .alias("payment_count"),
            F.when(fresh, F.lit(batch_id).cast("long")).otherwise(F.col("_o_through_batch"))
            .alias("through_batch"))
        write_partitions(materialize(merged, "totals_merge"), path, ["bucket"])
        return materialize(touched, "touched_buckets")

    def _update_balances(self, mine: DataFrame, batch_id: int) -> None:
        t = self.tables
        touched = self._update_totals(mine, batch_id)
        totals = self.spark.read.parquet(f"{self.state}/totals").join(touched, "bucket",
                                                                      "left_semi")
        bills = (t.accounts.withColumn("bucket", bucket_of(F.col("student_id"), self.buckets))
                 .join(touched, "bucket", "left_semi"))
        positions = ledger_ops.bill_positions(
            bills.drop("bucket"), t.structures, t.classes,
            totals.select("account_id", "paid_sum", "payment_count"))
        positions = positions.withColumn("bucket", bucket_of(F.col("student_id"), self.buckets))
        write_partitions(positions, f"{self.state}/balances", ["bucket"])
        stored = self.spark.read.parquet(f"{self.state}/balances").join(touched, "bucket",
                                                                        "left_semi")
        owing = F.col("balance") > 0
        parts = stored.groupBy("bucket").agg(
            F.sum("expected_amount").alias("expected"), F.sum("total_paid").alias("collected"),
            F.sum(F.col("expected_amount") * F.greatest(F.col("payment_count"), F.lit(1)))
            .alias("expected_legacy"),
            F.count_distinct(F.when(owing, F.col("student_id"))).alias("owing_students"),
            F.count_if(owing).alias("owing_bills"))
        write_partitions(parts, f"{self.state}/dashboard_parts", ["bucket"])
        all_parts = self.spark.read.parquet(f"{self.state}/dashboard_parts")
        row = all_parts.agg(*[F.sum(c).alias(c) for c in
                              ("expected", "collected", "expected_legacy", "owing_students",
                               "owing_bills")])
        row.write.mode("overwrite").parquet(f"{self.state}/dashboard")

    # Outputs -------------------------------------------------------------
    def ledger(self) -> DataFrame:
        return self.judged().where(F.col("outcome") == pay_ops.ACCEPTED) \
            .select(*pay_ops.PAYMENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.judged().where(F.col("outcome") != pay_ops.ACCEPTED) \
            .select(*pay_ops.PAYMENT_COLUMNS, "outcome")

    def balances(self) -> DataFrame:
        """Every bill whose price exists; bills never paid show 0 paid."""
        t = self.tables
        try:
            stored = self.spark.read.parquet(f"{self.state}/balances")
        except Exception:  # no batch has run yet
            stored = None
        empty = pay_ops.payment_totals(self.ledger().limit(0))
        positions = ledger_ops.bill_positions(t.accounts, t.structures, t.classes, empty)
        if stored is not None:
            upd = stored.select(F.col("id").alias("_u"), F.col("total_paid").alias("_paid"),
                                F.col("balance").alias("_bal"), F.col("status").alias("_st"))
            positions = (positions.join(upd, positions["id"] == upd["_u"], "left")
                         .withColumn("total_paid", F.coalesce(F.col("_paid"), F.col("total_paid")))
                         .withColumn("balance", F.coalesce(F.col("_bal"), F.col("balance")))
                         .withColumn("status", F.coalesce(F.col("_st"), F.col("status"))))
        return positions.select("id", "student_id", "fee_structure_id", "expected_amount",
                                "total_paid", "balance", "status")

    def dashboard(self) -> DataFrame:
        """The one-row fee summary kept current after each micro-batch.

        Buckets no payment ever touched are summarised from the bills alone.
        """
        t = self.tables
        empty = pay_ops.payment_totals(self.ledger().limit(0))
        positions = ledger_ops.bill_positions(t.accounts, t.structures, t.classes, empty) \
            .withColumn("bucket", bucket_of(F.col("student_id"), self.buckets))
        try:
            done = self.spark.read.parquet(f"{self.state}/dashboard_parts")
        except Exception:  # no batch has run yet
            done = self.spark.createDataFrame([], "bucket int, expected decimal(38,2), "
                                              "collected decimal(38,2), "
                                              "expected_legacy decimal(38,2), "
                                              "owing_students bigint, owing_bills bigint")
        owing = F.col("balance") > 0
        untouched = (positions.join(done.select("bucket"), "bucket", "left_anti")
                     .groupBy("bucket").agg(
                         F.sum("expected_amount").alias("expected"),
                         F.sum("total_paid").alias("collected"),
                         F.sum("expected_amount").alias("expected_legacy"),
                         F.count_distinct(F.when(owing, F.col("student_id")))
                         .alias("owing_students"),
                         F.count_if(owing).alias("owing_bills")))
        allp = done.unionByName(untouched)
        agg = allp.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in
                         ("expected", "collected", "expected_legacy", "owing_students",
                          "owing_bills")])
        exp = F.col("expected").cast("decimal(18,2)")
        col = F.col("collected").cast("decimal(18,2)")
        return agg.select(exp.alias("total_expected"), col.alias("total_collected"),
                          (exp - col).cast("decimal(18,2)").alias("total_outstanding"),
                          F.col("owing_students").cast("bigint").alias("students_with_balance"),
                          (F.col("expected_legacy") - col).cast("decimal(18,2)")
                          .alias("total_outstanding_legacy"),
                          F.col("owing_bills").cast("bigint").alias("students_with_balance_legacy"))
