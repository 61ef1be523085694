"""Streaming jobs over the student change feed: audit trail, snapshot, bills.

One handler serves all three outputs. Per micro-batch it

1. keeps one row per change_id (first delivery) and drops changes already
   stored by earlier batches -- the stored changes are the audit trail;
2. merges the batch into per-student state (newest change by event time,
   change count) -- a late, older change cannot overwrite a newer one, a
   DELETE is a tombstone until a newer change, and a replayed batch is never
   counted twice;
3. logs the bills each triggering change owes and appends bills for pairs
   not billed before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import changes as ops
from ..operators import quality
from ..sources.schemas import SCHEMAS
from ..sources.sinks import materialize
from ..sources.tables import SchoolTables
from .feeds import (bucket_of, read_or_empty, run_available, start_continuous,
                    write_partitions)

FEED_SCHEMA = SCHEMAS["student_changes"]


class ChangeFeedJob:
    """Structured Streaming over a folder of change-feed files.

    ``tables_dir`` holds the static tables (prices, bills); ``state_dir`` is a
    folder on shared storage for state, outputs and the checkpoint.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, feed_dir: str, state_dir: str,
                 buckets: int = 16, as_of: str | None = None):
        self.spark = spark
        self.tables = SchoolTables(spark, tables_dir)
        self.feed_dir = feed_dir
        self.state = state_dir.rstrip("/")
        self.buckets = buckets
        self.as_of = as_of

    @property
    def _changes_path(self) -> str:
        return f"{self.state}/changes"

    def _stored_schema(self) -> T.StructType:
        return T.StructType(list(FEED_SCHEMA.fields) + [
            T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())])

    def stored_changes(self) -> DataFrame:
        return read_or_empty(self.spark, self._changes_path, self._stored_schema())

    def run(self) -> None:
        """Process every file now in the feed folder, then stop (restartable)."""
        run_available(self.spark, self.feed_dir, FEED_SCHEMA, self.state, self._batch)

    def start(self, every: str = "1 minute"):
        """Run continuously, one micro-batch every ``every``."""
        return start_continuous(self.spark, self.feed_dir, FEED_SCHEMA, self.state, self._batch,
                                every)

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        fresh = ops.distinct_changes(batch)
        seen = self.stored_changes().where(F.col("batch") < batch_id).select("change_id")
        new = (fresh.join(seen, "change_id", "left_anti")
               .withColumn("batch", F.lit(batch_id).cast("long"))
               .withColumn("bucket", bucket_of(F.col("student_id"), self.buckets)))
        write_partitions(new.select(*self._stored_schema().fieldNames()), self._changes_path,
                         ["batch", "bucket"])
        new = self.stored_changes().where(F.col("batch") == batch_id)
        self._update_snapshot(new, batch_id)
        self._update_bills(new, batch_id)

    def _update_snapshot(self, new: DataFrame, batch_id: int) -> None:
        """Merge the batch into the per-student state of the touched buckets.

        State per student: the newest change (max by changed_at, change_id) and
        the number of distinct changes. Merging is a max and a sum, so arrival
        order does not matter; ``through_batch`` marks rows that already hold
        this batch, so a replayed batch is not counted twice. The work per
        batch grows with the touched students, not with the feed's history.
        """
        path = f"{self.state}/snapshot_state"
        delta = (ops.latest_state(new.drop("batch", "bucket"))
                 .withColumn("bucket", bucket_of(F.col("student_id"), self.buckets)))
        touched = delta.select("bucket").distinct()
        schema = T.StructType(list(delta.schema.fields) + [
            T.StructField("through_batch", T.LongType())])
        old = read_or_empty(self.spark, path, schema).join(touched, "bucket", "left_semi")
        o = old.select(*[F.col(c).alias(f"_o_{c}") for c in old.columns])
        j = o.join(delta, (o["_o_student_id"] == delta["student_id"]), "full_outer")
        applied = F.coalesce(F.col("_o_through_batch") >= F.lit(batch_id), F.lit(False))
        fresh = F.col("student_id").isNotNull() & ~applied
        merged = j.select(
            F.coalesce(F.col("_o_student_id"), F.col("student_id")).alias("student_id"),
            F.when(fresh, F.greatest(F.col("_o__last"), F.col("_last")))
            .otherwise(F.col("_o__last")).alias("_last"),
            F.when(fresh, F.coalesce(F.col("_o_change_count"), F.lit(0))
                   + F.col("change_count")).otherwise(F.col("_o_change_count"))
            .alias("change_count"),
            F.coalesce(F.col("_o_bucket"), F.col("bucket")).alias("bucket"),
            F.when(fresh, F.lit(batch_id).cast("long")).otherwise(F.col("_o_through_batch"))
            .alias("through_batch"))
        write_partitions(materialize(merged, "snapshot_merge"), path, ["bucket"])

    def _update_bills(self, new: DataFrame, batch_id: int) -> None:
        t = self.tables
        owed = ops.owed_by_change(ops.triggering_changes(new.drop("batch", "bucket")),
                                  t.structures, t.accounts)
        write_partitions(owed.withColumn("batch", F.lit(batch_id).cast("long")),
                         f"{self.state}/owed", ["batch"])
        schema = T.StructType(list(owed.schema.fields) + [T.StructField("batch", T.LongType())])
        logged = read_or_empty(self.spark, f"{self.state}/owed", schema)
        before = logged.where(F.col("batch") < batch_id).select("student_id", "fee_structure_id")
        mine = (logged.where(F.col("batch") == batch_id)
                .groupBy("student_id", "fee_structure_id")
                .agg(F.first("expected_amount").alias("expected_amount"))
                .join(before, ["student_id", "fee_structure_id"], "left_anti"))
        bill_schema = T.StructType(list(t.accounts.schema.fields)
                                   + [T.StructField("batch", T.LongType())])
        earlier = read_or_empty(self.spark, f"{self.state}/new_bills", bill_schema) \
            .where(F.col("batch") < batch_id)
        taken = t.accounts.select("id").unionByName(earlier.select("id"))
        bills = quality.new_bills(mine.join(earlier.select("student_id", "fee_structure_id"),
                                            ["student_id", "fee_structure_id"], "left_anti"),
                                  taken, self.as_of or "1970-01-01 00:00:00") \
            .withColumn("batch", F.lit(batch_id).cast("long"))
        write_partitions(bills, f"{self.state}/new_bills", ["batch"])

    # Outputs -------------------------------------------------------------
    def audit_log(self) -> DataFrame:
        """One row per distinct change, no-op updates included."""
        return self.stored_changes().select(
            "change_id", F.lit("students").alias("table_name"),
            F.col("student_id").alias("record_id"), F.col("op").alias("action"),
            "changed_by", "changed_at", "before", "after")

    def snapshot(self) -> DataFrame:
        schema = self.spark.createDataFrame([], "student_id bigint").schema
        try:
            state = self.spark.read.parquet(f"{self.state}/snapshot_state")
        except Exception:  # no batch has run yet
            return self.spark.createDataFrame([], schema)
        return ops.snapshot_from_state(state.drop("bucket", "through_batch"))

    def provisioned(self) -> DataFrame:
        """Bills owed because of the feed, first triggering change per pair."""
        logged = self.spark.read.parquet(f"{self.state}/owed")
        return (logged.groupBy("student_id", "fee_structure_id")
                .agg(F.first("expected_amount").alias("expected_amount"),
                     F.min("change_id").alias("first_change_id")))

    def created_bills(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.state}/new_bills")
