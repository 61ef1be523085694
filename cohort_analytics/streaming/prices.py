"""Bills created and repriced as price events stream in.

Spark's state store keeps one row per price: its latest 'added' and its latest
'changed' event by event time. Both are maxima, so events that arrive twice,
late or in another order lead to the same state, and the state grows with the
price list, not with the feed.

A micro-batch hands over the prices it touched. Their bills are then written
as a whole, one partition per price, from the stored bills, the students and
the bills created before. A replayed batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sequence import global_ordinal
from ..sources.schemas import SCHEMAS
from ..sources.sinks import materialize
from ..sources.tables import SchoolTables
from .feeds import read_or_empty, run_available, start_continuous, write_partitions

FEED_SCHEMA = T.StructType([
    T.StructField("fee_structure_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("class_id", T.LongType()), T.StructField("expected_amount", T.DecimalType(12, 2)),
    T.StructField("event_at", T.TimestampType())])
BATCH_IDS = 1 << 32  # ids reserved for the bills of one batch


def price_state(events: DataFrame) -> DataFrame:
    """Per price: the class and amount it was added with and the amount it was last changed to."""
    added = F.when(F.col("kind") == "added", F.struct("event_at", "class_id", "expected_amount"))
    changed = F.when(F.col("kind") == "changed", F.struct("event_at", "expected_amount"))
    return events.groupBy("fee_structure_id").agg(F.max(added).alias("added"),
                                                  F.max(changed).alias("changed"))


class PriceFeedJob:
    """Structured Streaming over a folder of price events (``FEED_SCHEMA``).

    An added price bills every active student of its class who has no bill for it; a changed
    price sets the amount of all its bills, paid or not. Events without a price id are ignored.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, feed_dir: str, state_dir: str):
        self.spark = spark
        self.tables = SchoolTables(spark, tables_dir)
        self.feed_dir = feed_dir
        self.state = state_dir.rstrip("/")
        bill = SCHEMAS["fee_accounts"]
        self.created_schema = T.StructType([*bill.fields, T.StructField("batch", T.LongType())])
        self.bill_schema = T.StructType([*bill.fields, T.StructField("origin", T.StringType())])

    def run(self) -> None:
        """Process every file now in the feed folder, then stop (restartable)."""
        run_available(self.spark, self.feed_dir, FEED_SCHEMA, self.state, self._batch, price_state)

    def start(self, every: str = "1 minute"):
        """Run continuously, one micro-batch every ``every``."""
        return start_continuous(self.spark, self.feed_dir, FEED_SCHEMA, self.state, self._batch,
                                every, price_state)

    def _batch(self, touched: DataFrame, batch_id: int) -> None:
        prices = materialize(touched.where(F.col("fee_structure_id").isNotNull()), "touched_prices")
        self._create_bills(prices, batch_id)
        now = prices.select(F.col("fee_structure_id").alias("_price"), "added", "changed")
        change = F.col("changed.expected_amount")

        def on_touched(bills: DataFrame, otherwise, origin) -> DataFrame:
            j = bills.join(now, bills["fee_structure_id"] == now["_price"])
            amount = F.when(F.col("changed").isNotNull(), change).otherwise(otherwise)
            return j.withColumn("expected_amount", amount).withColumn("origin", origin) \
                .select(*self.bill_schema.fieldNames())

        stored = on_touched(self.tables.accounts, F.col("expected_amount"),
                            F.when(F.col("changed").isNotNull(), "repriced").otherwise("kept"))
        created = on_touched(self._created(), F.col("added.expected_amount"), F.lit("created"))
        write_partitions(stored.unionByName(created), f"{self.state}/bills", ["fee_structure_id"])

    def _created(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.state}/created", self.created_schema)

    def _create_bills(self, prices: DataFrame, batch_id: int) -> None:
        """Bill the classes of prices that no earlier batch billed, one partition per price."""
        earlier = self._created().where(F.col("batch") < batch_id).select("fee_structure_id")
        new = (prices.where(F.col("added").isNotNull()).join(earlier, "fee_structure_id", "left_anti")
               .select("fee_structure_id", F.col("added.class_id").alias("_class"),
                       F.col("added.expected_amount").alias("expected_amount"),
                       F.col("added.event_at").alias("created_at")))
        active = self.tables.students.where(F.col("status") == "active").select(
            F.col("id").alias("student_id"), "class_id")
        billed = self.tables.accounts.select("student_id", "fee_structure_id")
        pairs = (active.join(new, active["class_id"] == new["_class"])
                 .join(billed, ["student_id", "fee_structure_id"], "left_anti"))
        numbered = global_ordinal(pairs, [F.col("fee_structure_id"), F.col("student_id")], "_ord")
        # Ids follow the stored ones, in a range of their own per batch: a replay gives them again.
        last = self.tables.accounts.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
        write_partitions(
            numbered.withColumns({"id": last + F.lit(batch_id * BATCH_IDS) + F.col("_ord"),
                                  "updated_at": F.col("created_at"), "batch": F.lit(batch_id).cast("long")})
            .select(*self.created_schema.fieldNames()), f"{self.state}/created", ["fee_structure_id"])

    def bills(self) -> DataFrame:
        """The whole bill table with ``origin``: 'created', 'repriced' or 'kept'."""
        written = read_or_empty(self.spark, f"{self.state}/bills", self.bill_schema)
        untouched = self.tables.accounts.join(written.select("fee_structure_id").distinct(),
                                              "fee_structure_id", "left_anti")
        return (untouched.withColumn("origin", F.lit("kept")).select(*self.bill_schema.fieldNames())
                .unionByName(written.select(*self.bill_schema.fieldNames())))


# Cross-check SQL (DuckDB dialect) over price events in ``price_events``.
PRICED_BILLS_SQL = """
WITH added AS (SELECT fee_structure_id, max_by(class_id, event_at) AS class_id,
                      max_by(expected_amount, event_at) AS price
               FROM price_events WHERE kind = 'added' GROUP BY 1),
changed AS (SELECT fee_structure_id, max_by(expected_amount, event_at) AS price
            FROM price_events WHERE kind = 'changed' GROUP BY 1)
SELECT a.student_id, a.fee_structure_id, coalesce(c.price, a.expected_amount) AS expected_amount,
       CASE WHEN c.price IS NULL THEN 'kept' ELSE 'repriced' END AS origin
FROM fee_accounts a LEFT JOIN changed c USING (fee_structure_id)
UNION ALL
SELECT s.id, n.fee_structure_id, coalesce(c.price, n.price), 'created'
FROM added n JOIN students s ON s.class_id = n.class_id AND s.status = 'active'
LEFT JOIN changed c USING (fee_structure_id)
WHERE NOT EXISTS (SELECT 1 FROM fee_accounts a
                  WHERE a.student_id = s.id AND a.fee_structure_id = n.fee_structure_id)
"""
