"""The student change feed: current snapshot, audit diff and bills owed on change.

The feed is delivered at least once and out of event order. Each change_id
counts once; per student the change with the latest ``changed_at`` (ties by
greater change_id) decides the current row, whatever the arrival order, so
applying the feed in any split into batches gives the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import with_neighbour
from ..functions.times import instant, utc_text
from ..sources.schemas import STUDENT_ROW

ROW_FIELDS = [f.name for f in STUDENT_ROW.fields]


_DELIVERY_ORDER = ("ingested_at", "student_id", "changed_at", "op", "changed_by", "before", "after")


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id.

    Redeliveries normally carry the same content; when two deliveries of one
    change_id differ, the first delivered (earliest ingested_at, then the
    smallest content) wins, so the choice never depends on partitioning.
    """
    first = changes.groupBy("change_id").agg(F.min(F.struct(*_DELIVERY_ORDER)).alias("_c"))
    return first.select("change_id", *[F.col(f"_c.{c}").alias(c) for c in _DELIVERY_ORDER])


def latest_state(changes: DataFrame) -> DataFrame:
    """Per student: the newest change (by changed_at, then change_id) and the
    number of distinct changes. DELETEs are kept as tombstones.

    A plain aggregate (max of a struct), so a student with very many changes
    costs one partial row per task.
    """
    return (changes.groupBy("student_id")
            .agg(F.max(F.struct("changed_at", "change_id", "op", "after")).alias("_last"),
                 F.count("*").alias("change_count")))


def snapshot_from_state(state: DataFrame) -> DataFrame:
    """Current rows: students whose newest change is not a DELETE."""
    live = state.where(F.col("_last.op") != "DELETE")
    return live.select("student_id", *[F.col(f"_last.after.{f}").alias(f) for f in ROW_FIELDS],
                       F.col("_last.change_id").alias("last_change_id"),
                       F.col("_last.changed_at").alias("last_changed_at"),
                       F.col("change_count").cast("bigint").alias("change_count"))


def apply_student_changes(changes: DataFrame) -> DataFrame:
    """Merge the whole feed into the current student snapshot."""
    return snapshot_from_state(latest_state(distinct_changes(changes)))


def student_history(changes: DataFrame) -> DataFrame:
    """Periods in which a student kept the same class and status, by event time.

    Of a student's changes at one instant the last (by change_id) counts. A DELETE ends the period that is open;
    valid_to is NULL while a period is open. A student with very many changes is never gathered in one task.
    """
    state = F.struct("change_id", (F.col("op") != "DELETE").alias("live"), F.col("after.class_id").alias("class_id"),
                     F.col("after.status").alias("status"))
    last = (distinct_changes(changes).groupBy("student_id", "changed_at").agg(F.max(state).alias("_s"))
            .select("student_id", "changed_at", "_s.live", "_s.class_id", "_s.status"))
    seen = with_neighbour(last, ["student_id"], ["changed_at"], ["live", "class_id", "status"], "before")
    was_live = F.coalesce(F.col("before.live"), F.lit(False))
    same = F.col("before").eqNullSafe(F.struct("live", "class_id", "status"))
    turns = seen.where(F.when(F.col("live"), ~was_live | ~same).otherwise(was_live)).drop("before")
    ends = with_neighbour(turns, ["student_id"], ["changed_at"], ["changed_at"], "next", following=True)
    return ends.where("live").select("student_id", F.col("changed_at").alias("valid_from"),
                                     F.col("next.changed_at").alias("valid_to"), "class_id", "status")


def _row_struct(prefix: str) -> F.Column:
    return F.struct(*[F.col(f"{prefix}.{f}").alias(f) for f in ROW_FIELDS])


def audit_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots into INSERT, UPDATE and DELETE rows (NULL equals NULL).

    Unchanged students give no row; a snapshot diff cannot see no-op updates.
    """
    b = before.select(F.col("student_id").alias("_bid"),
                      F.struct(*ROW_FIELDS).alias("before_row"))
    a = after.select(F.col("student_id").alias("_aid"), F.struct(*ROW_FIELDS).alias("after_row"))
    j = b.join(a, b["_bid"] == a["_aid"], "full_outer")
    action = (F.when(F.col("_bid").isNull(), F.lit("INSERT"))
              .when(F.col("_aid").isNull(), F.lit("DELETE"))
              .when(~F.col("before_row").eqNullSafe(F.col("after_row")), F.lit("UPDATE")))
    return (j.withColumn("action", action).where(F.col("action").isNotNull())
            .select(F.coalesce(F.col("_aid"), F.col("_bid")).alias("record_id"), "action",
                    "before_row", "after_row"))


def audit_rows(diff: DataFrame, table: str, actor, as_of) -> DataFrame:
    """Audit-log rows (JSON before and after, NULL fields kept) for a diff."""
    opts = {"ignoreNullFields": "false"}
    return diff.select(
        F.xxhash64(F.lit(table), F.col("record_id"), F.col("action"), F.lit(utc_text(as_of)))
        .alias("id"),
        F.lit(table).alias("table_name"), "record_id", "action",
        F.lit(actor).cast("bigint").alias("changed_by"),
        F.when(F.col("before_row").isNotNull(), F.to_json("before_row", opts)).alias("before_data"),
        F.when(F.col("after_row").isNotNull(), F.to_json("after_row", opts)).alias("after_data"),
        instant(as_of).alias("created_at"))


def triggering_changes(changes: DataFrame) -> DataFrame:
    """Changes that owe bills: inserts, and updates that change class or
    status (NULL-safe), leaving the student active with a class."""
    c = distinct_changes(changes)
    moved = (~F.col("before.class_id").eqNullSafe(F.col("after.class_id"))
             | ~F.col("before.status").eqNullSafe(F.col("after.status")))
    trig = ((F.col("op") == "INSERT") | ((F.col("op") == "UPDATE") & moved))
    return c.where(trig & (F.col("after.status") == "active")
                   & F.col("after.class_id").isNotNull())


def owed_by_change(triggers: DataFrame, structures: DataFrame, accounts: DataFrame) -> DataFrame:
    """(student, structure, price, change_id) owed because of triggering changes: every
    unarchived price of the new class that the student lacks, with the first change to that class.

    A student's bills meet the student's few classes, not each owed price, so what is sorted
    grows with the changes and bills. Only the result has a row for every price.
    """
    prices = structures.where(~F.coalesce(F.col("archived"), F.lit(False))).select(
        F.col("id").alias("fee_structure_id"), "class_id", "expected_amount").dropDuplicates(["fee_structure_id", "class_id"])
    moves = (triggers.groupBy("student_id", F.col("after.class_id").alias("class_id"))
             .agg(F.min("change_id").alias("change_id")))
    billed = accounts.groupBy("student_id").agg(F.collect_set("fee_structure_id").alias("_billed"))
    has_bill = F.coalesce(F.array_contains("_billed", F.col("fee_structure_id")), F.lit(False))
    return (moves.join(billed, "student_id", "left").join(prices, "class_id").where(~has_bill)
            .select("student_id", "fee_structure_id", "expected_amount", "change_id"))


def provision_on_change(changes: DataFrame, structures: DataFrame,
                        accounts: DataFrame) -> DataFrame:
    """One row per (student, structure) owed because of the feed; the first
    (smallest) triggering change is kept."""
    return owed_by_change(triggering_changes(changes), structures, accounts).withColumnRenamed("change_id", "first_change_id")


# Cross-check SQL (DuckDB dialect).
DISTINCT_CHANGES_SQL = """
SELECT DISTINCT ON (change_id) * FROM student_changes
ORDER BY change_id, ingested_at, student_id, changed_at, op, changed_by NULLS FIRST,
         before NULLS FIRST, after NULLS FIRST
"""


def _snapshot_sql(where: str = "true") -> str:
    fields = ", ".join(f"after.{f} AS {f}" for f in ROW_FIELDS)
    return f"""
SELECT student_id, {fields}, change_id AS last_change_id, changed_at AS last_changed_at,
       change_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY changed_at DESC, change_id DESC)
              AS rn,
            count(*) OVER (PARTITION BY student_id) AS change_count
  FROM ({DISTINCT_CHANGES_SQL}) WHERE {where}
) WHERE rn = 1 AND op <> 'DELETE'
"""


APPLY_STUDENT_CHANGES_SQL = _snapshot_sql()

_FIELDS = ", ".join(f"'{f}': x.{f}" for f in ROW_FIELDS)
AUDIT_CHANGES_SQL = f"""
WITH b AS ({_snapshot_sql("changed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'")}),
a AS ({APPLY_STUDENT_CHANGES_SQL}),
d AS (
  SELECT coalesce(a.student_id, b.student_id) AS record_id,
         CASE WHEN b.student_id IS NULL THEN 'INSERT' WHEN a.student_id IS NULL THEN 'DELETE'
              WHEN (b.full_name, b.admission_number, b.class_id, b.status, b.parent_phone, b.notes)
                   IS DISTINCT FROM
                   (a.full_name, a.admission_number, a.class_id, a.status, a.parent_phone, a.notes)
              THEN 'UPDATE' END AS action,
         CASE WHEN b.student_id IS NOT NULL THEN {{'full_name': b.full_name,
              'admission_number': b.admission_number, 'class_id': b.class_id, 'status': b.status,
              'parent_phone': b.parent_phone, 'notes': b.notes}} END AS before_row,
         CASE WHEN a.student_id IS NOT NULL THEN {{'full_name': a.full_name,
              'admission_number': a.admission_number, 'class_id': a.class_id, 'status': a.status,
              'parent_phone': a.parent_phone, 'notes': a.notes}} END AS after_row
  FROM b FULL OUTER JOIN a ON a.student_id = b.student_id
)
SELECT * FROM d WHERE action IS NOT NULL
"""

PROVISION_ON_CHANGE_SQL = """
WITH c AS (""" + DISTINCT_CHANGES_SQL + """),
t AS (
  SELECT * FROM c
  WHERE (op = 'INSERT' OR (op = 'UPDATE' AND (before.class_id IS DISTINCT FROM after.class_id
                                              OR before.status IS DISTINCT FROM after.status)))
    AND after.status = 'active' AND after.class_id IS NOT NULL
)
SELECT t.student_id, fs.id AS fee_structure_id, any_value(fs.expected_amount) AS expected_amount,
       min(t.change_id) AS first_change_id
FROM t JOIN fee_structures fs ON fs.class_id = t.after.class_id
WHERE NOT coalesce(fs.archived, false)
  AND NOT EXISTS (SELECT 1 FROM fee_accounts a
                  WHERE a.student_id = t.student_id AND a.fee_structure_id = fs.id)
GROUP BY t.student_id, fs.id
"""

STREAM_AUDIT_LOG_SQL = """
SELECT change_id, 'students' AS table_name, student_id AS record_id, op AS action, changed_by,
       changed_at, before, after
FROM (""" + DISTINCT_CHANGES_SQL + """)
"""

STUDENT_HISTORY_SQL = """
WITH c AS (""" + DISTINCT_CHANGES_SQL + """),
l AS (SELECT DISTINCT ON (student_id, changed_at) student_id, changed_at, op, after.class_id AS class_id,
             after.status AS status
      FROM c ORDER BY student_id, changed_at, change_id DESC),
p AS (SELECT *, row_number() OVER w AS n, lag(op) OVER w AS old_op, lag(class_id) OVER w AS old_class,
             lag(status) OVER w AS old_status
      FROM l WINDOW w AS (PARTITION BY student_id ORDER BY changed_at)),
t AS (SELECT * FROM p WHERE CASE WHEN op = 'DELETE' THEN n > 1 AND old_op <> 'DELETE'
        ELSE n = 1 OR old_op = 'DELETE' OR (class_id, status) IS DISTINCT FROM (old_class, old_status) END),
e AS (SELECT *, lead(changed_at) OVER (PARTITION BY student_id ORDER BY changed_at) AS valid_to FROM t)
SELECT student_id, changed_at AS valid_from, valid_to, class_id, status FROM e WHERE op <> 'DELETE'
"""
