"""Deleting rows together with what refers to them.

``REFERENCES`` lists every column that names a row of another table and what happens to the
naming row when that row is deleted: it goes too (cascade), loses the reference (clear), or
keeps the named row from being deleted (refuse).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize

CASCADE, CLEAR, REFUSE = "cascade", "clear", "refuse"

# (table, column, table it names, rule)
REFERENCES = (
    ("fee_structures", "class_id", "classes", CASCADE),
    ("class_assignments", "class_id", "classes", CASCADE),
    ("students", "class_id", "classes", CLEAR),
    ("fee_accounts", "fee_structure_id", "fee_structures", CASCADE),
    ("fee_accounts", "student_id", "students", CASCADE),
    ("marks", "student_id", "students", CASCADE),
    ("student_transitions", "student_id", "students", CASCADE),
    ("fee_payments", "student_fee_account_id", "fee_accounts", CASCADE),
    ("class_assignments", "teacher_id", "staff_profiles", CASCADE),
    ("students", "deleted_by", "staff_profiles", CLEAR),
    ("student_transitions", "created_by", "staff_profiles", CLEAR),
    ("students", "created_by", "staff_profiles", REFUSE),
    ("fee_payments", "recorded_by", "staff_profiles", REFUSE),
    ("marks", "updated_by", "staff_profiles", REFUSE),
)

# A table comes after those whose deletions reach it, and after those that can refuse its own deletions.
ORDER = ("classes", "students", "fee_structures", "fee_accounts", "fee_payments", "marks",
         "staff_profiles", "class_assignments", "student_transitions")


def _hits(df: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: whether ``column`` names one of ``ids`` (a table of distinct ids)."""
    named = ids.select(F.col("id").alias("_id"), F.lit(True).alias(flag))
    return df.join(named, df[column] == named["_id"], "left").drop("_id")


def _any(flags: list[str]):
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(f), F.lit(False)) for f in flags], F.lit(False))


def delete_rows(tables: dict[str, DataFrame],
                requests: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the requested rows (``requests[table](id)``) and follow all references to them.

    Only rows that stay can refuse a deletion: a payment that goes with its bill no longer holds its
    recorder. References among ``tables`` are followed; ids that a table does not hold, and NULLs, name nothing.

    Returns one row per table (rows_deleted, rows_cleared: kept rows that lost a reference, rows_refused:
    requested rows that stay) and the tables after the deletion.
    """
    gone: dict[str, DataFrame] = {}
    marked: dict[str, DataFrame] = {}
    for table in (t for t in ORDER if t in tables):
        df, deleting = tables[table], []
        if table in requests:
            asked = requests[table].select("id").distinct()
            df = _hits(df, "id", asked, "_asked")
            holders = [marked[child].where(~F.col("_gone")).select(F.col(column).alias("id")).distinct()
                       for child, column, parent, rule in REFERENCES
                       if parent == table and rule == REFUSE and child in marked]
            if holders:
                held = holders[0]
                for more in holders[1:]:
                    held = held.unionByName(more)
                df = _hits(df, "id", held.join(asked, "id", "left_semi").distinct(), "_held")
            else:
                df = df.withColumn("_held", F.lit(None).cast("boolean"))
            df = df.withColumn("_refused", _any(["_asked"]) & _any(["_held"]))
            df = df.withColumn("_wanted", _any(["_asked"]) & ~F.col("_refused"))
            deleting.append("_wanted")
        for i, (child, column, parent, rule) in enumerate(REFERENCES):
            if child == table and parent in gone and rule == CASCADE:
                df = _hits(df, column, gone[parent], f"_hit{i}")
                deleting.append(f"_hit{i}")
        if "_refused" not in df.columns:
            df = df.withColumn("_refused", F.lit(False))
        marked[table] = df.withColumn("_gone", _any(deleting)).select(*tables[table].columns, "_gone", "_refused")
        if deleting and any(parent == table for _, _, parent, _ in REFERENCES):
            gone[table] = materialize(marked[table].where("_gone").select("id").distinct(), f"deleted_{table}")
    # Once all deletions are known, the rows that stay lose what named deleted ones.
    for table, df in marked.items():
        clearing = []
        for i, (child, column, parent, rule) in enumerate(REFERENCES):
            if child == table and parent in gone and rule == CLEAR:
                df = _hits(df, column, gone[parent], f"_hit{i}") \
                    .withColumn(column, F.when(F.col(f"_hit{i}").isNull(), F.col(column)))
                clearing.append(f"_hit{i}")
        marked[table] = df.withColumn("_cleared", ~F.col("_gone") & _any(clearing)) \
            .select(*tables[table].columns, "_gone", "_cleared", "_refused")
    summary = None
    for table, df in marked.items():
        part = df.agg(F.lit(table).alias("table_name"), F.count_if("_gone").alias("rows_deleted"),
                      F.count_if("_cleared").alias("rows_cleared"), F.count_if("_refused").alias("rows_refused"))
        summary = part if summary is None else summary.unionByName(part)
    kept = {t: df.where(~F.col("_gone")).drop("_gone", "_cleared", "_refused") for t, df in marked.items()}
    return summary, kept
