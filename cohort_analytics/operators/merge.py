"""Generic table changes on immutable snapshots: conform, insert-ignore, upsert, stamp.

Parquet tables have no MERGE; these return the new table as a DataFrame. Keys
are compared with plain equality, so rows with a NULL key never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import append_ids
from ..functions.times import instant
from ..sources.schemas import SCHEMAS
from ..sources.sinks import materialize

# Defaults for columns added to older snapshots: a student without a status is active.
COLUMN_DEFAULTS = {("students", "status"): "active"}


def conform_schema(df: DataFrame, table: str, keep: list[str] | None = None) -> DataFrame:
    """Add missing columns of the declared schema (NULL, or the table's default),
    cast the rest, and put them in declared order, the undeclared ones in ``keep`` last."""
    schema = SCHEMAS[table]
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            default = COLUMN_DEFAULTS.get((table, field.name))
            cols.append(F.lit(default).cast(field.dataType).alias(field.name))
    return df.select(*cols, *(keep or []))


def _one_per_key(rows: DataFrame, keys: list[str], order: str | None, last: bool) -> DataFrame:
    """One row per key: the first (or last) by ``order``, as an aggregate, so a
    key repeated very often still costs one partial row per task."""
    others = [c for c in rows.columns if c not in keys]
    if order is None or not others:
        return rows.dropDuplicates(keys)
    pick = F.max_by if last else F.min_by
    chosen = rows.groupBy(*keys).agg(pick(F.struct(*others), F.col(order)).alias("_row"))
    return chosen.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def insert_ignore(target: DataFrame, rows: DataFrame, keys: list[str],
                  order: str | None = "request_id") -> DataFrame:
    """Append rows whose key is new; existing rows win, and among new rows the
    first by ``order`` wins."""
    first = _one_per_key(rows, keys, order if order in rows.columns else None, last=False)
    new = first.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def merge_rows(target: DataFrame, rows: DataFrame, keys: list[str], columns: list[str],
               order: str | None = "request_id") -> DataFrame:
    """``target`` after the rows, in one pass: a full outer join on the keys.

    A key that exists gets ``columns`` overwritten, NULLs included, and keeps every other value. A new
    key is inserted with all columns the rows have and NULL elsewhere. The last row by ``order`` wins.
    Adds ``outcome`` ('inserted', 'updated' or 'kept').
    """
    last = _one_per_key(rows, keys, order if order in rows.columns else None, last=True)
    old = target.withColumn("_old", F.lit(True))
    new = last.select(*[F.col(c).alias(f"_new_{c}") for c in last.columns], F.lit(True).alias("_hit"))
    j = old.join(new, [old[k] == new[f"_new_{k}"] for k in keys], "full_outer")
    hit, inserted = F.col("_hit").isNotNull(), F.col("_old").isNull()

    def value(c: str):
        if c not in last.columns:
            return F.col(c)
        taken = hit if c in columns else inserted
        return F.when(taken, F.col(f"_new_{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType)

    return j.select(*[value(c).alias(c) for c in target.columns],
                    F.when(inserted, "inserted").when(hit, "updated").otherwise("kept").alias("outcome"))


def number_inserted(merged: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Give inserted rows without an id one each, after the largest of ``target``, in the order of the keys."""
    merged = materialize(merged, "merged")
    without = (F.col("outcome") == "inserted") & F.col("id").isNull()
    numbered = append_ids(merged.where(without).drop("id"), target, [F.col(k) for k in keys])
    return merged.where(~without).unionByName(numbered.select(*merged.columns))


def upsert(target: DataFrame, rows: DataFrame, keys: list[str], columns: list[str],
           order: str | None = "request_id") -> DataFrame:
    """Insert new keys, with new ids; on a key that exists overwrite only ``columns`` and keep
    every other value (including the id). The last row by ``order`` wins."""
    merged = merge_rows(target, rows, keys, columns, order)
    if "id" in target.columns and "id" not in keys:
        merged = number_inserted(merged, target, keys)
    return merged.drop("outcome")


def import_students(export: DataFrame, students: DataFrame, actor: int, as_of) -> DataFrame:
    """Merge an export of students that lacks newer columns, by exact admission number.

    The export's own columns overwrite a student who has the number. A new number is inserted as an active
    student created by ``actor``, with NULL in the other missing columns and a new id. If rows share a number, the
    last by ``export_row`` counts. Rows without a number are left out.

    Returns every student with ``outcome`` and ``existing_id``, the id before the import.
    """
    key = "admission_number"
    given = [c for c in students.columns if c in export.columns]
    order = ["export_row"] if "export_row" in export.columns else []
    rows = conform_schema(export.where(F.col(key).isNotNull()), "students", keep=order)
    rows = stamp_rows(rows, "students", actor, as_of)
    merged = merge_rows(students, rows, [key], [c for c in given if c != key], "export_row")
    touched = F.col("outcome") != "kept"
    merged = merged.withColumns({"existing_id": F.col("id"),
                                 "updated_at": F.when(touched, instant(as_of)).otherwise(F.col("updated_at"))})
    return number_inserted(merged, students, [key])


def stamp_rows(df: DataFrame, table: str, actor, as_of, updating: bool = False) -> DataFrame:
    """Fill the actor and time columns a table has.

    ``created_by`` and ``recorded_by`` are filled only when NULL; ``updated_by``
    on marks is always overwritten; ``updated_at`` is set on update (and on
    insert when empty); ``created_at`` is filled when empty. Columns the table
    lacks are left alone.
    """
    ts = instant(as_of)
    who = F.lit(actor).cast("bigint")
    repl = {}
    for c in ("created_by", "recorded_by"):
        if c in df.columns:
            repl[c] = F.coalesce(F.col(c), who)
    if table == "marks" and "updated_by" in df.columns:
        repl["updated_by"] = who
    if "created_at" in df.columns:
        repl["created_at"] = F.coalesce(F.col("created_at"), ts)
    if "updated_at" in df.columns:
        repl["updated_at"] = ts if updating else F.coalesce(F.col("updated_at"), ts)
    return df.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in df.columns])
