"""Consecutive numbering of rows in a global order, without a global window.

A window with no partition moves every row into one task. Instead the rows
are range-partitioned on the order (Spark samples the bounds, so partitions
are balanced, and adaptive execution chooses their number by the size of the
rows), sorted within each partition and numbered locally; the only
global step is a running sum over one count per partition, a table as small
as the partition count.

The numbered rows are used twice (for the per-partition counts and for the
rows themselves). Range bounds come from sampling, and two evaluations could
sample differently, so the tagged rows are materialised once (written below
the checkpoint folder, else persisted).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal",
                   start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (which must be total)."""
    tagged = (df.repartitionByRange(*[partitions] * bool(partitions), *order)
              .sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = (tagged.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    tagged = materialize(tagged, "numbered")
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_part", "inner")
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + F.lit(start))
            .drop("_mid", "_part", "_local", "_off"))


def rank_small(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of an already bounded result (a top-k or one page)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def append_ids(rows: DataFrame, existing: DataFrame, order: list[Column],
               name: str = "id", key: str = "id") -> DataFrame:
    """Give new rows ids after the largest existing one, consecutively in ``order``.

    The largest id is a scalar subquery; numbering uses ``global_ordinal``.
    Re-running over the same inputs gives the same ids.
    """
    top = existing.select(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    numbered = global_ordinal(rows, order, "_ord")
    return numbered.withColumn(name, top + F.col("_ord")).drop("_ord")


def grouped_ordinal(df: DataFrame, group: list[str], order: list[Column], name: str = "ordinal",
                    partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each group following ``order`` (which must be
    total within a group), without a window over a whole group.

    Rows are range-partitioned on (group, order) and numbered locally; a
    group that spans several partitions takes, in each, the count of its rows
    in earlier partitions. That offset table has at most groups + partitions
    rows; whether to broadcast it is left to the optimizer.
    """
    keys = [F.col(g).asc_nulls_first() for g in group] + order
    tagged = (df.repartitionByRange(*[partitions] * bool(partitions), *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = (tagged.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    tagged = materialize(tagged, "numbered")
    gk = [F.col(g).alias(f"_g_{g}") for g in group]
    spans = (tagged.groupBy(*gk, "_part")
             .agg(F.count("*").alias("_n"), F.min("_local").alias("_first")))
    w = (Window.partitionBy(*[f"_g_{g}" for g in group]).orderBy("_part")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = spans.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    cond = [tagged[g].eqNullSafe(offsets[f"_g_{g}"]) for g in group] + \
        [tagged["_part"] == offsets["_part"]]
    joined = tagged.join(offsets, cond, "inner")
    return (joined.withColumn(name, F.col("_off") + F.col("_local") - F.col("_first") + F.lit(1))
            .drop(*[f"_g_{g}" for g in group], "_mid", "_local", "_n", "_first", "_off")
            .drop(offsets["_part"]).drop(tagged["_part"]))


def with_neighbour(df: DataFrame, group: list[str], order: list[str], values: list[str], name: str,
                   following: bool = False) -> DataFrame:
    """Add a struct ``name`` with the ``values`` of the previous (or following) row of the same group.

    It is NULL for the first (or last) row. Like ``grouped_ordinal`` this never gathers a group: rows are
    range-partitioned on (group, order), neighbours are found within each partition, and a row at its edge takes
    the edge of the next partition, of which there is one row per partition.
    """
    keys = [F.col(c) for c in (*group, *order)]
    tagged = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_mid", F.monotonically_increasing_id())
    tagged = materialize(tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)), "neighbours")
    row = F.struct(F.struct(*group).alias("group"), F.struct(*values).alias("values"))
    step, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    edges = tagged.groupBy("_part").agg(edge(row, "_mid").alias("_row")).select(
        "_part", step("_row").over(Window.orderBy("_part")).alias("_edge"))
    near = F.coalesce(step(row).over(Window.partitionBy("_part").orderBy("_mid")), F.col("_edge"))
    return (tagged.join(F.broadcast(edges), "_part").withColumn("_near", near)
            .withColumn(name, F.when(F.col("_near.group").eqNullSafe(F.struct(*group)), F.col("_near.values")))
            .drop("_part", "_mid", "_edge", "_near"))


def running_total(df: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the group's rows up to and including this one.

    As in ``grouped_ordinal`` no group is gathered: sums run within range partitions, and a group that spans several
    of them starts each from its sums in the earlier ones.
    """
    keys = [F.col(c) for c in (*group, *order)]
    tagged = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_mid", F.monotonically_increasing_id())
    tagged = materialize(tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)), "running")
    parts = tagged.groupBy("_part", *group).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", *group, F.sum("_sum").over(before).alias("_before")).where(F.col("_before").isNotNull())
    own = F.sum(value).over(Window.partitionBy("_part", *group).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0))
    return (tagged.withColumn("_own", own).join(parts, ["_part", *group], "left")
            .withColumn(name, F.col("_own") + F.coalesce("_before", F.lit(0))).drop("_part", "_mid", "_own", "_before"))
