"""Pairwise comparison inside groups of any size, in tasks of bounded size.

Members that are known to be linked to their group's centre need no comparison with one
another, only with the open ones. Both kinds are cut into blocks, and each pair of blocks with
open members becomes a unit of its own, so no task ever holds a whole large group. Units are rows
sorted by a key inside shuffled partitions; one Python call then walks over many small units.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT = ["_group", "_left", "_right"]


def block_pairs(members: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Give each row of ``members`` once for every unit it takes part in.

    The boolean column ``open`` marks members that are to be compared with all others. Adds
    ``_group``, ``_left`` and ``_right`` (the unit). Groups without open members, or of one
    member, have nothing to compare and go.
    """
    blocks = (members.groupBy(F.col(group).alias("_group"))
              .agg(F.count_if("open").alias("_open"), F.count("*").alias("_count"))
              .where("_open > 0 and _count > 1")
              .select("_group", F.ceil(F.col("_open") / size).cast("int").alias("_new"),
                      F.ceil((F.col("_count") - F.col("_open")) / size).cast("int").alias("_old")))
    spread = F.xxhash64(member)
    block = F.when(F.col("open"), F.pmod(spread, "_new")).otherwise(
        F.col("_new") + F.pmod(spread, F.greatest("_old", F.lit(1))))
    last = F.when(F.col("open"), F.col("_new") + F.col("_old")).otherwise(F.col("_new")) - 1
    placed = (members.withColumnRenamed(group, "_group").join(blocks, "_group")
              .withColumn("_block", block.cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), last)))
              .where("_other <> _block or _new + _old = 1"))  # a pair of blocks also compares each with itself
    return (placed.withColumn("_left", F.least("_block", "_other"))
            .withColumn("_right", F.greatest("_block", "_other")).drop("_block", "_other", "_new", "_old"))


def compare_units(rows: DataFrame, compare: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Run ``compare`` on the rows of each unit and return what it yields."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, done = None, []

        def units(table: pa.Table, last: bool) -> pa.Table | None:
            keys = np.stack([table[k].to_numpy() for k in UNIT])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            ends = [*cuts[1:], table.num_rows]
            for a, b in list(zip(cuts, ends))[:None if last else -1]:
                if b - a > 1 and (out := compare(table.slice(a, b - a))) is not None:
                    done.append(out)
            return None if last else table.slice(cuts[-1])

        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                rest = units((pa.concat_tables([rest, table]) if rest else table).combine_chunks(), False)
                if done:
                    yield from pa.concat_tables(done).combine_chunks().to_batches()
                    done.clear()
        if rest:
            units(rest.combine_chunks(), True)
            if done:
                yield from pa.concat_tables(done).combine_chunks().to_batches()

    return rows.repartition(*UNIT).sortWithinPartitions(*UNIT).mapInArrow(walk, schema)


def lists_of(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column one after another, and the row of each value."""
    column = table[name].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy(), np.repeat(np.arange(len(column)), lengths)


def overlaps(values: np.ndarray, rows: np.ndarray, count: int, width: int = 8192) -> np.ndarray:
    """Number of values each two of ``count`` rows share; values are distinct within a row.

    Only values of two rows or more can be shared, and ``width`` of them at a time become
    columns of a 0/1 matrix whose product with itself counts them.
    """
    _, codes, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times > 1
    codes = np.where(shared, np.cumsum(shared) - 1, -1)[codes]
    order = np.argsort(codes, kind="stable")
    order = order[np.searchsorted(codes[order], 0):]
    codes, rows = codes[order], rows[order]
    total = np.zeros((count, count), np.float32)
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(codes, [low, low + width])
        table = np.zeros((count, min(width, int(shared.sum()) - low)), np.float32)
        table[rows[a:b], codes[a:b] - low] = 1
        total += table @ table.T
    return total.astype(np.int64)


def forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric 0/1 matrix the first row it can reach."""
    label = np.arange(len(linked))
    while True:
        lowest = np.where(linked, label[None, :], len(label)).min(axis=1, initial=len(label))
        new = np.minimum(label, lowest)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new
