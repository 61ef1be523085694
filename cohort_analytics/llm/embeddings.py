"""Near-duplicate embeddings by sorted projection passes.

In each pass a vector's code is the signs of 62 random projections, one after another. Sorted
by code, similar vectors tend to stand close together, as they share a long run of leading
signs. Vectors of one block of places are compared by cosine in double precision.

Where many vectors are alike, more signs are needed to narrow them down to one block. So each pass
also tells how likely a vector was to meet a partner at the threshold. Vectors that may have missed
one go through more passes among themselves, and once those would cost more than comparing all
that are left with one another, that is done instead.

The links found join vectors to families. In each family all vectors are then compared with one
another, so the number of links is exact however large the family is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import grouped_ordinal
from ..sources.sinks import materialize
from .blocks import UNIT, compare_units, forest, lists_of
from .graph import components

BITS = 62
BLOCK = 768
WINDOW = 128
SIDE = 1024
_PASSES = 1 << 12


def agreement(cosine: float) -> float:
    """Probability that two vectors agree on the sign of a random projection."""
    return 1 - math.acos(cosine) / math.pi


def passes_needed(vectors: int, cosine: float, recall: float) -> int:
    """Passes after which a pair at the threshold has met with probability ``recall``, if vectors are spread evenly.

    The pair must agree on as many leading signs as it takes to narrow all vectors down to one window.
    """
    met = agreement(cosine) ** max(1.0, 2 + math.log2(max(1, vectors) / WINDOW))
    return min(_PASSES - 1, math.ceil(math.log(1 - recall) / math.log(1 - met)))


def projection_codes(vectors: DataFrame, passes: range, seed: int = 11) -> DataFrame:
    """(pass, code, vec_id) of every vector in every pass; vectors of another length are apart."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            table = pa.Table.from_batches([batch])
            values, rows = lists_of(table, "embedding")
            lengths, ids = np.bincount(rows, minlength=len(batch)), table["vec_id"].to_numpy()
            for length in np.unique(lengths).tolist():
                chosen = lengths == length
                matrix = values[chosen[rows]].reshape(-1, length).astype(np.float64)
                matrix /= np.abs(matrix).max(axis=1, keepdims=True)
                for p in passes:
                    planes = np.random.default_rng([seed, length, p]).normal(size=(length, BITS))
                    codes = (matrix @ planes > 0) @ weights
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(codes), length * _PASSES + p)), pa.array(codes), pa.array(ids[chosen])],
                        ["pass", "code", "vec_id"])

    return vectors.mapInArrow(project, "pass bigint, code bigint, vec_id bigint")


def _cosines(unit: pa.Table) -> np.ndarray:
    values, _ = lists_of(unit, "embedding")
    matrix = values.reshape(unit.num_rows, -1).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
    return matrix @ matrix.T


def _joined(cosine: float):
    """Links (a, b) that join the similar vectors of a unit, one for each but the first."""
    def compare(unit: pa.Table) -> pa.Table | None:
        linked = _cosines(unit) >= cosine
        np.fill_diagonal(linked, False)
        some = np.flatnonzero(linked.any(axis=1))
        root, ids = forest(linked[np.ix_(some, some)]), unit["vec_id"].to_numpy()[some]
        moved = root != np.arange(len(root))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]}) if moved.any() else None

    return compare


def _shared_signs(codes: np.ndarray, code: int) -> np.ndarray:
    """Number of leading signs that each code shares with ``code``."""
    differ = codes ^ code
    return BITS - np.frexp((differ & ~(differ >> 1)).astype(np.float64))[1]  # without the next bit none rounds up


def _met(cosine: float, count: int):
    """Links of a block of places, and for each vector the logarithm of its chance to miss a partner there.

    All vectors that share more leading signs with it than the ends of the block do are in the block.
    """
    join, agree = _joined(cosine), agreement(cosine)

    def compare(unit: pa.Table) -> pa.Table:
        places, codes = unit["place"].to_numpy(), unit["code"].to_numpy()
        first, last = places.argmin(), places.argmax()
        none = np.full(len(codes), -1)
        signs = 1 + np.maximum(none if places[first] == 1 else _shared_signs(codes, codes[first]),
                               none if places[last] == count else _shared_signs(codes, codes[last]))
        missed = np.log(np.maximum(1e-9, 1 - np.where(signs > BITS, 0, agree ** signs)))
        offset = places - unit["_left"].to_numpy() * BLOCK
        own = (offset >= -WINDOW // 2) & (offset < BLOCK - WINDOW // 2)  # the others are further from the ends of the next block
        judged = pa.table({"a": unit["vec_id"].to_numpy()[own], "b": pa.nulls(int(own.sum()), pa.int64()), "missed": missed[own]})
        links = join(unit)
        return judged if links is None else pa.concat_tables(
            [judged, links.append_column("missed", pa.nulls(links.num_rows, pa.float64()))])

    return compare


def _partners(cosine: float):
    """For each vector of a unit the input rows it is linked to, each pair of vectors in one unit only."""
    def compare(unit: pa.Table) -> pa.Table | None:
        linked = _cosines(unit) >= cosine
        np.fill_diagonal(linked, False)
        if unit["_left"][0] != unit["_right"][0]:
            block = unit["_block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        others = linked @ unit["members"].to_numpy().astype(np.float64)
        some = others > 0
        return pa.table({"linked_id": unit["vec_id"].to_numpy()[some], "others": others[some].astype(np.int64)}) if some.any() else None

    return compare


def all_pairs(vectors: DataFrame, group: str) -> DataFrame:
    """Rows of ``vectors`` once for every unit they take part in, so that all of a group meet.

    Each block of a group makes a unit with itself and one with each other block.
    """
    blocks = vectors.groupBy(F.col(group).alias("_group")).agg(F.ceil(F.count("*") / SIDE).cast("int").alias("_blocks"))
    placed = (vectors.withColumnRenamed(group, "_group").join(blocks, "_group")
              .withColumn("_block", F.pmod(F.xxhash64("vec_id"), "_blocks").cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    return (placed.withColumn("_left", F.least("_block", "_other"))
            .withColumn("_right", F.greatest("_block", "_other")).drop("_other", "_blocks"))


def family_links(vectors: DataFrame, cosine: float, recall: float) -> DataFrame:
    """Links (a, b) that join similar vectors of ``vectors(vec_id, embedding)`` to families."""
    rest, done, found = vectors.withColumn("missed", F.lit(0.0)), 0, []
    while True:
        count = rest.count()
        passes = max(done, passes_needed(count, cosine, recall))
        if done and not count:
            return materialize(reduce(DataFrame.union, found).distinct(), "links")
        if done and done + passes >= min(_PASSES, count / BLOCK):
            units = all_pairs(rest.withColumn("length", F.size("embedding")), "length")
            found.append(compare_units(units, _joined(cosine), "a bigint, b bigint"))
            return materialize(reduce(DataFrame.union, found).distinct(), "links")
        placed = grouped_ordinal(projection_codes(rest, range(done, done + passes)), ["pass"],
                                 [F.col("code"), F.col("vec_id")], "place")
        block = F.floor(F.col("place") / BLOCK).cast("int")
        near_end = F.col("place") % BLOCK >= BLOCK - WINDOW
        units = (placed.withColumn("_left", F.explode(F.when(near_end, F.array(block, block + 1)).otherwise(F.array(block))))
                 .select(F.col("pass").alias("_group"), "_left", F.lit(0).alias("_right"), "vec_id", "code", "place"))
        met = materialize(compare_units(units.join(rest, "vec_id").select(*UNIT, "vec_id", "code", "place", "embedding"),
                                        _met(cosine, count), "a bigint, b bigint, missed double"), "met")
        found.append(met.where("b is not null").select("a", "b"))
        judged = met.where("b is null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("missed").alias("now"))
        rest = materialize(rest.join(judged, "vec_id", "left")
                           .withColumn("missed", F.col("missed") + F.coalesce("now", F.lit(0.0))).drop("now")
                           .where(F.col("missed") > math.log(1 - recall)), "rest")
        done += passes


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.99) -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers; other columns are ignored.
    Returns one row per input row: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable), kept (it is its component's smallest). Equal vectors are one
    class and are always linked. Null, empty and zero vectors, those with null or non-finite
    parts, and rows without vec_id link with nothing. Of vectors that share a vec_id one speaks
    for all.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.expr("vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
                   "forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    same = ["print_a", "print_b"]
    prints = materialize(vectors.select(
        "vec_id", F.when(sound, F.xxhash64("embedding")).alias("print_a"),
        F.when(sound, F.xxhash64(F.lit(1), F.reverse("embedding"))).alias("print_b")), "prints")
    classes = materialize(prints.where("print_a is not null").groupBy(*same)
                          .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("members")), "classes")
    chosen = vectors.where(sound).join(classes.select("first_id").distinct(), F.col("vec_id") == F.col("first_id"))
    chosen = materialize(chosen.select("vec_id", "embedding").dropDuplicates(["vec_id"]), "vectors")
    families = materialize(components(family_links(chosen, cosine, recall)), "families")
    sizes = classes.groupBy("first_id").agg(F.sum("members").alias("members"))
    members = (families.join(sizes, F.col("node") == F.col("first_id")).select(F.col("node").alias("vec_id"), "component", "members")
               .join(chosen, "vec_id"))
    linked = (compare_units(all_pairs(members, "component"), _partners(cosine), "linked_id bigint, others bigint")
              .groupBy("linked_id").agg(F.sum("others").alias("others")))
    found = (classes.join(linked, F.col("first_id") == F.col("linked_id"), "left")
             .join(families, F.col("first_id") == F.col("node"), "left")
             .select(*same, (F.col("members") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "first_id").alias("root")))
    component = F.coalesce("root", "vec_id")
    return (prints.join(found, same, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))
