"""Near-duplicate documents: bottom-k sketches find candidates, exact Jaccard decides.

1. One hash function maps a document's shingles to 64 bits; the k smallest values are its
   sketch. Documents with equal shingle sets form a class, and one of each class goes on.
2. Inverted lists of the retained values, taken as pairs of neighbours in the sketch, show
   who shares what: at a similarity of 0.8 about two thirds of all pairs agree, by chance or
   from a shared passage hardly any. As similar documents share ``need`` pairs or more, each
   enters only the lists of its rarest ones, all but ``need - 1``.
3. Documents of a list meet in the group of the list's hub, its most widely shared sketch,
   which joins the many lists of one family of copies. Members are compared with the hub on
   their full shingle sets. Those it links are one component and need no comparison among
   themselves, so a family of copies costs one comparison a member.
4. Members that the hub does not link are compared with all others of the group, in blocks. The
   union-sketch estimate drops documents without a likely partner.
5. The rest are compared on their full shingle sets. Links become components.

A pair at a similarity of exactly 0.8 is missed with a probability below 1 in 10,000, a
closer pair far more rarely. Sets are compared by 64-bit hashes of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .blocks import block_pairs, compare_units, forest, lists_of, overlaps
from .graph import components
from .joins import restrict
from .text import in_short_batches, list_array, mix, shingles, text_slices, word_hashes

SKETCH = 32
BLOCK = 1024


def signatures(docs: DataFrame, width: int, sketch: int = SKETCH) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: set size, two fingerprints of the set, and its sketch."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, one, two, kept = [], [], [], []
            for _, _, data, offsets in text_slices(batch.column(1)):
                for values in shingles(*word_hashes(data, offsets), width):
                    sizes.append(len(values))
                    one.append(values.sum(dtype=np.uint64))
                    two.append(mix(values).sum(dtype=np.uint64))
                    kept.append(values[:sketch].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(np.array(one, np.uint64).view(np.int64)),
                 pa.array(np.array(two, np.uint64).view(np.int64)), list_array(kept, pa.int64())],
                ["doc_id", "n_shingles", "print_a", "print_b", "sketch"])

    return in_short_batches(docs.select("doc_id", "text")).mapInArrow(
        sketched, "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, sketch array<bigint>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per row of ``docs(doc_id, text)`` the full set of shingle hashes."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(1)):
                parts = [v.view(np.int64) for v in shingles(*word_hashes(data, offsets), width)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), list_array(parts, pa.int64())], ["doc_id", "shingles"])

    return in_short_batches(docs.select("doc_id", "text")).mapInArrow(hashed, "doc_id bigint, shingles array<bigint>")


def _overlap(size: int, percent: int, sketch: int) -> int:
    """Retained values that two documents above the threshold share, but for one pair in a million."""
    p = percent / 100
    return max(1, int(sketch * p - 5.2 * (sketch * p * (1 - p)) ** 0.5))


def _pairs(percent: int, sketch: int) -> int:
    """Neighbouring pairs of retained values that two such documents share, but for one pair in 100,000."""
    p = percent / 100
    spread = (sketch * (p ** 2 * (1 - p ** 2) + 2 * (p ** 3 - p ** 4))) ** 0.5
    return max(1, int((sketch - 1) * p ** 2 - 3.9 * spread))


def hub_groups(sketches: DataFrame, percent: int, sketch: int) -> DataFrame:
    """(hub, doc_id): every two documents that share a list of needed pairs share a hub."""
    pairs = F.expr("zip_with(slice(sketch, 1, size(sketch) - 1), slice(sketch, 2, size(sketch) - 1), "
                   "(a, b) -> xxhash64(a, b))")
    postings = (sketches.where(F.size("sketch") > 1)
                .select("doc_id", F.size("sketch").alias("kept"), F.explode(pairs).alias("value")))
    counts = postings.groupBy("value").agg(F.count("*").alias("spread")).where("spread > 1")
    need = F.greatest(F.lit(1), F.least(F.lit(_pairs(percent, sketch)),
                                        F.floor(F.col("kept") * (2 * percent / 100 - 1)) - 1)).cast("int")
    ranked = (postings.join(counts, "value").groupBy("doc_id")
              .agg(F.first("kept").alias("kept"), F.sum("spread").alias("reach"),
                   F.array_sort(F.collect_list(F.struct("spread", "value"))).alias("values"))
              .withColumn("lists", F.size("values") - need + 1).where("lists > 0"))
    entries = materialize(ranked.select("doc_id", "reach", F.explode(
        F.expr("slice(values, 1, lists)")).alias("entry")).select("doc_id", "reach", "entry.value"), "postings")
    hubs = (entries.groupBy("value")
            .agg(F.max(F.struct("reach", "doc_id")).alias("hub"), F.count("*").alias("n"))
            .where("n > 1").select("value", F.col("hub.doc_id").alias("hub")))
    return entries.join(hubs, "value").select("hub", "doc_id").distinct()


def hub_links(groups: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int, sketch: int) -> DataFrame:
    """(hub, doc_id) of the members whose exact similarity to their hub reaches the threshold."""
    low = _overlap(sketch, percent, sketch) / sketch
    hubs = sketches.select(F.col("doc_id").alias("hub"), F.col("sketch").alias("hub_sketch"))
    near = (groups.where("doc_id <> hub").join(sketches, "doc_id").join(hubs, "hub")
            .where(F.size(F.array_intersect("sketch", "hub_sketch"))
                   >= low * F.least(F.size("sketch"), F.size("hub_sketch")))
            .select("hub", "doc_id"))
    near = materialize(near, "near_hubs")
    centres = sets.join(near.select(F.col("hub").alias("doc_id")).distinct(), "doc_id", "left_semi")
    shared = F.size(F.array_intersect("shingles", "hub_shingles"))
    union = F.size("shingles") + F.size("hub_shingles") - shared
    return (near.join(sets, "doc_id").join(centres.toDF("hub", "hub_shingles"), "hub")
            .where(100 * shared.cast("bigint") >= percent * union).select("hub", "doc_id").distinct())


def _likely(percent: int, sketch: int):
    """Members of a unit with a partner whose union sketch suggests the threshold."""
    low = _overlap(sketch, percent, sketch) / sketch

    def compare(unit: pa.Table) -> pa.Table | None:
        values, rows = lists_of(unit, "sketch")
        count = unit.num_rows
        sizes = np.bincount(rows, minlength=count)
        shared = overlaps(values, rows, count)
        smaller, larger = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
        first, second = np.nonzero(np.triu(shared >= low * np.minimum(smaller, larger), 1))
        active = np.zeros(count, bool)
        padded = np.full((count, sketch), np.iinfo(np.int64).max)
        starts = np.cumsum(sizes) - sizes
        padded[rows, np.arange(len(rows)) - starts[rows]] = (values.view(np.uint64) >> np.uint64(1)).view(np.int64)
        for a in range(0, len(first), 16384):
            x, y = first[a:a + 16384], second[a:a + 16384]
            todo = ~(active[x] & active[y])
            x, y = x[todo], y[todo]
            if not len(x):
                continue
            both = np.sort(np.concatenate([padded[x], padded[y]], axis=1), axis=1)
            twice = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] < np.iinfo(np.int64).max)
            filled = both < np.iinfo(np.int64).max
            new = filled.copy()
            new[:, 1:] &= both[:, 1:] != both[:, :-1]
            rank = np.cumsum(new, axis=1)
            union = np.minimum(rank[:, -1], sketch)
            common = (twice & (rank[:, 1:] <= sketch)).sum(axis=1)
            hit = common >= low * union
            active[x[hit]] = active[y[hit]] = True
        if not active.any():
            return None
        return unit.select(["_group", "doc_id", "open"]).filter(pa.array(active)).rename_columns(["hub", "doc_id", "open"])

    return compare


def _links(percent: int):
    """Links from each member of a unit to the first one it reaches by exact Jaccard."""
    def compare(unit: pa.Table) -> pa.Table | None:
        values, rows = lists_of(unit, "shingles")
        sizes = np.bincount(rows, minlength=unit.num_rows)
        shared = overlaps(values, rows, unit.num_rows)
        union = sizes[:, None] + sizes[None, :] - shared
        linked = (100 * shared >= percent * union) & (union > 0)
        np.fill_diagonal(linked, False)
        root, ids = forest(linked), unit["doc_id"].to_numpy()
        moved = root != np.arange(len(root))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]}) if moved.any() else None

    return compare


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, sketch: int = SKETCH) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: doc_id, n_shingles, component_id (smallest doc_id reachable over links), kept (it is
    its own component's smallest). A null or blank text has no shingles and stands alone. Of
    texts that share a doc_id one speaks for all; a null doc_id links with nothing and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = materialize(signatures(docs, width, sketch), "signatures")
    same = ["n_shingles", "print_a", "print_b"]
    classes = materialize(signed.where("n_shingles > 0 and doc_id is not null")
                          .groupBy(*same).agg(F.min("doc_id").alias("first_id")), "classes")
    chosen = classes.groupBy("first_id").agg(F.min(F.struct(*same)).alias("set")).select("first_id", "set.*")
    sketches = (signed.join(chosen, same).where("doc_id = first_id")
                .select("doc_id", "sketch").dropDuplicates(["doc_id"]))
    sketches = materialize(sketches, "sketches")
    groups = materialize(hub_groups(sketches, percent, sketch), "groups")
    sets = materialize(shingle_sets(restrict(docs, groups.select("doc_id"), "doc_id"), width), "sets")
    stars = materialize(hub_links(groups, sketches, sets, percent, sketch), "stars")
    members = (groups.join(stars.withColumn("linked", F.lit(True)), ["hub", "doc_id"], "left")
               .select("hub", "doc_id", (F.col("linked").isNull() & (F.col("doc_id") != F.col("hub"))).alias("open")))
    likely = compare_units(block_pairs(members.join(sketches, "doc_id"), "hub", "doc_id", BLOCK),
                           _likely(percent, sketch), "hub bigint, doc_id bigint, open boolean")
    likely = materialize(likely.distinct(), "likely")
    links = compare_units(block_pairs(likely.join(sets, "doc_id"), "hub", "doc_id", BLOCK),
                          _links(percent), "a bigint, b bigint").union(stars)
    found = components(links)
    rooted = (classes.join(found, F.col("first_id") == F.col("node"), "left")
              .select(*same, F.coalesce("component", "first_id").alias("root")))
    joined = signed.select("doc_id", *same).join(rooted, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))
