"""What each document filter removes, and how much of it the others would have removed anyway.

Five filters fail a document:

* ``A``: fewer than 50 words
* ``B``: fewer than 65 distinct words in 100
* ``C``: more than 5 upper-case letters (A-Z) in 100 characters
* ``D``: one of the signs ``# $ % & * |``
* ``E``: the text of a document with a smaller id

Word and letter figures come from a document-term matrix. A document then is only a pattern of failed filters, so
the corpus shrinks to one count per part, pattern and label before any order of filters is tried.
"""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .term_matrix import row_totals, term_matrix

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT = 65
MAX_CAPITALS = 5
BYTES = np.arange(256)
BYTES_IN = {"n_capitals": (BYTES >= ord("A")) & (BYTES <= ord("Z")), "n_signs": np.isin(BYTES, list(b"#$%&*|")),
            "n_characters": BYTES & 0xC0 != 0x80}  # the first byte of each character in UTF-8


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, source, failed) of each row of ``docs(doc_id, text, source)``; ``failed`` has bit i for ``FILTERS[i]``.

    Null texts count as empty. Rows that share a doc_id are judged on their own, and neither is a copy
    of the other. A row without doc_id is no copy, nor is another row a copy of it.
    """
    text = F.coalesce("text", F.lit(""))
    matrix = term_matrix(docs.select("doc_id", "source", "text", F.unhex(F.sha2(text, 256)).alias("text_key")), bytes_in=BYTES_IN)
    rows = materialize(row_totals(matrix.shards), "measured")
    # The first holder of each text is found by its own id, so a text with very many copies is no hot key.
    first = rows.where("doc_id is not null").groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    judged = rows.join(first.withColumn("is_first", F.lit(True)), ["doc_id", "text_key"], "left")
    fails = [F.col("n_words") < MIN_WORDS,
             100 * F.col("n_distinct") < MIN_DISTINCT * F.col("n_words"),
             100 * F.col("n_capitals") > MAX_CAPITALS * F.col("n_characters"), F.col("n_signs") > 0,
             F.col("doc_id").isNotNull() & F.col("is_first").isNull()]
    return judged.select("doc_id", "source", sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0)).alias("failed"))


def filter_steps() -> list[tuple[str, int, int, int]]:
    """(order, step, the step's filter as a bit, bits of the filters before it) for every order of the filters."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(FILTERS[j] for j in order), step, 1 << i, before))
            before |= 1 << i
    return steps


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of each filter at each place of every order, for each ``source`` (``part``; null counts as '').

    Columns: part, filter_order, step, and counts of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter, but were removed before), ``unique_fails`` (fail only its filter),
    ``good_lost`` and ``toxic_lost`` (removed by it, with label quality or toxic 1), and ``shapley``, what its
    filter removes summed over all orders. Of several labels of a document any 1 counts. A part without
    failures has zeros; an empty table has no rows.
    """
    marks = (labels.where("doc_id is not null").groupBy("doc_id")
             .agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c) for c in ("quality", "toxic")]))
    patterns = (failed_filters(docs).join(marks, "doc_id", "left")
                .groupBy(F.coalesce("source", F.lit("")).alias("part"), "failed")
                .agg(F.count("*").alias("n"), F.count_if("quality").alias("good"), F.count_if("toxic").alias("toxic")))
    steps = filter_steps()
    # Orders with the same filter after the same others share their figures.
    places = F.array(*[F.struct(F.lit(own).alias("own"), F.lit(before).alias("before"))
                       for own, before in sorted({step[2:] for step in steps})])

    def total(condition: Column, value: str = "n") -> Column:
        return F.coalesce(F.sum(F.when(condition, F.expr(value))), F.lit(0)).cast("bigint")

    failed, own, before = F.col("failed"), F.col("own"), F.col("before")
    fails, passed = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) == 0
    # In an equal share of all orders each filter is the first of those that a document fails.
    share = f"n * {math.factorial(len(FILTERS))} div nullif(bit_count(failed), 0)"
    effects = patterns.select("*", F.inline(places)).groupBy("part", "own", "before").agg(
        total(passed & ~fails).alias("kept"), total(passed & fails).alias("removed"),
        total(~passed & fails).alias("redundant"), total(failed == own).alias("unique_fails"),
        total(passed & fails, "good").alias("good_lost"), total(passed & fails, "toxic").alias("toxic_lost"),
        total(fails, share).alias("shapley"))
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    return effects.join(F.broadcast(orders), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
