"""Benchmark decontamination: which documents hold passages of benchmark items.

An item is cut into windows of consecutive words. A document can only hold a window if it
holds every word of it, so the window's rarest word is enough to find candidates: documents
are joined on that word alone. Its place in the window says where the window would have to
begin, which must lie inside the document, and the words from there must be equal.

Everything is DataFrame functions, so the whole of it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .joins import broadcast_if_small

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and bytes beyond ASCII, with A-Z lower-cased; null has none."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, _BETWEEN), ""), F.array().cast("array<string>"))


def item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """(window, items): each run of ``width`` words, or the whole of a shorter item, and whose it is."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (width - 1)))
    return (items.withColumn("start", F.explode(starts))
            .select("item_id", F.expr(f"slice(words, start, {width})").alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items")))


def anchored_windows(windows: DataFrame, words: DataFrame) -> DataFrame:
    """(word, place, window, items): each window with its rarest word by count over all documents.

    Windows with a word that no document has cannot occur and go.
    """
    parts = windows.select("window", F.posexplode("window").alias("place", "word"))
    vocabulary = materialize(parts.select("word").distinct(), "vocabulary")
    counts = (words.select(F.explode("words").alias("word"))
              .join(broadcast_if_small(vocabulary), "word", "left_semi")
              .groupBy("word").agg(F.count("*").alias("n")))
    rarest = (parts.join(counts, "word").groupBy("window")
              .agg(F.min(F.struct("n", "word", "place")).alias("rarest"), F.count("*").alias("known"))
              .where(F.col("known") == F.size("window")))
    return windows.join(rarest, "window").select("rarest.word", "rarest.place", "window", "items")


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Mark the words of each document that lie in an occurrence of a benchmark window.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Returns one row per input row: doc_id, n_words, n_hit (words inside
    any occurrence), items (ids with occurring windows, sorted as strings), contaminated. Null
    and empty texts have no words, and items without words have no window. Rows that share a
    doc_id share their hits; those of a null doc_id are not reported.
    """
    words = materialize(docs.select("doc_id", words_of(F.col("text")).alias("words")), "words")
    windows = materialize(item_windows(benchmark, width), "windows")
    anchors = materialize(anchored_windows(windows, words), "anchors")
    begin = F.col("at") - F.col("place")
    first = F.greatest(F.col("at") - (width - 1), F.lit(0))
    # each word carries only the words that a window around it can hold, never its whole document
    places = (words.select("doc_id", "words", F.posexplode("words").alias("at", "found"))
              .select("doc_id", "at", "found", first.alias("first"),
                      F.slice("words", first + 1, 2 * width - 1).alias("around")))
    found = (places.join(broadcast_if_small(anchors),
                         (F.col("found") == F.col("word")) & (begin >= 0)
                         & (F.slice("around", F.greatest(begin - F.col("first"), F.lit(0)) + 1, F.size("window"))
                            == F.col("window")))
             .select("doc_id", F.struct(begin.alias("begin"), (begin + F.size("window")).alias("end")).alias("span"),
                     "items"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")),
        lambda seen, s: F.struct(
            (seen.hit + F.greatest(F.lit(0), s.end - F.greatest(seen.upto, s.begin))).alias("hit"),
            F.greatest(seen.upto, s.end).alias("upto")),
        lambda seen: seen.hit)
    hits = (found.groupBy("doc_id")
            .agg(F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
            .select("doc_id", covered.cast("bigint").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items")).cast("array<string>")).alias("items")))
    return (words.select("doc_id", F.size("words").cast("bigint").alias("n_words"))
            .join(hits, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))
