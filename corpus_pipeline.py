"""Crawled documents to token ids: five stages, each over all that the one before it kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.llm import jobs
from cohort_analytics.llm.decontamination import find_contamination
from cohort_analytics.llm.joins import restrict
from cohort_analytics.llm.language import UNKNOWN, identify_language, learn_profiles
from cohort_analytics.llm.near_duplicates import near_duplicates
from cohort_analytics.llm.quality import learn_quality, score_quality
from cohort_analytics.sources.sinks import materialize


def _keep_where(docs: DataFrame, inputs: list[str], judge: Callable[[DataFrame], DataFrame], good: Column) -> DataFrame:
    """Rows of ``docs`` that ``judge`` finds ``good``; columns it adds cannot clash with theirs."""
    apart = [c if c in inputs else f"_kept{i}" for i, c in enumerate(docs.columns)]
    return judge(docs.toDF(*apart)).where(good).select(*[F.col(a).alias(c) for a, c in zip(apart, docs.columns)])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any known language: null, empty, no letter in them, or no n-gram of any profile.

    Where no document names its language there are no profiles, and all documents with letters stay.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _keep_where(docs, ["text"], lambda d: identify_language(d, profiles), (F.col("lang_pred") != UNKNOWN) & (F.col("score") > 0))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, takes for junk."""
    model = learn_quality(docs, jobs.read(spark, sf_dir, "labels"), metadata=["n_chars"])
    return _keep_where(docs, ["text", "n_chars"], lambda d: score_quality(d, model, ["n_chars"]), F.col("predicted") == 1)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id."""
    return restrict(docs, near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row, or all words, of a benchmark item."""
    found = find_contamination(docs, jobs.read(spark, sf_dir, "benchmark"))
    return restrict(docs, found.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of them and of the bytes they decode to."""
    return jobs.token_digests(docs, with_ids=True)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage reads it."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
