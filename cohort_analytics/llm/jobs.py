"""Jobs of (spark, folder): each applies one operator to a whole table of the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.sinks import materialize
from . import (byte_pairs, decontamination, embeddings, filter_audit, forced_cuts, language, language_model,
               near_duplicates, quality, token_counts, toxicity, whitening)
from .archives import read_archives, resolve_revisits, write_archives


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(parts: int) -> Column:
    """A document's part, from 0 to ``parts`` - 1, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of one another, by pairs of words."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), width=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned on two thirds of the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "n_chars")
    model = quality.learn_quality(docs.where(fold(3) != 1), read(spark, folder, "labels"), metadata=["n_chars"])
    scored = quality.score_quality(docs, model, ["n_chars"], keep=["doc_id"])
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned on four fifths of the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs.where(fold(5) != 0), read(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned on two thirds of those that name theirs."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language.learn_profiles(docs.where(fold(3) != 1))
    found = language.identify_language(docs, profiles, keep=["doc_id"])
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, by windows of ten words."""
    found = decontamination.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def token_digests(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded bytes, and its ids if asked for.

    Ids that are asked for are stored before they are decoded: each task then needs one Python worker at a time, not two.
    """
    pairs = byte_pairs.BytePairs(byte_pairs.read_ranks(byte_pairs.default_ranks()))
    encoded = byte_pairs.encode_documents(docs.select("doc_id", "text"), pairs, keep=["doc_id"])
    if with_ids:
        encoded = materialize(encoded, "encoded")
    encoded = encoded.withColumns({
        "n_tokens": F.size("ids").cast("bigint"),
        "ids_sha256": F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)})
    ids = ["ids"] * with_ids
    decoded = byte_pairs.decode_documents(encoded, pairs, keep=["doc_id", "n_tokens", "ids_sha256", *ids])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"), *ids)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and proof that they decode to its text."""
    return token_digests(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    archives = new_run_dir(spark, "archives")
    write_archives(read(spark, folder, "pages"), archives)
    records = resolve_revisits(read_archives(spark, archives, payloads=False))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings are near copies of one another."""
    return embeddings.similar_vectors(read(spark, folder, "embeddings"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document."""
    pieces = token_counts.read_pieces(token_counts.default_pieces())
    return token_counts.count_tokens(read(spark, folder, "documents"), pieces, keep=["doc_id"])


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = language_model.learn_language_model(docs.where(fold(7) != 2))
    scored = language_model.score_documents(docs, model)
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes in every order of them, by source."""
    return filter_audit.audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in the directions of their largest variance, each scaled to deviation 1."""
    rows = whitening.whitened_components(read(spark, folder, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").cast("bigint"))


def document_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, encoded fragment by fragment, and proof that they decode to its text."""
    tokenizer = forced_cuts.FragmentTokenizer(forced_cuts.default_tokenizer())
    encoded = forced_cuts.encode_fragments(read(spark, folder, "documents"), tokenizer, keep=["doc_id"])
    encoded = encoded.withColumns({"n_tokens": (F.octet_length("ids") / 4).cast("bigint"), "ids_sha256": F.sha2("ids", 256)})
    decoded = forced_cuts.decode_fragments(encoded, tokenizer, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
