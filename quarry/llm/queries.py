"""The operators applied to whole document tables under a base folder, with production settings."""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (decontaminate, divergence, language_id, language_model, licenses, nearest, pieces, quality, secrets,
                        sharding, similar, vector_codes as vector_compression, warc)
from quarry.llm.tables import fold, read_documents, remove_folder
from quarry.session import new_run_folder

SHARD_BYTES = 64 << 20


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items, whole or with their parts moved around."""
    return decontaminate.find_leaks(read_documents(spark, base), read_documents(spark, base, "benchmark"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document as vocabulary pieces, with a check that they decode to the text."""
    return pieces.encode_documents(read_documents(spark, base))


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under a language model that learned from four fifths of them."""
    documents = read_documents(spark, base)
    held_out = fold("doc_id", 5) == 1
    scored = language_model.score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to a web archive and read back, with repeated payloads stored once."""
    path = new_run_folder(spark, "archive")
    atexit.register(remove_folder, spark, path)
    return warc.archive_report(read_documents(spark, base, "pages"), path)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    documents, labels = read_documents(spark, base), read_documents(spark, base, "labels")
    held_out = fold("doc_id", 5) == 0
    scored = quality.score_quality(documents, documents, labels=labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, by kind and place."""
    return secrets.secret_report(read_documents(spark, base))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from four fifths of those that name theirs."""
    documents = read_documents(spark, base)
    held_out = fold("doc_id", 5) == 0
    found = language_id.identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    return nearest.top_k(read_documents(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """A shard for every document, none over the byte limit."""
    return sharding.assign_shards(read_documents(spark, base), SHARD_BYTES)


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Documents grouped by near-identical sets of three-word sequences."""
    return similar.similar_documents(read_documents(spark, base), width=3, share=90)


def source_differences(spark: SparkSession, base: str) -> DataFrame:
    """How the vocabulary of each source differs from its language and from the language's other sources."""
    return divergence.source_divergence(read_documents(spark, base))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License notices in every document."""
    return licenses.license_report(read_documents(spark, base))


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every vector as eight codebook entries, with the error that this makes."""
    return vector_compression.compress_vectors(read_documents(spark, base, "embeddings"))
