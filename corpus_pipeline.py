"""From raw documents to training-ready pieces.

`run(spark, base)` reads the table `documents` under `base` and takes it through STAGES. Each stage
gets what the one before it kept, as a table on shared storage, so a lost executor or a restart of a
stage never repeats the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, language_id, pieces, secrets, similar
from quarry.llm.tables import read_documents, staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop texts whose language can't be told, such as empty ones and runs of symbols."""
    return language_id.with_known_language(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return similar.one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold items of the table `benchmark` under `base`."""
    return decontaminate.without_leaks(docs, read_documents(spark, base, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Mask passwords, tokens and keys in the texts."""
    masked = secrets.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Turn each text into vocabulary pieces."""
    return pieces.encode_documents(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("one of each group of copies", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("secrets masked", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under `base`."""
    docs = read_documents(spark, base)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, base))
    return docs
