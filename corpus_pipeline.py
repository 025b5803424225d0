"""Prepare a document collection for training, from quality rules to token ids.

Each stage takes ``(spark, docs, folder)`` and returns a table; ``run`` writes it and reads it again for the
next stage, so a stopped executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milkrun.llm import benchmark_leaks, byte_bpe, jaccard_join, personal_data, text_quality
from milkrun.llm.tokenizer_files import tokenizer_file
from milkrun.session import stage


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return text_quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return benchmark_leaks.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return personal_data.redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids to train on: one row (doc_id, ids) per document."""
    return docs.select("doc_id", byte_bpe.encode("text", tokenizer_file("byte_bpe_50k.tiktoken")).alias("ids"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
