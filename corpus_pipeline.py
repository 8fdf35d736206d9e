"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of the input tables.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlight.llm.corpus import corpus_table, stored
from wardlight.llm.decontamination import without_benchmark_passages
from wardlight.llm.packing import pack_documents, tokenizer_file
from wardlight.llm.personal_data import redacted
from wardlight.llm.quality import of_good_quality
from wardlight.llm.simhash import without_near_duplicates

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose perplexity is far from that of trusted text."""
    return of_good_quality(docs, corpus_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark_passages(docs, corpus_table(spark, folder, "benchmark"))


def privacy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redacted(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", quality),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("PII", privacy),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
