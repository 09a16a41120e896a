"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it left and returns a table, which is written as Parquet and
read again for the next stage. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm.language_id import keep_languages
from cohortflow.llm.minhash import drop_near_duplicates
from cohortflow.llm.packing import pack_documents
from cohortflow.llm.quality_rules import keep_quality
from cohortflow.llm.queries import tokenizer_definition
from cohortflow.llm.source_mix import mixed_documents
from cohortflow.llm.storage import saved


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are no running text."""
    return keep_quality(docs)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return keep_languages(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of the words."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in sequences of a fixed number of tokens."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("quality rules", quality_rules),
    ("language id", language_id),
    ("near dedup", near_dedup),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
