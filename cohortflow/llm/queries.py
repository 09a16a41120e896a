"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.language_id import identify_languages
from cohortflow.llm.license_scan import scan_licenses
from cohortflow.llm.minhash import near_duplicates
from cohortflow.llm.packing import pack_documents
from cohortflow.llm.pivot_clusters import cluster_vectors
from cohortflow.llm.quality_model import grade_documents
from cohortflow.llm.quality_rules import judge_quality
from cohortflow.llm.resampling import resample
from cohortflow.llm.source_mix import mix_sources, with_sizes
from cohortflow.llm.storage import saved
from cohortflow.llm.tokens import read_definition
from cohortflow.llm.url_rules import judge_urls
from cohortflow.llm.vector_dedup import link_vectors
from cohortflow.llm.warc import read_records, write_archives
from cohortflow.session import run_dir

#: Tokenizer file in the folder that ``TOKENIZER_DIR`` names.
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_definition(folder: str | None = None) -> str:
    return read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that are close to each other."""
    return link_vectors(_table(spark, data_dir, "embeddings"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def held_out() -> Column:
    """One document in four, by a checksum of its id, is kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with the documents kept from training marked."""
    found = identify_languages(_table(spark, data_dir, "documents"), usable=~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the quality verdict of every document."""
    return judge_quality(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    docs = _table(spark, data_dir, "documents")
    mixed = mix_sources(saved(with_sizes(docs).select("id", "source", "size"), "sizes"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences, with a checksum of its ids there."""
    return piece_places(pack_documents(_table(spark, data_dir, "documents"), tokenizer_definition()))


def piece_places(sequences: DataFrame) -> DataFrame:
    """One row per piece of the packed ``sequences``, with ``ids_crc32`` in place of the ids."""
    ids = lambda p: F.substring("ids", (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int"))
    pieces = F.transform("pieces", lambda p: F.struct(
        p["id"].alias("doc_id"), p["piece"].alias("piece"), p["start"].alias("start"), p["length"].alias("length"),
        F.crc32(ids(p)).alias("ids_crc32"), p["offset"].alias("offset")))
    return sequences.select("sequence_id", F.inline(pieces)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, learned from the rated ones."""
    return grade_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl every page's URL."""
    return judge_urls(_table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it comes back from WARC archives that hold equal payloads once."""
    pages = _table(spark, data_dir, "pages")
    records = read_records(write_archives(pages, run_dir(spark, "warc")))
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("record_id").try_cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").try_cast(kind).alias("refers_to"))


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the documents drawn by it."""
    drawn = resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with sums over clusters to compare runs by."""
    return cluster_vectors(_table(spark, data_dir, "embeddings"))
