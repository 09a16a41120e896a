"""Count documents and tokens in flat token files that have no index.

A token file is a run of fixed-width little-endian ids in which one id ends each document. Blocks of the
files are searched in parallel for that id. A document may span blocks, so each block also reports its last
separator, and a running maximum over the blocks of a file tells every block where its first document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.files import opened
from cohortflow.llm.storage import saved

#: Bytes read at once; a multiple of every id width.
BLOCK_BYTES = 16_000_000


def _blocks(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """``file``, ``start`` and ``bytes`` of every block. The content is not read, only the listing."""
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), F.col("length").alias("size"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_bytes).cast("long"))
    return (files.where("size > 0").select("file", "size", F.explode(starts).alias("start"))
            .select("file", "start", F.least(F.col("size") - F.col("start"), F.lit(block_bytes)).alias("bytes")))


def count_tokens(spark: SparkSession, path: str, end_id: int, id_bytes: int = 4, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document in the token files at ``path``.

    Returns ``file``, ``document`` (its number in the file, from 0), ``start`` (ids before it in the file),
    ``n_tokens`` (without the separator) and ``ended`` (false for ids after a file's last separator). Two
    separators in a row enclose a document without tokens. Empty files hold no documents. The executors
    read byte ranges through the file system that the path names.
    """
    kind = np.dtype(f"<u{id_bytes}")
    block_bytes -= block_bytes % id_bytes

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                store, name = opened(block["file"])
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(block["bytes"], block["start"]), kind)
                first = block["start"] // id_bytes
                ends = np.flatnonzero(ids == end_id) + first
                yield pa.RecordBatch.from_pylist([{
                    "file": block["file"], "first": first, "next": first + len(ids), "ends": ends}], schema=found)

    found = pa.schema([("file", pa.string()), ("first", pa.int64()), ("next", pa.int64()), ("ends", pa.list_(pa.int64()))])
    blocks = _blocks(spark, path, block_bytes).repartition("file", "start")
    searched = saved(blocks.mapInArrow(search, "file string, first long, next long, ends array<long>"), "separators")

    # Only one row of totals per block is put in order; the separators stay where they are.
    in_file = Window.partitionBy("file").orderBy("first")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    totals = searched.select("file", "first", F.size("ends").alias("n"), F.array_max("ends").alias("last_end"))
    carried = totals.select(
        "file", "first", F.coalesce(F.max("last_end").over(before) + 1, F.lit(0)).alias("begun"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.lead("first").over(in_file).isNull().alias("last"))
    open_from = F.coalesce(F.array_max("ends") + 1, F.col("begun"))
    ends = F.when(F.col("last") & (F.col("next") > open_from), F.concat("ends", F.array("next"))).otherwise(F.col("ends"))
    return (
        searched.join(carried, ["file", "first"])
        .select("file", "begun", "earlier", "next", ends.alias("ends"))
        .select("*", F.posexplode("ends").alias("k", "end"))
        .withColumn("start", F.when(F.col("k") == 0, F.col("begun")).otherwise(F.get("ends", F.col("k") - 1) + 1))
        .select("file", (F.col("earlier") + F.col("k")).alias("document"), "start",
                (F.col("end") - F.col("start")).alias("n_tokens"), (F.col("end") < F.col("next")).alias("ended"))
    )
