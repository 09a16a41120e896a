"""Idempotent sinks for aggregations in update mode.

Each micro-batch writes the rows it changed to ``<path>/batch=<id>``,
replacing that folder, so a batch replayed after a restart overwrites its own
earlier attempt. The current table is the latest row per key across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: "list[str] | None" = None) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{BATCH}={batch_id}")


def changelog_sink(path: str):
    """A ``foreachBatch`` function that appends each micro-batch to a changelog at ``path``."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return sink


def read_current(spark: SparkSession, path: str, keys: "list[str]", where=None, columns: "str | None" = None) -> DataFrame:
    """The latest row per key across all micro-batches of a changelog.

    ``where`` filters the changelog before ranking; on a partition column it
    prunes whole folders. ``columns`` declares the changelog's columns, which a
    changelog partitioned by text needs: Spark would take names like ``001`` for numbers.
    """
    reader = spark.read if columns is None else spark.read.schema(f"{columns}, {BATCH} LONG")
    log = reader.parquet(path)
    if where is not None:
        log = log.where(where)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return log.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank", BATCH)


def run_available(writer, timeout_sec: "float | None" = None):
    """Start a stream that processes everything available now, wait for it, and return it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_sec)
    if query.exception() is not None:
        raise query.exception()
    return query
