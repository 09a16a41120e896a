"""Parquet tables that are updated in place by key.

Rows lie in one folder per range of neighbouring keys. An update rewrites the ranges that its keys fall in and
leaves the files of all others alone, so its cost follows the batch and not the table. Record ids are given in
order of arrival, so most of a batch falls in the newest ranges.

Spark replaces a folder by removing the old files and moving the new ones in. If the job dies between the two,
rows would be missing, so an update first writes its result to a journal beside the table. The next update
finishes an interrupted one from there. A table has one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.functions.expressions import qcol

KEYS_PER_RANGE = 1_000_000
RANGE = "key_range"
_LAYOUT = "keys_per_range BIGINT"
_STATE = "ranges ARRAY<BIGINT>, applied BOOLEAN"


def create_ranged(spark: SparkSession, path: str, schema: StructType, keys_per_range: int = KEYS_PER_RANGE) -> None:
    """Create an empty table at ``path`` unless there is one. It keeps its ``keys_per_range``."""
    if _read(spark, path) is None:
        spark.createDataFrame([(keys_per_range,)], _LAYOUT).coalesce(1).write.mode("overwrite").parquet(f"{_journal(path)}/layout")
        spark.createDataFrame([], schema).write.parquet(f"{path}/{RANGE}=0")


def read_ranged(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the table at ``path``."""
    return spark.read.parquet(path).drop(RANGE)


def update_ranged(spark: SparkSession, path: str, key: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the rows in the ranges of ``keys`` by ``change(those rows)``.

    ``keys`` is a table with the column ``key``; rows with a NULL key share the range of key 0. ``change`` must
    keep the columns and give only rows whose keys fall in the same ranges. A range that loses its last row is
    emptied. The ranges are listed on the driver; their number is that of the table's folders at most.
    """
    _finish_interrupted(spark, path)
    keys_per_range = spark.read.schema(_LAYOUT).parquet(f"{_journal(path)}/layout").first()[0]
    number = F.floor(F.coalesce(qcol(key), F.lit(0)) / keys_per_range)
    ranges = sorted(row[0] for row in keys.select(number.alias(RANGE)).distinct().collect())
    if not ranges:
        return
    current = spark.read.parquet(path).where(F.col(RANGE).isin(ranges)).drop(RANGE)
    changed = change(current).withColumn(RANGE, number)
    changed.repartition(RANGE).write.mode("overwrite").partitionBy(RANGE).parquet(f"{_journal(path)}/rows")
    _mark(spark, path, ranges, applied=False)
    _apply(spark, path, ranges)


def _journal(path: str) -> str:
    return f"{path.rstrip('/')}-journal"


def _mark(spark: SparkSession, path: str, ranges: "list[int]", applied: bool) -> None:
    spark.createDataFrame([(ranges, applied)], _STATE).coalesce(1).write.mode("overwrite").parquet(f"{_journal(path)}/state")


def _read(spark: SparkSession, path: str, schema: "str | None" = None) -> "DataFrame | None":
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _finish_interrupted(spark: SparkSession, path: str) -> None:
    state = _read(spark, f"{_journal(path)}/state", _STATE)
    row = state.first() if state is not None else None
    if row is not None and not row["applied"]:
        _apply(spark, path, row["ranges"])


def _apply(spark: SparkSession, path: str, ranges: "list[int]") -> None:
    """Move the journal's rows into the table. Doing it twice is the same as doing it once."""
    schema = spark.read.parquet(path).schema
    rows = _read(spark, f"{_journal(path)}/rows", schema)
    filled = set()
    if rows is not None:
        # The journal lies in the same folders, so its rows need no shuffle.
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RANGE).parquet(path)
        filled = {row[0] for row in rows.select(RANGE).distinct().collect()}
    # A replaced range without rows would keep its old files.
    columns = StructType([field for field in schema if field.name != RANGE])
    for emptied in sorted(set(ranges) - filled):
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path}/{RANGE}={emptied}")
    _mark(spark, path, ranges, applied=True)
