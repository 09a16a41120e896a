"""Curated snapshots under ``year=YYYY/month=MM/day=DD`` folders.

Writing replaces one day's folder and leaves the others as they are. The date
labels the output; it never selects input rows. Reading goes to the day's
folder directly, so no other day is listed and the rows carry no date columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from cohortflow.functions.params import parse_day

DATE_COLUMNS = ("year", "month", "day")


class SnapshotMissingError(FileNotFoundError):
    """The requested day has no snapshot folder."""


def day_path(root: str, day: "str | dt.date") -> str:
    d = parse_day(day)
    return f"{root.rstrip('/')}/year={d.year:04d}/month={d.month:02d}/day={d.day:02d}"


# Target rows per written Parquet file.
ROWS_PER_FILE = 1_000_000


def files_for(rows: int, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Number of files for ``rows`` rows at ``rows_per_file`` rows per file (at least one)."""
    return max(1, -(-int(rows) // rows_per_file))


def write_dated(df: DataFrame, root: str, day: "str | dt.date", files: "int | None" = None) -> str:
    """Write ``df`` as the snapshot of ``day`` under ``root``; returns the day's folder.

    With ``files`` the rows are first spread evenly over that many tasks, so
    the day gets that many files whatever the number of input tasks (a
    selective cohort over a large scan would otherwise leave one small file
    per scan task).

    Dynamic partition overwrite replaces only that day's folder: Spark stages
    the new files and moves them into place when the job commits, so a write
    that stops midway leaves the previous snapshot of the day readable. The
    caller must refuse an empty input, which would leave the old day in place.
    """
    clash = [c for c in df.columns if c.lower() in DATE_COLUMNS]
    if clash:
        raise ValueError(f"input already has date columns {clash}")
    d = parse_day(day)
    if files is not None:
        df = df.repartition(files)
    labelled = df.withColumns(
        {
            "year": F.lit(f"{d.year:04d}"),
            "month": F.lit(f"{d.month:02d}"),
            "day": F.lit(f"{d.day:02d}"),
        }
    )
    (
        labelled.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*DATE_COLUMNS)
        .parquet(root)
    )
    return day_path(root, d)


def read_dated(spark: SparkSession, root: str, day: "str | dt.date") -> DataFrame:
    """Rows of one day's snapshot; a missing folder raises :class:`SnapshotMissingError`."""
    path = day_path(root, day)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise SnapshotMissingError(f"no snapshot at {path}") from exc
        raise
