"""Incremental curation and merging of raw deliveries.

``incremental_curate`` processes only rows loaded after the last committed
mark. Each run writes its increment to a folder named by the mark it starts
from and commits the new mark afterwards; a run stopped before the commit is
simply redone by the next run, which overwrites the same folder. Readers read
only folders whose run is committed, so nothing is lost or repeated.

``merge_latest`` keeps the published table equal to the cohort of the latest
version of every record: records in a new batch replace their old rows,
leave the table when their latest version leaves the cohort, or are added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from cohortflow.functions.expressions import utc_timestamp
from cohortflow.plans.cohort_reports import CURATED_SQL
from cohortflow.functions.params import DEFAULT_COHORT, Cohort
from cohortflow.operators.dedup import latest_per_key
from cohortflow.plans.refresh import curate
from cohortflow.session import run_dir
from cohortflow.sources import tables
from cohortflow.sources.ranged import create_ranged, read_ranged, update_ranged

MARK_SCHEMA = "after_us BIGINT, upto_us BIGINT, rows BIGINT"


def _marks(spark: SparkSession, out_root: str) -> "DataFrame | None":
    try:
        return spark.read.schema(MARK_SCHEMA).parquet(f"{out_root}/marks")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def current_mark(spark: SparkSession, out_root: str) -> "int | None":
    """Highest loaded_at (epoch microseconds) committed so far, or None before the first run."""
    marks = _marks(spark, out_root)
    if marks is None:
        return None
    return marks.agg(F.max("upto_us")).first()[0]


def incremental_curate(
    spark: SparkSession,
    facts: DataFrame,
    lookup: DataFrame,
    out_root: str,
    cutoff: "str | dt.datetime | None" = None,
    cohort: Cohort = DEFAULT_COHORT,
) -> int:
    """Curate the rows loaded after the committed mark and up to ``cutoff``.

    Returns the number of raw rows taken. The new mark is the highest
    loaded_at among them; without ``cutoff`` every row loaded so far is taken.
    The bounds are timestamp literals, so they reach the Parquet scan and
    row groups loaded before the mark are skipped.
    """
    mark = current_mark(spark, out_root)
    rows = facts if mark is None else facts.where(F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))
    if cutoff is not None:
        rows = rows.where(F.col("loaded_at") <= utc_timestamp(cutoff))
    stats = rows.agg(F.max(F.unix_micros("loaded_at")).alias("upto"), F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return 0
    upto = stats["upto"]
    increment = rows.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(upto)))
    after = -1 if mark is None else mark
    curate(increment, lookup, cohort).write.mode("overwrite").parquet(f"{out_root}/increments/after={after}")
    spark.createDataFrame([(after, upto, stats["n"])], MARK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{out_root}/marks/run={after}"
    )
    return stats["n"]


def read_increments(spark: SparkSession, out_root: str) -> DataFrame:
    """Union of all committed increments (uncommitted folders are ignored)."""
    marks = _marks(spark, out_root)
    committed = [] if marks is None else sorted(r["after_us"] for r in marks.select("after_us").collect())
    if not committed:
        raise FileNotFoundError(f"no committed increments under {out_root}")
    return spark.read.parquet(*[f"{out_root}/increments/after={a}" for a in committed])


# Run cutoffs of the incremental report: three runs, the last one open-ended.
INCREMENTAL_CUTOFFS = ("2025-07-01T00:00:00Z", "2026-01-01T00:00:00Z", "2026-07-01T00:00:00Z", None)


def incremental_curate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the default cohort in runs by load time; the union of all increments."""
    root = run_dir(spark, "incremental-curate")
    facts, lookup = tables.assessments(spark, data_dir), tables.degrees(spark, data_dir)
    for cutoff in INCREMENTAL_CUTOFFS:
        incremental_curate(spark, facts, lookup, root, cutoff)
    return read_increments(spark, root)


def merge_latest(spark: SparkSession, batch: DataFrame, lookup: DataFrame, path: str, cohort: Cohort = DEFAULT_COHORT) -> None:
    """Merge the latest version of each record in ``batch`` into the table at ``path``.

    Batches arrive in loaded_at order. A record in the batch loses its old
    rows; its latest version is added back, relabelled and enriched, when it
    is in the cohort. Only the ranges of record ids that the batch touches are
    rewritten (see :mod:`cohortflow.sources.ranged`).
    """
    incoming = curate(latest_per_key(batch), lookup, cohort)
    create_ranged(spark, path, incoming.schema)
    touched = batch.select("record_id")
    update_ranged(spark, path, "record_id", touched, lambda rows: rows.join(touched, "record_id", "left_anti").unionByName(incoming))


# Batch boundaries of the upsert report, by loaded_at.
UPSERT_BOUNDARIES = ("2025-07-01T00:00:00Z", "2026-01-01T00:00:00Z", "2026-07-01T00:00:00Z")


def upsert_in_batches(
    spark: SparkSession,
    facts: DataFrame,
    lookup: DataFrame,
    path: str,
    boundaries: "tuple[str, ...]" = UPSERT_BOUNDARIES,
    cohort: Cohort = DEFAULT_COHORT,
) -> None:
    """Merge ``facts`` into the table at ``path`` in batches split at the loaded_at ``boundaries``."""
    edges = [None, *boundaries, None]
    for lo, hi in zip(edges, edges[1:]):
        part = facts
        if lo is not None:
            part = part.where(F.col("loaded_at") > utc_timestamp(lo))
        if hi is not None:
            part = part.where(F.col("loaded_at") <= utc_timestamp(hi))
        merge_latest(spark, part, lookup, path, cohort)


def published_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all raw results into the published table batch by batch; the table after the merges."""
    path = f"{run_dir(spark, 'published-upsert')}/published"
    upsert_in_batches(spark, tables.assessments(spark, data_dir), tables.degrees(spark, data_dir), path)
    return read_ranged(spark, path)


# Together the increments hold the curated cohort of the whole table.
INCREMENTAL_CURATE_REPORT_SQL = CURATED_SQL

# The merged table holds the curated cohort of the latest version of each record.
PUBLISHED_UPSERT_SQL = CURATED_SQL.replace(
    "FROM (SELECT * FROM assessments WHERE",
    "FROM (SELECT * FROM (SELECT * FROM assessments "
    "QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1) WHERE",
)
