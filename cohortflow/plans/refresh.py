"""The daily cohort refresh: curate a snapshot, then publish it.

``curate_snapshot`` reads the raw results twice: once for the quality gate
(only the five key columns, with the equality filters pushed into the scan)
and once for the write. The gate runs before any write, so a failing rule or
an empty cohort leaves every folder as it was. ``publish_snapshot`` replaces
the catalog table's rows with one day's snapshot and checks the count read
back. ``daily_refresh`` runs both, retrying a failed step once.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.params import DEFAULT_COHORT, Cohort, parse_day
from cohortflow.operators.cohort import relabel, select_cohort
from cohortflow.operators.enrich import enrich
from cohortflow.operators.quality import (
    DataQualityError,
    EmptyCohortError,
    cohort_rules,
    enforce,
    lookup_coverage,
)
from cohortflow.sources import catalog
from cohortflow.sources.catalog import SchemaMismatchError
from cohortflow.sources.dated import ROWS_PER_FILE, SnapshotMissingError, files_for, read_dated, write_dated
from cohortflow.sources.versions import publish_version

# Failures that a retry cannot fix: the same input fails the same way again.
PERMANENT_ERRORS = (DataQualityError, EmptyCohortError, SchemaMismatchError, SnapshotMissingError, ValueError)

RETRY_DELAY_SEC = 30.0


@dataclass
class RefreshResult:
    """Counts of one refresh run."""

    execution_date: dt.date
    snapshot_path: str
    raw_rows: int
    filtered_rows: int
    joined_rows: int
    curated_rows: int
    published_rows: "int | None" = None


def curate(facts: DataFrame, lookup: DataFrame, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Curated rows of a cohort: selected, gender relabelled, degree attached."""
    return enrich(relabel(select_cohort(facts, cohort), cohort.gender), lookup)


def curate_snapshot(
    facts: DataFrame,
    lookup: DataFrame,
    root: str,
    day: "str | dt.date",
    cohort: Cohort = DEFAULT_COHORT,
    rows_per_file: int = ROWS_PER_FILE,
    require_lookup_coverage: bool = False,
) -> RefreshResult:
    """Gate the cohort, then write its curated rows as the snapshot of ``day``.

    Raises :class:`EmptyCohortError` or :class:`DataQualityError` before any
    write. The gate's row count sizes the output files; the joined row count
    is observed during the write itself. With ``require_lookup_coverage`` a
    cohort row whose code finds no degree also fails the run (one more pass
    over the cohort rows); by default such rows are kept with a NULL
    description.
    """
    day = parse_day(day)
    selected = select_cohort(facts, cohort)
    report = enforce(selected, cohort_rules(cohort))
    filtered = int(report[0]["observed"])
    joined = Observation("joined")
    enriched = enrich(relabel(selected, cohort.gender), lookup)
    if require_lookup_coverage:
        enforce(enriched, [lookup_coverage()])
    out = enriched.observe(joined, F.count(F.lit(1)).alias("rows"))
    path = write_dated(out, root, day, files_for(filtered, rows_per_file))
    curated = facts.sparkSession.read.parquet(path).count()
    return RefreshResult(
        execution_date=day,
        snapshot_path=path,
        raw_rows=facts.count(),
        filtered_rows=filtered,
        joined_rows=int(joined.get["rows"]),
        curated_rows=curated,
    )


def publish_snapshot(
    spark: SparkSession,
    root: str,
    day: "str | dt.date",
    table: str,
    location: str,
    provider: str = "parquet",
    properties: "dict[str, str] | None" = None,
) -> int:
    """Publish the snapshot of ``day`` as the whole content of ``table``.

    Fails, leaving the table as it was, when the day's folder is missing or
    empty or its column names differ from the table's. Returns the count read
    back, which must equal the snapshot's.
    """
    snapshot = read_dated(spark, root, day)
    n = snapshot.count()
    if n == 0:
        raise EmptyCohortError(f"snapshot of {parse_day(day)} has no rows")
    catalog.ensure_table(spark, table, snapshot.schema, location, provider, properties)
    return publish_version(spark, snapshot, table, parse_day(day), expected_rows=n)


def with_retry(step, retries: int = 1, delay_sec: float = RETRY_DELAY_SEC):
    """Run ``step()``; on a transient failure wait ``delay_sec`` and retry once."""
    for attempt in range(retries + 1):
        try:
            return step()
        except PERMANENT_ERRORS:
            raise
        except Exception:
            if attempt == retries:
                raise
            time.sleep(delay_sec)


def daily_refresh(
    spark: SparkSession,
    facts: DataFrame,
    lookup: DataFrame,
    curated_root: str,
    table: str,
    location: str,
    day: "str | dt.date",
    cohort: Cohort = DEFAULT_COHORT,
    provider: str = "parquet",
    properties: "dict[str, str] | None" = None,
    retry_delay_sec: float = RETRY_DELAY_SEC,
) -> RefreshResult:
    """Curate the cohort into the day's snapshot, then publish it.

    Publication runs only when curation succeeded, so a failed curation keeps
    the table's previous rows. Rerunning with the same arguments rewrites the
    same day folder and the same table content.
    """
    day = parse_day(day)
    result = with_retry(lambda: curate_snapshot(facts, lookup, curated_root, day, cohort), delay_sec=retry_delay_sec)
    result.published_rows = with_retry(
        lambda: publish_snapshot(spark, curated_root, day, table, location, provider, properties),
        delay_sec=retry_delay_sec,
    )
    return result


def backfill(
    spark: SparkSession,
    facts: DataFrame,
    lookup: DataFrame,
    curated_root: str,
    table: str,
    location: str,
    days: "list[str | dt.date]",
    cohort: Cohort = DEFAULT_COHORT,
    retry_delay_sec: float = RETRY_DELAY_SEC,
) -> list[RefreshResult]:
    """Run the daily refresh for each date in the given order.

    Each date gets its own folder; the table ends with the last date's snapshot.
    """
    return [
        daily_refresh(spark, facts, lookup, curated_root, table, location, d, cohort, retry_delay_sec=retry_delay_sec)
        for d in days
    ]
