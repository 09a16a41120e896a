"""Reports that run the refresh jobs and read back what they wrote.

Every call writes into a new folder under the session's shared folder and
publishes into a catalog database of its own, so calls never see each
other's files or tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.params import DEFAULT_COHORT, DEFAULT_EXECUTION_DATE, Cohort
from cohortflow.operators import audit
from cohortflow.plans.cohort_reports import COHORT_SQL, CURATED_SQL
from cohortflow.plans.refresh import backfill, curate_snapshot, daily_refresh
from cohortflow.plans.refresh import publish_snapshot as publish
from cohortflow.session import run_dir, run_token
from cohortflow.sources import catalog, tables
from cohortflow.sources.dated import read_dated
from cohortflow.sources.versions import remove_versions, restore_version, table_versions

PUBLISHED_TABLE = "published_cohort"


@dataclass
class Workspace:
    """Folders and table name of one run of a refresh report."""

    root: str
    curated: str
    location: str
    table: str


def workspace(spark: SparkSession, label: str) -> Workspace:
    """A new curated root, table location and catalog database for one run."""
    root = run_dir(spark, label)
    database = f"cohortflow_{run_token()}"
    catalog.create_database(spark, database, f"{root}/catalog")
    return Workspace(root, f"{root}/curated", f"{root}/published", f"{database}.{PUBLISHED_TABLE}")


def refreshed(
    spark: SparkSession,
    data_dir: str,
    label: str,
    cohort: Cohort = DEFAULT_COHORT,
    day: dt.date = DEFAULT_EXECUTION_DATE,
):
    """Run one daily refresh into a new workspace; returns (workspace, result)."""
    ws = workspace(spark, label)
    facts, lookup = tables.assessments(spark, data_dir), tables.degrees(spark, data_dir)
    result = daily_refresh(spark, facts, lookup, ws.curated, ws.table, ws.location, day, cohort)
    return ws, result


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage of one daily refresh: raw, filtered, joined, curated, published."""
    ws, r = refreshed(spark, data_dir, "stage-row-counts")
    counts = [
        ("raw", r.raw_rows),
        ("filtered", r.filtered_rows),
        ("joined", r.joined_rows),
        ("curated", r.curated_rows),
        ("published", r.published_rows),
    ]
    return audit.stage_counts(spark, counts)


def published_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published table after a daily refresh of the default cohort, read by name."""
    ws, _ = refreshed(spark, data_dir, "published-table-read")
    return catalog.read_table(spark, ws.table)


def published_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the published table after a daily refresh."""
    return audit.total(published_table_read(spark, data_dir))


def cohort_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the published table per gender and country."""
    return audit.audit(published_table_read(spark, data_dir))


def cohort_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum age and raw score of the published table per gender and country."""
    return audit.spot_check(published_table_read(spark, data_dir))


def published_table_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties of the published table after a daily refresh."""
    ws, _ = refreshed(spark, data_dir, "published-table-properties")
    return catalog.table_properties(spark, ws.table)


def curate_cohort(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_EXECUTION_DATE) -> DataFrame:
    """Curate the default cohort into the day's snapshot and read the snapshot back."""
    ws = workspace(spark, "curate-cohort")
    facts, lookup = tables.assessments(spark, data_dir), tables.degrees(spark, data_dir)
    curate_snapshot(facts, lookup, ws.curated, day, DEFAULT_COHORT)
    return read_dated(spark, ws.curated, day)


def dated_snapshot_read(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_EXECUTION_DATE) -> DataFrame:
    """The day's snapshot read from its folder, beside another day's snapshot under the same root."""
    ws = workspace(spark, "dated-snapshot-read")
    facts, lookup = tables.assessments(spark, data_dir), tables.degrees(spark, data_dir)
    curate_snapshot(facts, lookup, ws.curated, day, DEFAULT_COHORT)
    curate_snapshot(facts, lookup, ws.curated, day + dt.timedelta(days=1), DEFAULT_COHORT.replace(gender="m"))
    return read_dated(spark, ws.curated, day)


def publish_snapshot(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_EXECUTION_DATE) -> DataFrame:
    """Publish the day's snapshot over a table that held another snapshot; read the table back."""
    ws = workspace(spark, "publish-snapshot")
    facts, lookup = tables.assessments(spark, data_dir), tables.degrees(spark, data_dir)
    daily_refresh(spark, facts, lookup, ws.curated, ws.table, ws.location, day - dt.timedelta(days=1), DEFAULT_COHORT.replace(gender="m"))
    curate_snapshot(facts, lookup, ws.curated, day, DEFAULT_COHORT)
    publish(spark, ws.curated, day, ws.table, ws.location)
    return catalog.read_table(spark, ws.table)


def daily_refresh_report(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_EXECUTION_DATE) -> DataFrame:
    """Run the daily refresh twice with the same arguments; return the published table."""
    ws = workspace(spark, "daily-refresh")
    facts, lookup = tables.assessments(spark, data_dir), tables.degrees(spark, data_dir)
    for _ in range(2):
        daily_refresh(spark, facts, lookup, ws.curated, ws.table, ws.location, day, DEFAULT_COHORT)
    return catalog.read_table(spark, ws.table)


BACKFILL_DAYS = (dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 2, 28))


def backfill_refresh(spark: SparkSession, data_dir: str, days: "tuple[dt.date, ...]" = BACKFILL_DAYS) -> DataFrame:
    """Refresh each backfill date in order; rows read back from each date's folder."""
    ws = workspace(spark, "backfill-refresh")
    facts, lookup = tables.assessments(spark, data_dir), tables.degrees(spark, data_dir)
    backfill(spark, facts, lookup, ws.curated, ws.table, ws.location, list(days), DEFAULT_COHORT)
    counts = [(d, read_dated(spark, ws.curated, d).count()) for d in days]
    return spark.createDataFrame(counts, "execution_date DATE, snapshot_rows BIGINT")


def dated_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three dated writes, the third replacing the first day; rows per day, gender and country."""
    ws = workspace(spark, "dated-snapshot-write")
    facts, lookup = tables.assessments(spark, data_dir), tables.degrees(spark, data_dir)
    first, second = dt.date(2026, 1, 15), dt.date(2026, 1, 16)
    curate_snapshot(facts, lookup, ws.curated, first, DEFAULT_COHORT)
    curate_snapshot(facts, lookup, ws.curated, second, DEFAULT_COHORT.replace(gender="m"))
    curate_snapshot(facts, lookup, ws.curated, first, DEFAULT_COHORT.replace(country="CA"))
    days = [
        read_dated(spark, ws.curated, d).groupBy("gender", "country").agg(F.count(F.lit(1)).alias("records"))
        .select(F.lit(d).alias("snapshot_day"), "gender", "country", "records")
        for d in (first, second)
    ]
    return days[0].unionByName(days[1])


# The published table after a refresh of the default cohort holds the curated rows.
PUBLISHED_TABLE_READ_SQL = CURATED_SQL
CURATE_COHORT_SQL = CURATED_SQL
DATED_SNAPSHOT_READ_SQL = CURATED_SQL
PUBLISH_SNAPSHOT_SQL = CURATED_SQL
DAILY_REFRESH_REPORT_SQL = CURATED_SQL

PUBLISHED_TOTAL_SQL = f"SELECT count(*) AS total FROM ({CURATED_SQL})"

COHORT_AUDIT_SQL = f"""
SELECT gender, country, count(*) AS records, min(age) AS min_age, min(raw_score) AS min_raw_score,
       min(TRY_CAST(trunc(education_level) AS INTEGER)) AS min_education
FROM ({CURATED_SQL}) GROUP BY gender, country
"""

COHORT_SPOT_CHECK_SQL = f"""
SELECT gender, country, min(age) AS min_age, min(raw_score) AS min_score FROM ({CURATED_SQL}) GROUP BY gender, country
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'raw' AS stage, (SELECT count(*) FROM assessments) AS n_rows
UNION ALL SELECT 'filtered', (SELECT count(*) FROM assessments WHERE {COHORT_SQL})
UNION ALL SELECT 'joined', (SELECT count(*) FROM ({CURATED_SQL}))
UNION ALL SELECT 'curated', (SELECT count(*) FROM ({CURATED_SQL}))
UNION ALL SELECT 'published', (SELECT count(*) FROM ({CURATED_SQL}))
"""

BACKFILL_REFRESH_SQL = f"""
SELECT CAST(d AS DATE) AS execution_date, (SELECT count(*) FROM ({CURATED_SQL})) AS snapshot_rows
FROM (VALUES ('2025-03-01'), ('2025-03-02'), ('2025-02-28')) t(d)
"""

# Cohort rows per gender and country for a cohort of the given gender and country, relabelled.
_SNAPSHOT_COUNTS = """
SELECT DATE '{day}' AS snapshot_day, '{label}' AS gender, country, count(*) AS records
FROM assessments a LEFT JOIN degrees d ON d.education_level = TRY_CAST(trunc(a.education_level) AS INTEGER)
WHERE a.gender = '{gender}' AND a.country = '{country}' AND a.age > 30 AND a.education_level > 6 AND a.raw_score > 300
GROUP BY country
"""

DATED_SNAPSHOT_WRITE_SQL = (
    _SNAPSHOT_COUNTS.format(day="2026-01-15", label="Female", gender="f", country="CA")
    + "UNION ALL"
    + _SNAPSHOT_COUNTS.format(day="2026-01-16", label="Male", gender="m", country="US")
)


def published_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three refreshes, the first put back after two bad ones, all but the newest two removed; the table's versions."""
    ws = workspace(spark, "published-rollback")
    facts, lookup = tables.assessments(spark, data_dir), tables.degrees(spark, data_dir)
    cohorts = [DEFAULT_COHORT, DEFAULT_COHORT.replace(gender="m"), DEFAULT_COHORT.replace(raw_score_min=200.0)]
    for later, cohort in enumerate(cohorts):
        daily_refresh(spark, facts, lookup, ws.curated, ws.table, ws.location, DEFAULT_EXECUTION_DATE + dt.timedelta(days=later), cohort)
    restore_version(spark, ws.table, 1)
    remove_versions(spark, ws.table, keep=2)
    return table_versions(spark, ws.table)


PUBLISHED_ROLLBACK_SQL = """
WITH e AS (SELECT a.gender, a.raw_score FROM assessments a LEFT JOIN degrees d ON d.education_level = TRY_CAST(trunc(a.education_level) AS INTEGER)
           WHERE a.country = 'US' AND a.age > 30 AND a.education_level > 6 AND a.raw_score > 200),
n AS (SELECT count(*) FILTER (gender = 'f' AND raw_score > 300) AS f, count(*) FILTER (gender = 'm' AND raw_score > 300) AS m,
             count(*) FILTER (gender = 'f') AS low FROM e)
SELECT 1 AS version, DATE '2026-01-15' AS execution_date, f AS rows, NULL AS restored_from, false AS readable FROM n
UNION ALL SELECT 2, DATE '2026-01-16', m, NULL, false FROM n
UNION ALL SELECT 3, DATE '2026-01-17', low, NULL, true FROM n
UNION ALL SELECT 4, DATE '2026-01-15', f, 1, true FROM n
"""
