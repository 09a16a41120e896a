"""Reports over the raw results and the degree lookup.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame. The SQL constants beside them state the same
results in portable SQL over views named after the tables; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.expressions import code_key, utc_date
from cohortflow.functions.params import DEFAULT_COHORT, Cohort, gender_label
from cohortflow.operators import audit, dedup, quality
from cohortflow.operators.cohort import cohort_condition, select_cohort
from cohortflow.operators.enrich import enrich, with_multiplicity
from cohortflow.plans.refresh import curate
from cohortflow.sources import tables
from cohortflow.sources.tables import SUBTESTS

# The default cohort as a SQL predicate (NaN passes the floors in DuckDB too).
COHORT_SQL = "gender = 'f' AND country = 'US' AND age > 30 AND education_level > 6 AND raw_score > 300"

# Degree code of a row: education_level truncated toward zero, NULL for NaN.
CODE_SQL = "TRY_CAST(trunc(education_level) AS INTEGER)"

ASSESSMENT_COLUMNS_SQL = (
    "a.record_id, a.respondent_id, a.site_code, a.battery_version, a.taken_at, a.loaded_at, "
    "a.gender, a.age, a.country, a.education_level, a.raw_score, a.duration_sec, a.notes, "
    "a.source_file, " + ", ".join(f"a.{s}" for s in SUBTESTS)
)

CURATED_SQL = f"""
SELECT {ASSESSMENT_COLUMNS_SQL.replace('a.gender,', "CASE WHEN a.gender = 'f' THEN 'Female' ELSE a.gender END AS gender,")},
       d.description
FROM (SELECT * FROM assessments WHERE {COHORT_SQL}) a
LEFT JOIN degrees d ON d.education_level = TRY_CAST(trunc(a.education_level) AS INTEGER)
"""


def cohort_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows in the default cohort, all columns, repeats kept."""
    return select_cohort(tables.assessments(spark, data_dir), DEFAULT_COHORT)


COHORT_SELECT_SQL = f"SELECT * FROM assessments WHERE {COHORT_SQL}"


def gender_relabel(spark: SparkSession, data_dir: str, codes: "tuple[str, ...]" = ("f", "nb")) -> DataFrame:
    """Every raw row once per code, with that code replaced by its display label."""
    labels = F.array(*[F.struct(F.lit(c).alias("code"), F.lit(gender_label(c)).alias("label")) for c in codes])
    raw = tables.assessments(spark, data_dir).select("record_id", "loaded_at", "gender", F.explode(labels).alias("run"))
    gender = F.when(F.col("gender") == F.col("run.code"), F.col("run.label")).otherwise(F.col("gender"))
    return raw.select("run.code", "record_id", "loaded_at", gender.alias("gender"))


GENDER_RELABEL_SQL = """
SELECT 'f' AS code, record_id, loaded_at, CASE WHEN gender = 'f' THEN 'Female' ELSE gender END AS gender FROM assessments
UNION ALL
SELECT 'nb' AS code, record_id, loaded_at, CASE WHEN gender = 'nb' THEN 'Nb' ELSE gender END AS gender FROM assessments
"""


def degree_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its degree description (one row per matching degree)."""
    raw = tables.assessments(spark, data_dir).select("record_id", "loaded_at", "education_level")
    return enrich(raw, tables.degrees(spark, data_dir))


DEGREE_ENRICH_SQL = f"""
SELECT a.record_id, a.loaded_at, a.education_level, d.description
FROM assessments a LEFT JOIN degrees d ON d.education_level = {CODE_SQL.replace('education_level', 'a.education_level')}
"""


def cohort_minimums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global minimum age, education code and raw score of the default cohort."""
    return audit.minimums(cohort_select(spark, data_dir))


COHORT_MINIMUMS_SQL = f"""
SELECT min(age) AS min_age, min(education_level) AS min_education, min(raw_score) AS min_raw_score
FROM assessments WHERE {COHORT_SQL}
"""


def population_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the whole raw table per raw gender and country value."""
    return audit.audit(tables.assessments(spark, data_dir))


POPULATION_AUDIT_SQL = f"""
SELECT gender, country, count(*) AS records, min(age) AS min_age, min(raw_score) AS min_raw_score,
       min({CODE_SQL}) AS min_education
FROM assessments GROUP BY gender, country
"""


def cohort_degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated default cohort rows per degree description, NULL included."""
    curated = curate(tables.assessments(spark, data_dir), tables.degrees(spark, data_dir), DEFAULT_COHORT)
    return audit.degree_summary(curated)


COHORT_DEGREE_SUMMARY_SQL = f"SELECT description, count(*) AS records FROM ({CURATED_SQL}) GROUP BY description"


def degree_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education codes of the default cohort that no degree describes."""
    return audit.coverage_gaps(cohort_select(spark, data_dir), tables.degrees(spark, data_dir))


DEGREE_COVERAGE_GAPS_SQL = f"""
SELECT education_level, count(*) AS rows FROM assessments a
WHERE {COHORT_SQL}
  AND NOT EXISTS (SELECT 1 FROM degrees d WHERE d.education_level = TRY_CAST(trunc(a.education_level) AS INTEGER))
GROUP BY education_level
"""


def degree_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree codes listed more than once."""
    return audit.duplicate_codes(tables.degrees(spark, data_dir))


DEGREE_DUPLICATE_CODES_SQL = """
SELECT education_level, count(*) AS copies,
       list_sort(list_distinct(list(description) FILTER (WHERE description IS NOT NULL))) AS descriptions
FROM degrees GROUP BY education_level HAVING count(*) > 1
"""

PROFILED_COLUMNS = ["age", "education_level", "raw_score", "duration_sec", *SUBTESTS]


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, NaNs, range and exact distinct values of every numeric raw column."""
    return audit.column_profile(tables.assessments(spark, data_dir), PROFILED_COLUMNS)


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(CAST({c} AS DOUBLE))) AS nans,
       min(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE))) AS min_value,
       max(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE))) AS max_value,
       count(DISTINCT CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE))) AS distinct_values
FROM assessments"""
    for c in PROFILED_COLUMNS
)


def code_variant_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw gender and country spellings with their canonical codes."""
    return audit.code_variants(tables.assessments(spark, data_dir))


CODE_VARIANT_CENSUS_SQL = """
SELECT 'gender' AS column_name, gender AS raw_value, lower(trim(gender)) AS canonical, count(*) AS rows,
       gender = lower(trim(gender)) AS exact
FROM assessments WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'country', country, upper(trim(country)), count(*), country = upper(trim(country))
FROM assessments WHERE country IS NOT NULL GROUP BY country
"""


def late_arrival_report(spark: SparkSession, data_dir: str, lag_hours: float = 72.0) -> DataFrame:
    """Per load day: rows, rows loaded over ``lag_hours`` after the test, largest lag."""
    return audit.late_arrivals(tables.assessments(spark, data_dir), lag_hours)


LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) AS load_date, count(*) AS rows,
       count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(taken_at)) / 3600e6 > 72) AS late_rows,
       max((epoch_us(loaded_at) - epoch_us(taken_at)) / 3600e6) AS max_lag_hours
FROM assessments GROUP BY 1
"""


def landing_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows, distinct records, repeated rows, first and last load."""
    return audit.file_reconciliation(tables.assessments(spark, data_dir))


LANDING_FILE_RECONCILIATION_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT record_id) AS distinct_records,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM assessments b WHERE b.source_file = a.source_file)) AS repeated_rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM assessments a GROUP BY source_file
"""


def approx_distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw country value: exact rows and estimated distinct respondents."""
    return audit.approx_distinct(tables.assessments(spark, data_dir))


def raw_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw country value: approximate quartiles and 90th percentile of raw score."""
    return audit.quantiles(tables.assessments(spark, data_dir))


# Largest gap between raw_score and the sum of the subtests still counted as equal.
SCORE_TOLERANCE = 0.5


def raw_score_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per battery version: rows whose raw score differs from the sum of their 14 subtests.

    Only rows with a numeric raw score and all subtests numeric are compared.
    A form whose totals disagree often is scored differently, or its rows
    were keyed in wrongly; such rows distort every score threshold.
    """
    return audit.score_consistency(tables.assessments(spark, data_dir), SUBTESTS, SCORE_TOLERANCE)


RAW_SCORE_CONSISTENCY_SQL = f"""
WITH r AS (SELECT battery_version, raw_score, {" + ".join(SUBTESTS)} AS total FROM assessments
           WHERE raw_score IS NOT NULL AND NOT isnan(raw_score)
             AND {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in SUBTESTS)})
SELECT battery_version, count(*) AS compared, count(*) FILTER (WHERE abs(raw_score - total) > 0.5) AS mismatched,
       max(abs(raw_score - total)) AS max_abs_difference
FROM r GROUP BY battery_version
"""


# Grid of the parameter sweep: genders, age floors and score floors.
SWEEP_GENDERS = ("f", "m")
SWEEP_AGE_MINS = (18, 25, 30, 40, 50)
SWEEP_SCORE_MINS = (200, 250, 300, 350, 400)


def cohort_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort sizes over the grid of gender, age floor and score floor."""
    return audit.parameter_sweep(tables.assessments(spark, data_dir), SWEEP_GENDERS, SWEEP_AGE_MINS, SWEEP_SCORE_MINS)


COHORT_PARAMETER_SWEEP_SQL = f"""
SELECT g.filter_gender, CAST(g.age_min AS DOUBLE) AS age_min, CAST(g.raw_score_min AS DOUBLE) AS raw_score_min,
       (SELECT count(*) FROM assessments a WHERE a.gender = g.filter_gender AND a.country = 'US'
          AND a.age > g.age_min AND a.education_level > 6 AND a.raw_score > g.raw_score_min) AS records
FROM (SELECT * FROM (VALUES {", ".join(f"('{x}')" for x in SWEEP_GENDERS)}) t(filter_gender),
      (VALUES {", ".join(f"({x})" for x in SWEEP_AGE_MINS)}) u(age_min),
      (VALUES {", ".join(f"({x})" for x in SWEEP_SCORE_MINS)}) v(raw_score_min)) g
"""


def respondent_latest_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per respondent: latest attempt and number of distinct attempts."""
    return dedup.respondent_latest(tables.assessments(spark, data_dir))


RESPONDENT_LATEST_ATTEMPT_SQL = """
SELECT respondent_id, arg_max_null(record_id, (taken_at IS NOT NULL, taken_at, loaded_at, record_id)) AS record_id,
       arg_max_null(taken_at, (taken_at IS NOT NULL, taken_at, loaded_at, record_id)) AS taken_at,
       arg_max_null(raw_score, (taken_at IS NOT NULL, taken_at, loaded_at, record_id)) AS raw_score,
       count(DISTINCT record_id) AS attempts
FROM assessments WHERE respondent_id IS NOT NULL GROUP BY respondent_id
"""


def raw_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per record: the latest delivery."""
    return dedup.latest_per_key(tables.assessments(spark, data_dir))


RAW_DEDUPLICATE_SQL = """
SELECT * FROM assessments QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1
"""

AS_OF_CUTOFF = "2026-01-01T00:00:00Z"


def raw_as_of_snapshot(spark: SparkSession, data_dir: str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """Raw results as known at ``cutoff``."""
    return dedup.as_of(tables.assessments(spark, data_dir), cutoff)


RAW_AS_OF_SNAPSHOT_SQL = """
SELECT * FROM assessments WHERE loaded_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1
"""

DIFF_BEFORE = "2026-06-30T00:00:00Z"
DIFF_AFTER = "2026-07-01T00:00:00Z"


def daily_snapshot_diff(spark: SparkSession, data_dir: str, before: str = DIFF_BEFORE, after: str = DIFF_AFTER) -> DataFrame:
    """Records that entered, left or changed in the default cohort between two as-of snapshots."""
    return dedup.snapshot_diff(tables.assessments(spark, data_dir), DEFAULT_COHORT, before, after)


DAILY_SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT * FROM assessments WHERE loaded_at <= TIMESTAMPTZ '2026-06-30 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1),
b AS (SELECT * FROM assessments WHERE loaded_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1),
ca AS (SELECT * FROM a WHERE {COHORT_SQL}),
cb AS (SELECT * FROM b WHERE {COHORT_SQL})
SELECT record_id, 'added' AS change FROM cb WHERE record_id NOT IN (SELECT record_id FROM ca)
UNION ALL
SELECT record_id, 'removed' FROM ca WHERE record_id NOT IN (SELECT record_id FROM cb)
UNION ALL
SELECT record_id, 'changed' FROM (SELECT * FROM ca EXCEPT SELECT * FROM cb)
WHERE record_id IN (SELECT record_id FROM cb)
"""


def quality_non_empty(spark: SparkSession, data_dir: str, other_country: str = "XX") -> DataFrame:
    """Cohort sizes of the default cohort and of the same cohort in another country, in one scan."""
    raw = tables.assessments(spark, data_dir)
    runs = [DEFAULT_COHORT, DEFAULT_COHORT.replace(country=other_country)]
    sizes = [
        F.struct(F.lit(c.country).alias("country"), F.count_if(cohort_condition(c)).alias("rows")) for c in runs
    ]
    either = raw.where((F.col("gender") == DEFAULT_COHORT.gender) & F.col("country").isin([c.country for c in runs]))
    return either.agg(F.array(*sizes).alias("runs")).select(F.inline("runs")).withColumn("passed", F.col("rows") > 0)


QUALITY_NON_EMPTY_SQL = f"""
SELECT 'US' AS country, count(*) AS rows, count(*) > 0 AS passed FROM assessments WHERE {COHORT_SQL}
UNION ALL
SELECT 'XX', count(*), count(*) > 0 FROM assessments WHERE {COHORT_SQL.replace("'US'", "'XX'")}
"""


def quality_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of each cohort key column over the unfiltered raw table."""
    rules = [quality.not_null(c) for c in quality.KEY_COLUMNS]
    report = quality.check(tables.assessments(spark, data_dir), rules)
    return report.select("position", "column_name", F.col("violations").alias("nulls"), "passed")


QUALITY_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM assessments"
    for i, c in enumerate(quality.KEY_COLUMNS, start=1)
)


def quality_purity_counts(spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Rows whose gender or country differs from the requested value."""
    rules = [quality.equals("gender", cohort.gender), quality.equals("country", cohort.country)]
    report = quality.check(tables.assessments(spark, data_dir), rules)
    expected = F.when(F.col("column_name") == "gender", F.lit(cohort.gender)).otherwise(F.lit(cohort.country))
    return report.select("column_name", expected.alias("expected"), "violations", "passed")


QUALITY_PURITY_COUNTS_SQL = """
SELECT 'gender' AS column_name, 'f' AS expected, count(*) FILTER (WHERE gender <> 'f') AS violations,
       count(*) FILTER (WHERE gender <> 'f') = 0 AS passed FROM assessments
UNION ALL
SELECT 'country', 'US', count(*) FILTER (WHERE country <> 'US'), count(*) FILTER (WHERE country <> 'US') = 0
FROM assessments
"""


def quality_floor_check(spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Minimum, violations and verdict of the three strict floors over the raw table."""
    floors = [("age", cohort.age_min), ("education_level", cohort.education_min), ("raw_score", cohort.raw_score_min)]
    rules = [quality.greater_than(c, t) for c, t in floors]
    report = quality.check(tables.assessments(spark, data_dir), rules)
    threshold = F.lit(None).cast("double")
    for c, t in floors:
        threshold = F.when(F.col("column_name") == c, F.lit(float(t))).otherwise(threshold)
    return report.select(
        "column_name", threshold.alias("threshold"), F.col("observed").alias("minimum"), "violations", "passed"
    )


QUALITY_FLOOR_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST({t} AS DOUBLE) AS threshold, min({c}) AS minimum,
       count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}) AND {c} <= {t}) AS violations,
       coalesce(min({c}) > {t} AND NOT isnan(min({c})), false) AS passed FROM assessments"""
    for c, t in [("age", 30), ("education_level", 6), ("raw_score", 300)]
)


def quality_gate_report(spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """All eleven gate rules over the raw table in one report, with the first failure."""
    return quality.check(tables.assessments(spark, data_dir), quality.cohort_rules(cohort))


QUALITY_GATE_REPORT_SQL = """
WITH s AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE gender IS NULL) AS n_gender, count(*) FILTER (WHERE age IS NULL) AS n_age,
  count(*) FILTER (WHERE country IS NULL) AS n_country, count(*) FILTER (WHERE education_level IS NULL) AS n_edu,
  count(*) FILTER (WHERE raw_score IS NULL) AS n_score,
  count(*) FILTER (WHERE gender <> 'f') AS bad_gender, count(*) FILTER (WHERE country <> 'US') AS bad_country,
  count(*) FILTER (WHERE NOT isnan(age) AND age <= 30) AS low_age, min(age) AS min_age,
  count(*) FILTER (WHERE NOT isnan(education_level) AND education_level <= 6) AS low_edu, min(education_level) AS min_edu,
  count(*) FILTER (WHERE NOT isnan(raw_score) AND raw_score <= 300) AS low_score, min(raw_score) AS min_score
  FROM assessments),
r AS (
  SELECT 1 AS position, 'non_empty' AS rule, CAST(NULL AS VARCHAR) AS column_name, CASE WHEN n > 0 THEN 0 ELSE 1 END AS violations, CAST(n AS DOUBLE) AS observed, n > 0 AS passed FROM s
  UNION ALL SELECT 2, 'not_null', 'gender', n_gender, n_gender, n_gender = 0 FROM s
  UNION ALL SELECT 3, 'not_null', 'age', n_age, n_age, n_age = 0 FROM s
  UNION ALL SELECT 4, 'not_null', 'country', n_country, n_country, n_country = 0 FROM s
  UNION ALL SELECT 5, 'not_null', 'education_level', n_edu, n_edu, n_edu = 0 FROM s
  UNION ALL SELECT 6, 'not_null', 'raw_score', n_score, n_score, n_score = 0 FROM s
  UNION ALL SELECT 7, 'equals', 'gender', bad_gender, bad_gender, bad_gender = 0 FROM s
  UNION ALL SELECT 8, 'greater_than', 'age', low_age, min_age, coalesce(min_age > 30 AND NOT isnan(min_age), false) FROM s
  UNION ALL SELECT 9, 'equals', 'country', bad_country, bad_country, bad_country = 0 FROM s
  UNION ALL SELECT 10, 'greater_than', 'education_level', low_edu, min_edu, coalesce(min_edu > 6 AND NOT isnan(min_edu), false) FROM s
  UNION ALL SELECT 11, 'greater_than', 'raw_score', low_score, min_score, coalesce(min_score > 300 AND NOT isnan(min_score), false) FROM s)
SELECT *, (SELECT min(position) FROM r WHERE NOT passed) AS first_failure FROM r
"""

# Days covered by the daily audit history.
PERIOD_START = dt.date(2025, 1, 1)
PERIOD_END = dt.date(2026, 12, 31)


def calendar(spark: SparkSession, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END, name: str = "day") -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def cohort_audit_history(
    spark: SparkSession, data_dir: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """The default cohort's audit as each daily run saw the raw table, for every day.

    The raw table at the end of day D holds every row loaded before D + 1, so
    each day's audit is a running total of per-load-day aggregates: one
    aggregation over the raw rows (few groups, combined per task), then a
    running count and running minimums over the calendar, whose size is the
    number of days, not the number of rows.
    """
    raw = tables.assessments(spark, data_dir)
    cohort = with_multiplicity(select_cohort(raw, DEFAULT_COHORT), tables.degrees(spark, data_dir))
    load_day = F.greatest(utc_date("loaded_at"), F.lit(start))
    daily = (
        cohort.where(utc_date("loaded_at") <= F.lit(end))
        .groupBy(load_day.alias("snapshot_day"))
        .agg(
            F.sum("__rows").alias("records"),
            F.min("age").alias("min_age"),
            F.min("raw_score").alias("min_raw_score"),
            F.min(code_key("education_level")).alias("min_education"),
        )
    )
    running = Window.orderBy("snapshot_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = calendar(spark, start, end, "snapshot_day").join(daily, "snapshot_day", "left")
    return days.select(
        "snapshot_day",
        F.coalesce(F.sum("records").over(running), F.lit(0)).cast("bigint").alias("records"),
        F.min("min_age").over(running).alias("min_age"),
        F.min("min_raw_score").over(running).alias("min_raw_score"),
        F.min("min_education").over(running).alias("min_education"),
    )


COHORT_AUDIT_HISTORY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS snapshot_day FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
cur AS ({CURATED_SQL})
SELECT snapshot_day,
       (SELECT count(*) FROM cur WHERE CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) <= snapshot_day) AS records,
       (SELECT min(age) FROM cur WHERE CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) <= snapshot_day) AS min_age,
       (SELECT min(raw_score) FROM cur WHERE CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) <= snapshot_day) AS min_raw_score,
       (SELECT min({CODE_SQL}) FROM cur WHERE CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) <= snapshot_day) AS min_education
FROM days
"""
