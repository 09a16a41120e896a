"""Reports on how the raw table and its quality came to be over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.expressions import utc_date
from cohortflow.functions.params import DEFAULT_COHORT, Cohort
from cohortflow.operators import dedup, quality
from cohortflow.plans.cohort_reports import PERIOD_END, PERIOD_START, calendar
from cohortflow.sources import tables
from cohortflow.sources.tables import ASSESSMENTS_DDL, ddl_columns


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every raw record, when it was current and what it changed."""
    return dedup.version_history(tables.assessments(spark, data_dir))


_COMPARED = [c for c in ddl_columns(ASSESSMENTS_DDL) if c not in ("record_id", "loaded_at", "source_file")]

RECORD_HISTORY_SQL = f"""
SELECT {", ".join(ddl_columns(ASSESSMENTS_DDL))},
       CAST(row_number() OVER w AS INTEGER) AS version, lead(loaded_at) OVER w AS valid_to,
       CASE WHEN row_number() OVER w = 1 THEN CAST([] AS VARCHAR[])
            ELSE list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _COMPARED)}],
                             lambda c: c IS NOT NULL) END AS changed_columns
FROM (SELECT DISTINCT * FROM assessments)
WINDOW w AS (PARTITION BY record_id ORDER BY loaded_at)
"""


def gate_history(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """The quality gate's report on the raw table as it stood at the end of every day.

    It dates the day on which a key column started to hold NULLs. Violations and
    minimums are aggregated per day of loading, in one pass over the rows, and
    then run on over the calendar, whose size is the number of days.
    """
    rules = quality.cohort_rules(cohort)
    loaded = tables.assessments(spark, data_dir).where(utc_date("loaded_at") <= F.lit(end))
    daily = loaded.groupBy(F.greatest(utc_date("loaded_at"), F.lit(start)).alias("snapshot_day")).agg(
        *[r.violations.alias(f"violations_{i}") for i, r in enumerate(rules)],
        *[r.observed.cast("double").alias(f"observed_{i}") for i, r in enumerate(rules)],
    )
    running = Window.orderBy("snapshot_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def so_far(i: int, rule: quality.Rule):
        total = lambda c: F.coalesce(F.sum(c).over(running), F.lit(0))
        violations, observed = total(f"violations_{i}"), total(f"observed_{i}")
        if rule.rule == "non_empty":
            violations = F.when(observed > 0, 0).otherwise(1)
        if rule.rule == "greater_than":
            observed = F.min(f"observed_{i}").over(running)
        return F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(rule.rule).alias("rule"),
            F.lit(rule.column).cast("string").alias("column_name"),
            violations.cast("bigint").alias("violations"),
            observed.cast("double").alias("observed"),
            # Without a violation, a minimum that is a number is above its floor.
            ((violations == 0) & observed.isNotNull() & ~F.isnan(observed.cast("double"))).alias("passed"),
        )

    days = calendar(spark, start, end, "snapshot_day").join(daily, "snapshot_day", "left")
    reports = days.select("snapshot_day", F.array(*[so_far(i, r) for i, r in enumerate(rules)]).alias("report"))
    first = F.array_min(F.transform(F.filter("report", lambda r: ~r["passed"]), lambda r: r["position"]))
    return reports.select("snapshot_day", first.alias("first_failure"), F.inline("report")).select(
        "snapshot_day", "position", "rule", "column_name", "violations", "observed", "passed", "first_failure"
    )


_NULL_RULES = [(i, c) for i, c in enumerate(quality.KEY_COLUMNS, start=2)]
_EQUAL_RULES = [(7, "gender", "f"), (9, "country", "US")]
_FLOOR_RULES = [(8, "age", 30), (10, "education_level", 6), (11, "raw_score", 300)]

GATE_HISTORY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS snapshot_day FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
a AS (SELECT *, CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) AS loaded_on FROM assessments WHERE loaded_at IS NOT NULL),
j AS (SELECT * FROM days LEFT JOIN a ON loaded_on <= snapshot_day),
r AS (
  SELECT snapshot_day, 1 AS position, 'non_empty' AS rule, CAST(NULL AS VARCHAR) AS column_name,
         CASE WHEN count(loaded_on) > 0 THEN 0 ELSE 1 END AS violations, CAST(count(loaded_on) AS DOUBLE) AS observed,
         count(loaded_on) > 0 AS passed FROM j GROUP BY snapshot_day
""" + "".join(
    f"""  UNION ALL SELECT snapshot_day, {i}, '{rule}', '{c}', count(*) FILTER ({bad}), count(*) FILTER ({bad}), count(*) FILTER ({bad}) = 0
  FROM j GROUP BY snapshot_day
"""
    for i, rule, c, bad in [(i, "not_null", c, f"loaded_on IS NOT NULL AND {c} IS NULL") for i, c in _NULL_RULES]
    + [(i, "equals", c, f"{c} <> '{v}'") for i, c, v in _EQUAL_RULES]
) + "".join(
    f"""  UNION ALL SELECT snapshot_day, {i}, 'greater_than', '{c}', count(*) FILTER (NOT isnan({c}) AND {c} <= {t}), min({c}),
  coalesce(min({c}) > {t} AND NOT isnan(min({c})), false) FROM j GROUP BY snapshot_day
"""
    for i, c, t in _FLOOR_RULES
) + """)
SELECT *, min(CASE WHEN NOT passed THEN position END) OVER (PARTITION BY snapshot_day) AS first_failure FROM r
"""
