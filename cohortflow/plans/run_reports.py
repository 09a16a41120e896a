"""Reports over refresh executions and run requests.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; SQL constants state the same results for DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import monitor, runs
from cohortflow.operators.requests import rejected, resolve_parameters
from cohortflow.plans.cohort_reports import PERIOD_END, PERIOD_START
from cohortflow.sources import tables

# Failures counted once per event_id, in 300-second windows from the epoch.
FAILURE_WINDOW_COUNTS_SQL = """
WITH f AS (SELECT DISTINCT event_id, pipeline, epoch_us(event_ts) AS us FROM run_events
           WHERE step IS NULL AND status = 'FAILED')
SELECT pipeline, make_timestamp(CAST(floor(us / 300e6) AS BIGINT) * 300000000) AS window_start,
       make_timestamp(CAST(floor(us / 300e6) AS BIGINT) * 300000000 + 300000000) AS window_end,
       count(*) AS failures, true AS breaching
FROM f GROUP BY 1, 2, 3
"""


def failure_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed executions per pipeline and five-minute window, with the breach flag."""
    return monitor.failure_windows(tables.run_events(spark, data_dir))


def alarm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of the failure alarm to ALARM and back to OK, per pipeline."""
    return monitor.transitions(monitor.failure_windows(tables.run_events(spark, data_dir)))


ALARM_TRANSITIONS_SQL = f"""
WITH w AS ({FAILURE_WINDOW_COUNTS_SQL})
SELECT pipeline, window_start AS changed_at, 'ALARM' AS state FROM w a
WHERE NOT EXISTS (SELECT 1 FROM w b WHERE b.pipeline = a.pipeline AND b.window_start = a.window_start - INTERVAL 300 SECOND)
UNION ALL
SELECT pipeline, window_end, 'OK' FROM w a
WHERE NOT EXISTS (SELECT 1 FROM w b WHERE b.pipeline = a.pipeline AND b.window_start = a.window_start + INTERVAL 300 SECOND)
"""


def alarm_time_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaching windows and alarms raised per pipeline and UTC day."""
    return monitor.alarm_time_by_day(monitor.failure_windows(tables.run_events(spark, data_dir)))


ALARM_TIME_BY_DAY_SQL = f"""
WITH w AS ({FAILURE_WINDOW_COUNTS_SQL})
SELECT pipeline, CAST(window_start AS DATE) AS day, count(*) AS breaching_windows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM w b WHERE b.pipeline = a.pipeline
                                         AND b.window_start = a.window_start - INTERVAL 300 SECOND)) AS alarms
FROM w a GROUP BY 1, 2
"""


def failure_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One notification per failure episode with the failed executions to look at."""
    return monitor.episodes(tables.run_events(spark, data_dir))


FAILURE_NOTIFICATIONS_SQL = """
WITH f AS (SELECT DISTINCT event_id, pipeline, execution_id, execution_name,
                  CAST(floor(epoch_us(event_ts) / 300e6) AS BIGINT) AS k
           FROM run_events WHERE step IS NULL AND status = 'FAILED'),
w AS (SELECT DISTINCT pipeline, k FROM f),
g AS (SELECT pipeline, k, k - row_number() OVER (PARTITION BY pipeline ORDER BY k) AS island FROM w),
e AS (SELECT pipeline, island, min(k) AS k0, max(k) AS k1 FROM g GROUP BY 1, 2)
SELECT e.pipeline, make_timestamp(e.k0 * 300000000) AS alarm_at, make_timestamp((e.k1 + 1) * 300000000) AS ok_at,
       count(DISTINCT f.execution_id) AS failed_executions, list_sort(list(DISTINCT f.execution_name)) AS execution_names
FROM e JOIN f ON f.pipeline = e.pipeline AND f.k BETWEEN e.k0 AND e.k1
GROUP BY e.pipeline, e.k0, e.k1
"""


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each execution from its events."""
    return runs.run_outcomes(tables.run_events(spark, data_dir))


RUN_OUTCOMES_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events)
SELECT execution_id, max(pipeline) AS pipeline, max(execution_name) AS execution_name,
       max(execution_date) AS execution_date, min(event_ts) AS started_at,
       max(event_ts) FILTER (WHERE step IS NULL AND status IN ('SUCCEEDED', 'FAILED', 'ABORTED')) AS ended_at,
       arg_max(status, (event_ts, status)) FILTER (WHERE step IS NULL AND status IN ('SUCCEEDED', 'FAILED', 'ABORTED')) AS outcome,
       CAST(coalesce(max(attempt) FILTER (WHERE step = 'transform'), 0) AS INTEGER) AS transform_attempts,
       CAST(coalesce(max(attempt) FILTER (WHERE step = 'publish'), 0) AS INTEGER) AS publish_attempts,
       arg_max(error, (event_ts, error)) FILTER (WHERE error IS NOT NULL) AS last_error
FROM e GROUP BY execution_id
"""


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical (p50) and slow (p95) step durations per pipeline and step."""
    return runs.duration_stats(tables.run_events(spark, data_dir))


def error_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed step attempts per pipeline, month and error class."""
    return runs.error_classes(tables.run_events(spark, data_dir))


ERROR_CLASS_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events WHERE step IS NOT NULL AND status IN ('FAILED', 'TIMED_OUT'))
SELECT pipeline, CAST(date_trunc('month', CAST(make_timestamp(epoch_us(event_ts)) AS DATE)) AS DATE) AS month,
       CASE WHEN error IS NULL THEN 'unknown' ELSE trim(split_part(error, ':', 1)) END AS error_class,
       count(*) AS failures
FROM e GROUP BY 1, 2, 3
"""


def retry_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the automatic retry rescued a failed first attempt, per pipeline and step."""
    return runs.retry_effectiveness(tables.run_events(spark, data_dir))


RETRY_EFFECTIVENESS_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events WHERE step IS NOT NULL),
s AS (SELECT execution_id, step, max(pipeline) AS pipeline,
             bool_or(attempt = 1 AND status IN ('FAILED', 'TIMED_OUT')) AS ff,
             bool_or(attempt = 2) AS rt, bool_or(attempt = 2 AND status = 'SUCCEEDED') AS rc
      FROM e GROUP BY 1, 2)
SELECT pipeline, step, count(*) FILTER (WHERE ff) AS first_failures, count(*) FILTER (WHERE rt) AS retried,
       count(*) FILTER (WHERE rc) AS recovered,
       CASE WHEN count(*) FILTER (WHERE rt) > 0 THEN count(*) FILTER (WHERE rc) / count(*) FILTER (WHERE rt) END AS recovery_rate
FROM s GROUP BY 1, 2
"""

# Outcome of each execution: status of its latest terminal event.
EXECUTIONS_SQL = """
SELECT execution_id, max(pipeline) AS pipeline, max(execution_date) AS execution_date, min(event_ts) AS started_at,
       max(event_ts) FILTER (WHERE step IS NULL AND status IN ('SUCCEEDED', 'FAILED', 'ABORTED')) AS ended_at,
       arg_max(status, (event_ts, status)) FILTER (WHERE step IS NULL AND status IN ('SUCCEEDED', 'FAILED', 'ABORTED')) AS outcome,
       coalesce(bool_or(step IS NULL AND status = 'SUCCEEDED'), false) AS any_success
FROM (SELECT DISTINCT * FROM run_events) GROUP BY execution_id
"""


def failed_run_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipeline and execution-date pairs whose runs all failed."""
    return runs.failed_backlog(tables.run_events(spark, data_dir))


FAILED_RUN_BACKLOG_SQL = f"""
WITH x AS ({EXECUTIONS_SQL})
SELECT pipeline, execution_date, count(*) FILTER (WHERE outcome IN ('FAILED', 'ABORTED')) AS failed_executions,
       max(ended_at) FILTER (WHERE outcome IN ('FAILED', 'ABORTED')) AS last_failed_at
FROM x GROUP BY 1, 2
HAVING count(*) FILTER (WHERE outcome IN ('FAILED', 'ABORTED')) > 0 AND count(*) FILTER (WHERE outcome = 'SUCCEEDED') = 0
"""


def publish_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions whose published count differs from the transform step's count."""
    return runs.publish_mismatches(tables.run_events(spark, data_dir))


PUBLISH_COUNT_RECONCILIATION_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events WHERE status = 'SUCCEEDED' AND records IS NOT NULL),
x AS (SELECT execution_id, max(pipeline) AS pipeline,
             arg_max(records, (event_ts, records)) FILTER (WHERE step = 'transform') AS t,
             arg_max(records, (event_ts, records)) FILTER (WHERE step = 'publish') AS p
      FROM e GROUP BY 1)
SELECT execution_id, pipeline, t AS transform_records, p AS publish_records, p - t AS difference FROM x WHERE t <> p
"""


def daily_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions per pipeline and day by final outcome."""
    return runs.daily_summary(tables.run_events(spark, data_dir))


DAILY_RUN_SUMMARY_SQL = f"""
WITH x AS ({EXECUTIONS_SQL})
SELECT pipeline, CAST(make_timestamp(epoch_us(started_at)) AS DATE) AS day, count(*) AS executions,
       count(*) FILTER (WHERE outcome = 'SUCCEEDED') AS succeeded, count(*) FILTER (WHERE outcome = 'FAILED') AS failed,
       count(*) FILTER (WHERE outcome = 'ABORTED') AS aborted, count(*) FILTER (WHERE outcome IS NULL) AS unfinished
FROM x GROUP BY 1, 2
"""


def request_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: executions started, delay to the first event, and outcome."""
    return runs.request_fulfilment(tables.run_requests(spark, data_dir), tables.run_events(spark, data_dir))


REQUEST_FULFILMENT_SQL = """
WITH r AS (SELECT DISTINCT request_id, pipeline, trigger, received_at FROM run_requests),
e AS (SELECT DISTINCT * FROM run_events WHERE request_id IS NOT NULL),
p AS (SELECT request_id, count(DISTINCT execution_id) AS executions, min(event_ts) AS first_event_at,
             bool_or(step IS NULL AND status = 'SUCCEEDED') AS ok,
             arg_max(status, (event_ts, status)) FILTER (WHERE step IS NULL AND status IN ('FAILED', 'ABORTED')) AS bad
      FROM e GROUP BY 1)
SELECT r.request_id, r.pipeline, r.trigger, coalesce(p.executions, 0) AS executions, p.first_event_at,
       (epoch_us(p.first_event_at) - epoch_us(r.received_at)) / 1e6 AS start_delay_sec,
       CASE WHEN p.ok THEN 'SUCCEEDED' ELSE p.bad END AS outcome
FROM r LEFT JOIN p USING (request_id)
"""


def missing_run_days(
    spark: SparkSession, data_dir: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """Per pipeline, the days of the period with no successful refresh for that date."""
    return runs.missing_days(tables.run_events(spark, data_dir), start, end)


MISSING_RUN_DAYS_SQL = f"""
WITH x AS ({EXECUTIONS_SQL}),
g AS (SELECT p.pipeline, CAST(d AS DATE) AS missing_date
      FROM (SELECT DISTINCT pipeline FROM run_events) p, range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d))
SELECT g.pipeline, g.missing_date, count(x.execution_id) AS executions
FROM g LEFT JOIN x ON x.pipeline = g.pipeline AND x.execution_date = strftime(g.missing_date, '%Y-%m-%d')
GROUP BY 1, 2
HAVING coalesce(bool_or(x.any_success), false) = false
"""


def resolve_run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective run parameters of each request, with a validity verdict."""
    out = resolve_parameters(tables.run_requests(spark, data_dir))
    return out.select(
        "request_id", "pipeline", "filter_gender", "filter_age_min", "filter_country",
        "filter_education_min", "filter_raw_score_min", "execution_date", "valid", "reason",
    )


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot run, with the reason and whether an execution started anyway."""
    return rejected(tables.run_requests(spark, data_dir), tables.run_events(spark, data_dir))


# Requests resolved into parameters: defaults, then the payload's recognised keys as text.
RESOLVE_RUN_PARAMETERS_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, received_at, pipeline, payload FROM run_requests),
o AS (SELECT *, coalesce(json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS obj FROM r),
p AS (SELECT *, CASE WHEN obj THEN payload END AS js FROM o),
k AS (SELECT request_id, js, unnest(['filterGender', 'filterAgeMin', 'filterCountry', 'filterEducationMin', 'filterRawScoreMin', 'executionDate']) AS k FROM p WHERE obj),
t AS (SELECT request_id, k, json_type(js, '$.' || k) AS kind, json_extract_string(js, '$.' || k) AS v FROM k WHERE json_exists(js, '$.' || k)),
v AS (SELECT request_id, k, CASE kind WHEN 'NULL' THEN 'None' WHEN 'BOOLEAN' THEN upper(v[1]) || v[2:]
                                      WHEN 'DOUBLE' THEN CAST(CAST(v AS DOUBLE) AS VARCHAR) ELSE v END AS v FROM t),
g AS (SELECT request_id, map_from_entries(list((k, v))) AS m FROM v GROUP BY request_id),
x AS (SELECT p.request_id, pipeline, obj,
  CASE WHEN obj THEN coalesce(m['filterGender'], 'f') END AS filter_gender,
  CASE WHEN obj THEN coalesce(m['filterAgeMin'], '30') END AS filter_age_min,
  CASE WHEN obj THEN coalesce(m['filterCountry'], 'US') END AS filter_country,
  CASE WHEN obj THEN coalesce(m['filterEducationMin'], '6') END AS filter_education_min,
  CASE WHEN obj THEN coalesce(m['filterRawScoreMin'], '300') END AS filter_raw_score_min,
  CASE WHEN obj THEN coalesce(m['executionDate'], strftime(CAST(make_timestamp(epoch_us(received_at)) AS DATE), '%Y-%m-%d')) END AS execution_date
  FROM p LEFT JOIN g USING (request_id)),
y AS (SELECT *, CASE
    WHEN NOT obj THEN 'payload'
    WHEN NOT (regexp_full_match(coalesce(filter_age_min, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND regexp_full_match(coalesce(filter_education_min, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND regexp_full_match(coalesce(filter_raw_score_min, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'threshold'
    WHEN NOT coalesce(regexp_full_match(execution_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND strftime(try_strptime(execution_date, '%Y-%m-%d'), '%Y-%m-%d') = execution_date, false) THEN 'date'
  END AS reason FROM x)
SELECT request_id, pipeline, filter_gender, filter_age_min, filter_country, filter_education_min, filter_raw_score_min,
       execution_date, reason IS NULL AS valid, reason
FROM y
"""

REJECTED_REQUESTS_SQL = f"""
WITH res AS ({RESOLVE_RUN_PARAMETERS_SQL}),
r AS (SELECT DISTINCT request_id, received_at FROM run_requests)
SELECT res.request_id, res.pipeline, r.received_at, res.reason,
       EXISTS (SELECT 1 FROM run_events e WHERE e.request_id = res.request_id) AS has_execution
FROM res JOIN r USING (request_id) WHERE NOT res.valid
"""


def concurrent_step_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline, step and day: the most attempts that ran at once, and how long more than one did."""
    return runs.concurrent_runs(tables.run_events(spark, data_dir))


# Between two neighbouring instants the number of attempts at work stays the same.
CONCURRENT_STEP_RUNS_SQL = """
WITH a AS (
  SELECT max(pipeline) AS pipeline, step, min(epoch_us(event_ts)) FILTER (status = 'STARTED') AS s,
         min(epoch_us(event_ts)) FILTER (status IN ('SUCCEEDED', 'FAILED', 'TIMED_OUT')) AS e
  FROM run_events WHERE step IS NOT NULL AND attempt IS NOT NULL GROUP BY execution_id, step, attempt),
d AS (
  SELECT pipeline, step, day, greatest(s, day * 86400000000) AS s, least(e, (day + 1) * 86400000000) AS e
  FROM (SELECT *, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS day FROM a WHERE s < e)),
p AS (SELECT DISTINCT pipeline, step, day, unnest([s, e]) AS us FROM d),
n AS (
  SELECT p.*, lead(us) OVER (PARTITION BY p.pipeline, p.step, p.day ORDER BY us) AS next_us,
         (SELECT count(*) FROM d WHERE d.pipeline = p.pipeline AND d.step = p.step AND d.day = p.day AND d.s <= us AND us < d.e) AS running
  FROM p)
SELECT pipeline, step, CAST(make_timestamp(day * 86400000000) AS DATE) AS day, max(running) AS peak,
       make_timestamp(CAST(-max((running, -us))[2] AS BIGINT)) AS peak_at, coalesce(sum(next_us - us) FILTER (running > 1), 0) / 1e6 AS over_limit_sec
FROM n GROUP BY pipeline, step, day
"""
