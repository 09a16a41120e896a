"""Failure alarm over refresh executions, computed from the run-event table.

A failure is an execution-level event (``step`` NULL) with status FAILED;
copies of an event (same ``event_id``) count once. Failures are counted per
pipeline in epoch-aligned windows of ``period`` seconds, and a window with at
least ``threshold`` failures breaches. A window without data does not breach.

Alarm changes come from one aggregation over the breaching windows and their
neighbours (:func:`window_flags`): a breaching window whose predecessor does
not breach raises the alarm, one whose successor does not breach clears it.
No dense time grid is built, and no pipeline's windows are ordered in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.expressions import utc_date

PERIOD_SEC = 300
THRESHOLD = 1


def failures(events: DataFrame) -> DataFrame:
    """Execution-level FAILED events, one row per event_id (filtered before the dedup shuffle)."""
    return events.where(F.col("step").isNull() & (F.col("status") == "FAILED")).dropDuplicates(["event_id"])


def _shift(ts: str, seconds: int):
    return F.col(ts) + F.make_interval(secs=F.lit(seconds))


def failure_windows(events: DataFrame, period_sec: int = PERIOD_SEC, threshold: int = THRESHOLD) -> DataFrame:
    """Per pipeline and window with a failure: start, end, failures and breaching."""
    w = F.window("event_ts", f"{period_sec} seconds")
    counted = failures(events).groupBy("pipeline", w.alias("w")).agg(F.count(F.lit(1)).alias("failures"))
    return counted.select(
        "pipeline",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "failures",
        (F.col("failures") >= threshold).alias("breaching"),
    )


def breaching(windows: DataFrame) -> DataFrame:
    return windows.where("breaching").select("pipeline", "window_start", "window_end")


def window_flags(windows: DataFrame, period_sec: int = PERIOD_SEC) -> DataFrame:
    """Breaching windows with ``starts`` (previous window does not breach) and ``ends`` (next does not).

    Each breaching window sends one row to itself and a marker to each
    neighbour; one aggregation on (pipeline, window_start) then tells every
    window whether its neighbours breach. No join is needed, and the work is
    spread by window, not by pipeline.
    """
    cells = F.explode(
        F.array(
            F.struct(F.col("window_start").alias("at"), F.lit(0).alias("kind")),
            F.struct(_shift("window_start", period_sec).alias("at"), F.lit(1).alias("kind")),
            F.struct(_shift("window_start", -period_sec).alias("at"), F.lit(2).alias("kind")),
        )
    )
    marks = windows.where("breaching").select("pipeline", cells.alias("c")).select(
        "pipeline", F.col("c.at").alias("window_start"), F.col("c.kind").alias("kind")
    )
    flags = marks.groupBy("pipeline", "window_start").agg(
        F.max(F.col("kind") == 0).alias("present"),
        F.max(F.col("kind") == 1).alias("after_breach"),
        F.max(F.col("kind") == 2).alias("before_breach"),
    )
    return flags.where("present").select(
        "pipeline",
        "window_start",
        _shift("window_start", period_sec).alias("window_end"),
        (~F.col("after_breach")).alias("starts"),
        (~F.col("before_breach")).alias("ends"),
    )


def alarm_starts(windows: DataFrame, period_sec: int = PERIOD_SEC) -> DataFrame:
    """Breaching windows whose previous window does not breach."""
    return window_flags(windows, period_sec).where("starts").select("pipeline", "window_start", "window_end")


def alarm_ends(windows: DataFrame, period_sec: int = PERIOD_SEC) -> DataFrame:
    """Breaching windows whose next window does not breach."""
    return window_flags(windows, period_sec).where("ends").select("pipeline", "window_start", "window_end")


def transitions(windows: DataFrame, period_sec: int = PERIOD_SEC) -> DataFrame:
    """Every change of alarm state: ALARM at an episode's start, OK at its end."""
    flags = window_flags(windows, period_sec)
    changes = F.explode(
        F.array(
            F.when(F.col("starts"), F.struct(F.col("window_start").alias("changed_at"), F.lit("ALARM").alias("state"))),
            F.when(F.col("ends"), F.struct(F.col("window_end").alias("changed_at"), F.lit("OK").alias("state"))),
        )
    )
    return flags.select("pipeline", changes.alias("c")).where(F.col("c").isNotNull()).select("pipeline", "c.changed_at", "c.state")


def alarm_time_by_day(windows: DataFrame, period_sec: int = PERIOD_SEC) -> DataFrame:
    """Per pipeline and UTC day of window start: breaching windows and alarms raised."""
    return window_flags(windows, period_sec).groupBy("pipeline", utc_date("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("breaching_windows"),
        F.count_if(F.col("starts")).alias("alarms"),
    )


def episodes(events: DataFrame, period_sec: int = PERIOD_SEC, threshold: int = THRESHOLD) -> DataFrame:
    """One row per failure episode (maximal run of consecutive breaching windows).

    Columns: pipeline, alarm_at (start of the first window), ok_at (end of the
    last), failed_executions (distinct execution_id among its failures) and
    execution_names (their distinct names, sorted). Breaching windows are tagged
    with their episode's start by a running maximum over the pipeline's
    breaching windows. Only their times take part in that, so the rows ordered
    in one task are bounded by the length of the period, not by the number of
    failures. The failures then join their window.
    """
    windows = window_flags(failure_windows(events, period_sec, threshold), period_sec)
    run = Window.partitionBy("pipeline").orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = windows.select(
        "pipeline", "window_start", "window_end", F.max(F.when(F.col("starts"), F.col("window_start"))).over(run).alias("alarm_at")
    )
    # Copies of an event name the same execution, so they need not be removed here.
    failed = events.where(F.col("step").isNull() & (F.col("status") == "FAILED")).select(
        "pipeline", F.window("event_ts", f"{period_sec} seconds")["start"].alias("window_start"), "execution_id", "execution_name"
    ).distinct()
    return failed.join(tagged, ["pipeline", "window_start"]).groupBy("pipeline", "alarm_at").agg(
        F.max("window_end").alias("ok_at"),
        F.count_distinct("execution_id").alias("failed_executions"),
        F.array_sort(F.collect_set("execution_name")).alias("execution_names"),
    )
