"""Summaries of refresh executions from their state-change events.

Each execution has execution-level events (``step`` NULL) and step events
(``transform``, ``publish``) with an attempt number. Copies of an event share
an ``event_id`` and are dropped once. Executions have a handful of events, so
grouping by execution is evenly spread; "latest" values are maxima of
(event_ts, value) structs, which aggregate partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.expressions import seconds_between, utc_date
from cohortflow.operators.audit import strip

TERMINAL = ["SUCCEEDED", "FAILED", "ABORTED"]
FINISHED = ["SUCCEEDED", "FAILED", "TIMED_OUT"]
STEP_FAILED = ["FAILED", "TIMED_OUT"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id; copies are identical rows.

    Only counts of events need it. Minimums, maximums and distinct counts are the same with copies.
    """
    return events.dropDuplicates(["event_id"])


def latest(value: Column, when: Column) -> Column:
    """The struct (event_ts, value) of the latest event satisfying ``when``."""
    return F.max(F.when(when, F.struct(F.col("event_ts").alias("ts"), value.alias("v"))))


def is_terminal() -> Column:
    return F.col("step").isNull() & F.col("status").isin(TERMINAL)


def run_outcomes(events: DataFrame) -> DataFrame:
    """One row per execution: names, start, end, outcome, attempts per step and last error."""
    agg = events.groupBy("execution_id").agg(
        F.max("pipeline").alias("pipeline"),
        F.max("execution_name").alias("execution_name"),
        F.max("execution_date").alias("execution_date"),
        F.min("event_ts").alias("started_at"),
        latest(F.col("status"), is_terminal()).alias("__end"),
        F.max(F.when(F.col("step") == "transform", F.col("attempt"))).alias("__t"),
        F.max(F.when(F.col("step") == "publish", F.col("attempt"))).alias("__p"),
        latest(F.col("error"), F.col("error").isNotNull()).alias("__err"),
    )
    return agg.select(
        "execution_id",
        "pipeline",
        "execution_name",
        "execution_date",
        "started_at",
        F.col("__end.ts").alias("ended_at"),
        F.col("__end.v").alias("outcome"),
        F.coalesce(F.col("__t"), F.lit(0)).cast("int").alias("transform_attempts"),
        F.coalesce(F.col("__p"), F.lit(0)).cast("int").alias("publish_attempts"),
        F.col("__err.v").alias("last_error"),
    )


def step_attempts(events: DataFrame) -> DataFrame:
    """Per execution, step and attempt: pipeline and duration from STARTED to the finishing event."""
    steps = events.where(F.col("step").isNotNull())
    agg = steps.groupBy("execution_id", "step", "attempt").agg(
        F.max("pipeline").alias("pipeline"),
        F.min(F.when(F.col("status") == "STARTED", F.col("event_ts"))).alias("started"),
        F.min(F.when(F.col("status").isin(FINISHED), F.col("event_ts"))).alias("finished"),
    )
    return agg.where(F.col("started").isNotNull() & F.col("finished").isNotNull()).withColumn(
        "duration_sec", seconds_between(F.col("finished"), F.col("started"))
    )


DAY_US = 86_400_000_000


def concurrent_runs(events: DataFrame, allowed: int = 1) -> DataFrame:
    """Per pipeline, step and UTC day: how many attempts ran at once, when first, and seconds with more than ``allowed``.

    An attempt runs from its start up to, not including, its end, and counts on every day it touches. Starts
    and ends of one instant are summed first, so attempts that only touch do not overlap. A running total over
    the instants of a day then gives the number at work after each; a task orders one day of one pipeline and step.
    """
    start, end = F.unix_micros("started"), F.unix_micros("finished")
    attempts = step_attempts(events.where("attempt is not null and execution_id is not null")).where("finished > started")
    first, last = F.floor(start / DAY_US), F.floor((end - 1) / DAY_US)
    days = attempts.select("pipeline", "step", start.alias("start"), end.alias("end"), F.explode(F.sequence(first, last)).alias("day"))
    midnight = F.col("day") * DAY_US
    ends = F.array(F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change")),
                   F.struct(F.least("end", midnight + DAY_US).alias("at"), F.lit(-1).alias("change")))
    changes = days.select("pipeline", "step", "day", F.inline(ends)).groupBy("pipeline", "step", "day", "at").agg(F.sum("change").alias("change"))
    in_day = Window.partitionBy("pipeline", "step", "day").orderBy("at")
    running = changes.select(
        "pipeline", "step", "day", "at", F.sum("change").over(in_day).alias("running"), F.lead("at").over(in_day).alias("until"))
    most = F.max(F.struct(F.col("running"), (-F.col("at")).alias("earliest")))
    over = F.coalesce(F.sum(F.when(F.col("running") > allowed, F.col("until") - F.col("at"))), F.lit(0)) / 1_000_000
    return running.groupBy("pipeline", "step", "day").agg(most.alias("most"), over.alias("over_limit_sec")).select(
        "pipeline", "step", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("most.running").alias("peak"),
        F.timestamp_micros(-F.col("most.earliest")).alias("peak_at"), "over_limit_sec")


def duration_stats(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pipeline and step: exact attempt count and approximate p50 and p95 durations."""
    q = F.percentile_approx("duration_sec", [0.5, 0.95], accuracy)
    return (
        step_attempts(events)
        .groupBy("pipeline", "step")
        .agg(F.count(F.lit(1)).alias("attempts"), q.alias("__q"))
        .select("pipeline", "step", "attempts", F.col("__q")[0].alias("p50_sec"), F.col("__q")[1].alias("p95_sec"))
    )


def error_class(error: Column) -> Column:
    """Text before the first colon, white space stripped; 'unknown' for NULL."""
    return F.when(error.isNull(), F.lit("unknown")).otherwise(strip(F.substring_index(error, ":", 1)))


def error_classes(events: DataFrame) -> DataFrame:
    """Failed step attempts per pipeline, UTC month and error class."""
    failed = distinct_events(events.where(F.col("step").isNotNull() & F.col("status").isin(STEP_FAILED)))
    month = F.trunc(utc_date("event_ts"), "month")
    return failed.groupBy("pipeline", month.alias("month"), error_class(F.col("error")).alias("error_class")).agg(
        F.count(F.lit(1)).alias("failures")
    )


def retry_effectiveness(events: DataFrame) -> DataFrame:
    """Per pipeline and step: failed first attempts, retries, recoveries and the recovery rate."""
    steps = events.where(F.col("step").isNotNull())
    per = steps.groupBy("execution_id", "step").agg(
        F.max("pipeline").alias("pipeline"),
        F.max((F.col("attempt") == 1) & F.col("status").isin(STEP_FAILED)).alias("first_failed"),
        F.max(F.col("attempt") == 2).alias("retried"),
        F.max((F.col("attempt") == 2) & (F.col("status") == "SUCCEEDED")).alias("recovered"),
    )
    out = per.groupBy("pipeline", "step").agg(
        F.count_if(F.col("first_failed")).alias("first_failures"),
        F.count_if(F.col("retried")).alias("retried"),
        F.count_if(F.col("recovered")).alias("recovered"),
    )
    rate = F.when(F.col("retried") > 0, F.col("recovered") / F.col("retried"))
    return out.withColumn("recovery_rate", rate.cast("double"))


def execution_outcomes(events: DataFrame) -> DataFrame:
    """Per execution: pipeline, execution_date, first event, outcome and its time."""
    agg = events.groupBy("execution_id").agg(
        F.max("pipeline").alias("pipeline"),
        F.max("execution_date").alias("execution_date"),
        F.max("request_id").alias("request_id"),
        F.min("event_ts").alias("started_at"),
        latest(F.col("status"), is_terminal()).alias("__end"),
        F.max(F.col("step").isNull() & (F.col("status") == "SUCCEEDED")).alias("any_success"),
    )
    return agg.select(
        "execution_id",
        "pipeline",
        "execution_date",
        "request_id",
        "started_at",
        "any_success",
        F.col("__end.ts").alias("ended_at"),
        F.col("__end.v").alias("outcome"),
    )


def failed_backlog(events: DataFrame) -> DataFrame:
    """Pipeline and execution-date pairs with a failed or aborted run and no successful one."""
    ex = execution_outcomes(events)
    bad = F.col("outcome").isin("FAILED", "ABORTED")
    return (
        ex.groupBy("pipeline", "execution_date")
        .agg(
            F.count_if(bad).alias("failed_executions"),
            F.count_if(F.col("outcome") == "SUCCEEDED").alias("__ok"),
            F.max(F.when(bad, F.col("ended_at"))).alias("last_failed_at"),
        )
        .where((F.col("failed_executions") > 0) & (F.col("__ok") == 0))
        .drop("__ok")
    )


def publish_mismatches(events: DataFrame) -> DataFrame:
    """Executions whose published row count differs from the transform step's count."""
    ok = F.col("status") == "SUCCEEDED"
    has = F.col("records").isNotNull()
    agg = events.groupBy("execution_id").agg(
        F.max("pipeline").alias("pipeline"),
        latest(F.col("records"), (F.col("step") == "transform") & ok & has).alias("__t"),
        latest(F.col("records"), (F.col("step") == "publish") & ok & has).alias("__p"),
    )
    return agg.select(
        "execution_id",
        "pipeline",
        F.col("__t.v").alias("transform_records"),
        F.col("__p.v").alias("publish_records"),
        (F.col("__p.v") - F.col("__t.v")).alias("difference"),
    ).where(F.col("transform_records") != F.col("publish_records"))


def daily_summary(events: DataFrame) -> DataFrame:
    """Executions per pipeline and UTC day of first event, by final outcome."""
    ex = execution_outcomes(events)
    o = F.col("outcome")
    return ex.groupBy("pipeline", utc_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_if(o == "SUCCEEDED").alias("succeeded"),
        F.count_if(o == "FAILED").alias("failed"),
        F.count_if(o == "ABORTED").alias("aborted"),
        F.count_if(o.isNull()).alias("unfinished"),
    )


def request_fulfilment(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Per distinct request: executions started, delay to the first event and the outcome."""
    reqs = requests.dropDuplicates(["request_id"]).select("request_id", "pipeline", "trigger", "received_at")
    ev = events.where(F.col("request_id").isNotNull())
    bad = F.col("step").isNull() & F.col("status").isin("FAILED", "ABORTED")
    per = ev.groupBy("request_id").agg(
        F.countDistinct("execution_id").alias("executions"),
        F.min("event_ts").alias("first_event_at"),
        F.max(F.col("step").isNull() & (F.col("status") == "SUCCEEDED")).alias("__ok"),
        latest(F.col("status"), bad).alias("__bad"),
    )
    joined = reqs.join(per, "request_id", "left")
    outcome = F.when(F.col("__ok"), F.lit("SUCCEEDED")).otherwise(F.col("__bad.v"))
    return joined.select(
        "request_id",
        "pipeline",
        "trigger",
        F.coalesce(F.col("executions"), F.lit(0)).cast("bigint").alias("executions"),
        "first_event_at",
        seconds_between(F.col("first_event_at"), F.col("received_at")).alias("start_delay_sec"),
        outcome.alias("outcome"),
    )


def missing_days(events: DataFrame, start, end) -> DataFrame:
    """Per pipeline, the days of [start, end] without a successful run for that execution date.

    Each pipeline's calendar is generated by exploding a date sequence, then
    left-joined on (pipeline, date text) to the per-date execution summary.
    """
    ex = execution_outcomes(events)
    per_date = ex.groupBy("pipeline", "execution_date").agg(
        F.count(F.lit(1)).alias("__n"), F.max("any_success").alias("__ok")
    )
    pipelines = events.select("pipeline").distinct()
    grid = pipelines.select(
        "pipeline", F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("missing_date")
    ).withColumn("execution_date", F.col("missing_date").cast("string"))
    joined = grid.join(per_date, ["pipeline", "execution_date"], "left")
    return joined.where(~F.coalesce(F.col("__ok"), F.lit(False))).select(
        "pipeline", "missing_date", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("executions")
    )
