"""Streaming jobs stopped after part of the input and restarted equal the batch results."""

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import monitor, runs
from cohortflow.plans.refresh import curate
from cohortflow.sources import tables
from cohortflow.streaming import jobs
from cohortflow.streaming.changelog import write_batch
from tests.compare import same


def _halves(df, column):
    cut = df.agg(F.percentile_approx(F.unix_micros(column), 0.5)).first()[0]
    return df.where(F.unix_micros(column) <= cut), df.where(F.unix_micros(column) > cut)


def _equal(a, b):
    # Compared as collected multisets: exceptAll over a windowed aggregate hits an optimizer error.
    assert a.columns == b.columns
    diff = same([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert diff is None, diff


def _run_twice(run, scratch, first, second):
    first.coalesce(1).write.parquet(f"{scratch}/landing/part=1")
    run(f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt")
    second.coalesce(1).write.parquet(f"{scratch}/landing/part=2")
    second.coalesce(1).write.parquet(f"{scratch}/landing/part=3")  # the same file delivered twice
    run(f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt")


@pytest.fixture
def events(spark, small_dir):
    return tables.run_events(spark, small_dir)


def test_failure_windows_restart(spark, scratch, events):
    early, late = _halves(events, "ingested_at")
    _run_twice(lambda s, o, c: jobs.failure_windows(spark, s, o, c), scratch, early, late)
    got = jobs.current_windows(spark, f"{scratch}/out")
    _equal(got, monitor.failure_windows(events))


def test_alarm_transitions_restart_corrects_for_late_failures(spark, scratch, events):
    # Every third failure arrives a day after everything else: late by event time, in arrival order.
    last = events.agg(F.max("ingested_at")).first()[0]
    failures = events.where("step IS NULL AND status = 'FAILED'")
    held = failures.where(F.col("event_id") % 3 == 0).withColumn(
        "ingested_at", F.lit(last) + F.expr("INTERVAL 1 DAY")
    )
    rest = events.join(held.select("event_id"), "event_id", "left_anti")
    _run_twice(lambda s, o, c: jobs.alarm_transitions(spark, s, o, c), scratch, rest, held)
    got = jobs.current_transitions(spark, f"{scratch}/out")
    early = monitor.transitions(monitor.failure_windows(rest))
    _equal(got, monitor.transitions(monitor.failure_windows(events)))
    assert early.count() != got.count()


def test_cohort_append_restart(spark, scratch, small_dir):
    raw, lookup = tables.assessments(spark, small_dir), tables.degrees(spark, small_dir)
    early, late = _halves(raw, "loaded_at")
    early.coalesce(1).write.parquet(f"{scratch}/landing/part=1")
    jobs.cohort_append(spark, f"{scratch}/landing", lookup, f"{scratch}/out", f"{scratch}/ckpt")
    late.coalesce(1).write.parquet(f"{scratch}/landing/part=2")
    jobs.cohort_append(spark, f"{scratch}/landing", lookup, f"{scratch}/out", f"{scratch}/ckpt")
    jobs.cohort_append(spark, f"{scratch}/landing", lookup, f"{scratch}/out", f"{scratch}/ckpt")
    _equal(spark.read.parquet(f"{scratch}/out"), curate(raw, lookup))


def test_older_events_may_land_last(spark, scratch, events):
    early, late = _halves(events, "ingested_at")
    for name, run in (("windows", jobs.failure_windows), ("alarms", jobs.alarm_transitions), ("runs", jobs.run_outcomes)):
        _run_twice(lambda s, o, c: run(spark, s, o, c), f"{scratch}/{name}", late, early)
    _equal(jobs.current_windows(spark, f"{scratch}/windows/out"), monitor.failure_windows(events))
    _equal(jobs.current_transitions(spark, f"{scratch}/alarms/out"), monitor.transitions(monitor.failure_windows(events)))
    _equal(jobs.current_outcomes(spark, f"{scratch}/runs/out"), runs.run_outcomes(events))


def test_no_transitions_before_the_first_failure(spark, scratch, events):
    quiet = events.where("status <> 'FAILED'")
    _run_twice(lambda s, o, c: jobs.alarm_transitions(spark, s, o, c), scratch, quiet, quiet)
    assert jobs.current_transitions(spark, f"{scratch}/out").count() == 0


def test_pipelines_named_by_numbers_keep_their_names(spark, tmp_path):
    rows = spark.range(2).select(
        F.lit("001").alias("pipeline"), F.timestamp_seconds(300 * F.col("id")).alias("window_start"),
        F.timestamp_seconds(300 * F.col("id") + 300).alias("window_end"), (F.col("id") + 1).alias("failures"), F.lit(True).alias("breaching"))
    write_batch(rows.where("failures = 1"), f"{tmp_path}/windows", 0, ["pipeline"])
    write_batch(rows, f"{tmp_path}/windows", 1, ["pipeline"])
    found = jobs.current_windows(spark, str(tmp_path), F.col("pipeline") == "001").collect()
    assert sorted((r["pipeline"], r["failures"]) for r in found) == [("001", 1), ("001", 2)]
