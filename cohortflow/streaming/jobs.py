"""Streaming jobs over landing folders of Parquet files.

``failure_windows``, ``alarm_transitions`` and ``run_outcomes`` read run
events; ``cohort_append`` and ``raw_dedup`` read raw results. The event-time
aggregations keep no watermark, so an event still updates its window or
execution however late it arrives and in whatever order files land. Failures
are counted, so their event_ids are kept to drop copies; that state grows with
the number of failures. An execution's summary is the same with copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.params import DEFAULT_COHORT, Cohort
from cohortflow.operators import monitor
from cohortflow.operators.dedup import latest_per_key
from cohortflow.operators.runs import is_terminal, latest
from cohortflow.plans.refresh import curate
from cohortflow.sources.ranged import create_ranged, read_ranged, update_ranged
from cohortflow.sources.tables import ASSESSMENTS_DDL, ddl_columns
from cohortflow.streaming.changelog import changelog_sink, read_current, run_available, write_batch

RUN_EVENTS_DDL = (
    "event_id BIGINT, event_ts TIMESTAMP, ingested_at TIMESTAMP, execution_id BIGINT, execution_name STRING, "
    "pipeline STRING, request_id BIGINT, execution_date STRING, step STRING, attempt INT, status STRING, "
    "error STRING, records BIGINT"
)


WINDOWS_DDL = "pipeline STRING, window_start TIMESTAMP, window_end TIMESTAMP, failures BIGINT, breaching BOOLEAN"


def landing_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A folder of Parquet files read as a stream, oldest files first.

    Only the declared columns are kept: a landing folder split into
    ``key=value`` subfolders would otherwise add those keys as columns.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return stream.select(*ddl_columns(schema))


def _window_counts(events: DataFrame, period_sec: int) -> DataFrame:
    failures = events.where(F.col("step").isNull() & (F.col("status") == "FAILED"))
    w = F.window("event_ts", f"{period_sec} seconds")
    counted = failures.dropDuplicates(["event_id"]).groupBy("pipeline", w.alias("w")).agg(F.count(F.lit(1)).alias("failures"))
    return counted.select(
        "pipeline",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "failures",
        (F.col("failures") >= monitor.THRESHOLD).alias("breaching"),
    )


def failure_windows(
    spark: SparkSession, source: str, out: str, checkpoint: str, period_sec: int = monitor.PERIOD_SEC, files_per_batch: int = 1
):
    """Keep per-pipeline failure counts per window up to date; process what is available now."""
    counts = _window_counts(landing_stream(spark, source, RUN_EVENTS_DDL, files_per_batch), period_sec)
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        changelog_sink(f"{out}/windows")
    )
    return run_available(writer)


def current_windows(spark: SparkSession, out: str, where=None) -> DataFrame:
    """Current failure count of every window (the latest update per pipeline and window)."""
    return read_current(spark, f"{out}/windows", ["pipeline", "window_start"], where, WINDOWS_DDL)


def alarm_transitions(
    spark: SparkSession, source: str, out: str, checkpoint: str, period_sec: int = monitor.PERIOD_SEC, files_per_batch: int = 1
):
    """Maintain the failure windows and re-derive the alarm changes of every pipeline a batch touched.

    The transitions of a pipeline depend only on its set of breaching
    windows, so after each micro-batch the pipelines it touched get their
    transitions recomputed from the current windows; a late failure thereby
    corrects earlier changes. The window changelog is partitioned by
    pipeline, so only the touched pipelines' folders are read. The list of
    touched pipelines is collected; it holds at most one name per pipeline.
    """
    counts = _window_counts(landing_stream(spark, source, RUN_EVENTS_DDL, files_per_batch), period_sec)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch, f"{out}/windows", batch_id, ["pipeline"])
            touched = [r["pipeline"] for r in batch.select("pipeline").distinct().collect()]
        finally:
            batch.unpersist()
        if touched:
            windows = current_windows(spark, out, F.col("pipeline").isin(touched))
            write_batch(monitor.transitions(windows, period_sec), f"{out}/transitions", batch_id)
        write_batch(spark.createDataFrame([(p,) for p in touched], "pipeline STRING"), f"{out}/touched", batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return run_available(writer)


def current_transitions(spark: SparkSession, out: str) -> DataFrame:
    """For each pipeline, the transitions written by the last batch that touched it.

    A batch that touched no pipeline writes no transitions, so before the first
    failure there are none.
    """
    touched = spark.read.parquet(f"{out}/touched")
    last = touched.groupBy("pipeline").agg(F.max("batch").alias("batch"))
    if last.isEmpty():
        return monitor.transitions(spark.createDataFrame([], WINDOWS_DDL), monitor.PERIOD_SEC)
    changes = spark.read.parquet(f"{out}/transitions")
    return changes.join(last, ["pipeline", "batch"]).drop("batch")


def run_outcomes(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 1):
    """Keep each execution's summary up to date as its events arrive."""
    events = landing_stream(spark, source, RUN_EVENTS_DDL, files_per_batch)
    agg = events.groupBy("execution_id").agg(
        F.max("pipeline").alias("pipeline"),
        F.max("execution_name").alias("execution_name"),
        F.max("execution_date").alias("execution_date"),
        F.min("event_ts").alias("started_at"),
        latest(F.col("status"), is_terminal()).alias("end"),
        F.max(F.when(F.col("step") == "transform", F.col("attempt"))).alias("t"),
        F.max(F.when(F.col("step") == "publish", F.col("attempt"))).alias("p"),
        latest(F.col("error"), F.col("error").isNotNull()).alias("err"),
    )
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        changelog_sink(f"{out}/executions")
    )
    return run_available(writer)


def current_outcomes(spark: SparkSession, out: str) -> DataFrame:
    cur = read_current(spark, f"{out}/executions", ["execution_id"])
    return cur.select(
        "execution_id",
        "pipeline",
        "execution_name",
        "execution_date",
        "started_at",
        F.col("end.ts").alias("ended_at"),
        F.col("end.v").alias("outcome"),
        F.coalesce(F.col("t"), F.lit(0)).cast("int").alias("transform_attempts"),
        F.coalesce(F.col("p"), F.lit(0)).cast("int").alias("publish_attempts"),
        F.col("err.v").alias("last_error"),
    )


def cohort_append(
    spark: SparkSession,
    source: str,
    lookup: DataFrame,
    out: str,
    checkpoint: str,
    cohort: Cohort = DEFAULT_COHORT,
    files_per_batch: int = 1,
):
    """Append newly landed raw rows of the cohort, relabelled and enriched, to a Parquet folder.

    The file sink records committed files in its own log, so readers of
    ``out`` never see files of an unfinished batch, and a restart neither
    loses nor repeats rows.
    """
    curated = curate(landing_stream(spark, source, ASSESSMENTS_DDL, files_per_batch), lookup, cohort)
    writer = curated.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option(
        "path", out
    )
    return run_available(writer)


def raw_dedup(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 1):
    """Keep the current version of every record: the delivery with the greatest loaded_at.

    Each micro-batch is merged into the table of current versions, which
    rewrites only the ranges of record ids that the batch touches. A repeated
    delivery or a replayed batch gives the same table, and the stream itself
    keeps no state.
    """
    table = f"{out}/records"
    raw = landing_stream(spark, source, ASSESSMENTS_DDL, files_per_batch)
    create_ranged(spark, table, raw.schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        update_ranged(batch.sparkSession, table, "record_id", batch, lambda rows: latest_per_key(rows.unionByName(batch)))

    return run_available(raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge))


def current_records(spark: SparkSession, out: str) -> DataFrame:
    return read_ranged(spark, f"{out}/records")
