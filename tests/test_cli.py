"""The command line runs a report and a daily refresh against the session."""

import datetime as dt
import json

from cohortflow.__main__ import main
from cohortflow.plans.refresh import curate_snapshot
from cohortflow.plans.sql_reports import report_path
from cohortflow.sources import tables
from cohortflow.sources.csv import WRITE_OPTIONS


def test_report_command_writes_parquet(spark, small_dir, scratch):
    assert main(["report", "population_audit", "--raw", small_dir, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_refresh_command_publishes(spark, small_dir, scratch, capsys):
    table = "cli_tests.published_cohort"
    args = ["refresh", "--raw", small_dir, "--curated", f"{scratch}/cur", "--table", table,
            "--location", f"{scratch}/pub", "--date", "2026-01-15"]
    assert main(args) == 0
    out = capsys.readouterr().out
    assert '"published": ' in out
    assert spark.table(table).count() == spark.read.parquet(f"{scratch}/cur/year=2026/month=01/day=15").count()


def test_refresh_from_landing_csv_defaults_to_today(spark, small_dir, scratch, capsys):
    for name in ("assessments", "degrees"):
        tables.read_table(spark, small_dir, name).write.options(**WRITE_OPTIONS).csv(f"{scratch}/{name}.csv")
    published = {}
    for form, raw in (("parquet", small_dir), ("csv", scratch)):
        table = f"cli_tests.from_{form}"
        before = dt.datetime.now(dt.timezone.utc).date().isoformat()
        assert main(["refresh", "--raw", str(raw), "--format", form, "--curated", f"{scratch}/cur-{form}", "--table", table,
                     "--location", f"{scratch}/pub-{form}"]) == 0
        after = dt.datetime.now(dt.timezone.utc).date().isoformat()
        assert before <= json.loads(capsys.readouterr().out.splitlines()[-1])["execution_date"] <= after
        published[form] = sorted(map(repr, spark.table(table).select("record_id", "loaded_at", "age", "notes", "description").collect()))
    assert published["csv"] and published["csv"] == published["parquet"]


def test_stream_command_processes_the_landing_folder(spark, small_dir, scratch):
    from cohortflow.streaming import jobs

    tables.run_events(spark, small_dir).coalesce(1).write.parquet(f"{scratch}/landing")
    args = ["stream", "run-outcomes", "--source", f"{scratch}/landing", "--out", f"{scratch}/out",
            "--checkpoint", f"{scratch}/ckpt"]
    assert main(args) == 0
    assert jobs.current_outcomes(spark, f"{scratch}/out").count() == tables.run_events(spark, small_dir).select("execution_id").distinct().count()


def test_sql_command_stores_each_result(spark, small_dir, scratch, capsys):
    curate_snapshot(tables.assessments(spark, small_dir), tables.degrees(spark, small_dir), f"{scratch}/cur", "2026-01-15")
    args = ["sql", "women=SELECT count(*) AS n FROM curated WHERE gender = 'Female'", "gone=DROP TABLE raw", "--raw", small_dir,
            "--curated", f"{scratch}/cur", "--date", "2026-01-15", "--out", f"{scratch}/out"]
    assert main(args) == 0
    assert "refused" in capsys.readouterr().out
    assert spark.read.parquet(report_path(f"{scratch}/out", "women")).first().n == spark.read.parquet(f"{scratch}/cur").count()
