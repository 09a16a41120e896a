"""SQL reports read their tables by name, store their rows, and cannot change anything."""

import os

import pytest

from cohortflow.plans.sql_reports import REPORTS, report_path, run_sql_reports


@pytest.fixture
def sources(spark):
    return {"raw": spark.createDataFrame([(1, "a{b}"), (2, None)], "id INT, note STRING")}


def test_outcomes_and_stored_rows(spark, scratch, sources):
    spark.sql("CREATE OR REPLACE TEMP VIEW kept AS SELECT 1 AS x")
    reports = [
        ("with braces", "SELECT id FROM raw WHERE note LIKE '%{b}%';"),
        ("../own name", "WITH a AS (SELECT id FROM raw) SELECT id, id, NULL AS nothing FROM a -- two alike"),
        ("drop", "DROP VIEW kept"),
        ("insert", "INSERT INTO raw VALUES (3, 'c')"),
        ("overwrite", f"INSERT OVERWRITE DIRECTORY '{scratch}/stolen' USING parquet SELECT * FROM raw"),
        ("two", "SELECT 1; DROP VIEW kept"),
        ("typo", "SELEC id FROM raw"),
        ("late", "SELECT raise_error('stops while it runs') FROM raw"),
        ("last", "SELECT * FROM raw WHERE id > 5"),
    ]
    rows = {r.report: r for r in run_sql_reports(spark, reports, sources, scratch).collect()}
    assert [rows[name].position for name, _ in reports] == list(range(1, 10))
    assert {name: (r.status, r.result_rows) for name, r in rows.items()} == {
        "with braces": ("done", 1), "../own name": ("done", 2), "drop": ("refused", None), "insert": ("refused", None),
        "overwrite": ("refused", None), "two": ("failed", None), "typo": ("failed", None), "late": ("failed", None), "last": ("done", 0)}
    assert "stops while it runs" in rows["late"].error and rows["last"].error is None
    stored = spark.read.parquet(report_path(scratch, "../own name"))
    assert stored.columns == ["id", "id_2", "nothing"] and sorted(map(tuple, stored.collect())) == [(1, 1, None), (2, 2, None)]
    assert spark.table("kept").count() == 1 and not spark.catalog.tableExists("raw")
    assert not os.path.exists(f"{scratch}/stolen".removeprefix("file:"))


def test_names_must_differ(spark, scratch, sources):
    with pytest.raises(ValueError):
        run_sql_reports(spark, [REPORTS[0], REPORTS[0]], sources, scratch)
