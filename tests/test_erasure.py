"""Erased respondents are gone from every file of every store."""

import os

import pyarrow.parquet as pq
import pytest

from cohortflow.functions.params import DEFAULT_COHORT
from cohortflow.plans import erasure
from cohortflow.plans.erasure import erase_respondents
from cohortflow.plans.refresh import daily_refresh
from cohortflow.plans.refresh_reports import workspace
from cohortflow.sources import tables
from cohortflow.sources.ranged import create_ranged, update_ranged


def rows_by_file(root):
    """The rows of every Parquet file below ``root``, hidden folders included."""
    found = {}
    for folder, _, names in os.walk(root.removeprefix("file:")):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                found[path] = pq.ParquetFile(path).read().to_pylist()
    return found


def held(files):
    """All rows with their store: version folders come and go, so files are grouped by the first folder below the root."""
    return sorted(repr(row) for rows in files.values() for row in rows)


@pytest.fixture
def stores(spark, odd_dir):
    ws = workspace(spark, "erasure-test")
    facts, lookup = tables.assessments(spark, odd_dir), tables.degrees(spark, odd_dir)
    create_ranged(spark, f"{ws.root}/raw", facts.schema, keys_per_range=5000)
    update_ranged(spark, f"{ws.root}/raw", "record_id", facts, lambda rows: rows.union(facts))
    for day, gender in (("2026-01-15", "f"), ("2026-01-16", "m")):
        daily_refresh(spark, facts, lookup, ws.curated, ws.table, ws.location, day, DEFAULT_COHORT.replace(gender=gender))
    return ws, facts


def test_no_file_holds_an_erased_respondent_and_others_stay(spark, stores):
    ws, facts = stores
    people = facts.where("site_code = 'ST0001' or respondent_id is null").select("respondent_id")
    gone = {r[0] for r in people.collect()} - {None}
    before = rows_by_file(ws.root)
    assert sum(row["respondent_id"] in gone for rows in before.values() for row in rows if "respondent_id" in row) > 100
    erase_respondents(spark, people, f"{ws.root}/raw", ws.curated, ws.table)
    after = rows_by_file(ws.root)
    assert not [row for rows in after.values() for row in rows if row.get("respondent_id") in gone]

    for store in ("raw/", "curated/"):
        rest = lambda files: held({f: [r for r in rows if r["respondent_id"] not in gone] for f, rows in files.items() if f"/{store}" in f})
        assert rest(before) == rest(after)
    published = sorted(repr(r["record_id"]) for r in spark.table(ws.table).collect())
    assert published == sorted(repr(r["record_id"]) for f, rows in after.items() if "/day=16/" in f for r in rows)

    erase_respondents(spark, people, f"{ws.root}/raw", ws.curated, ws.table)
    assert rows_by_file(ws.root).keys() == after.keys()


def test_a_day_that_loses_all_rows_is_emptied(spark, stores):
    ws, facts = stores
    erase_respondents(spark, facts.select("respondent_id"), f"{ws.root}/raw", ws.curated, ws.table)
    assert all(row["respondent_id"] is None for rows in rows_by_file(ws.root).values() for row in rows if "respondent_id" in row)


def test_spark_knows_how_few_people_are_erased(spark, monkeypatch):
    given = []
    for step in ("erase_from_raw", "erase_from_snapshots", "erase_from_published"):
        monkeypatch.setattr(erasure, step, lambda *args: given.append(args[-1]))
    people = spark.range(100_000).selectExpr("id AS respondent_id").where("respondent_id % 10000 = 0")
    erase_respondents(spark, people, "raw", "curated", "table")
    assert [p.count() for p in given] == [10, 10, 10]
    assert all(int(str(p._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 20_000 for p in given)
