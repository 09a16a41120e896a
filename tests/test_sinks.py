"""Landing CSV, dated snapshots, the published table, incremental runs and streams."""

import datetime as dt
import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from cohortflow.functions.params import DEFAULT_COHORT
from cohortflow.plans import incremental
from cohortflow.plans.refresh import curate, curate_snapshot, daily_refresh, publish_snapshot
from cohortflow.plans.refresh_reports import workspace
from cohortflow.operators.quality import DataQualityError, EmptyCohortError
from cohortflow.sources import catalog, tables
from cohortflow.sources.catalog import SchemaMismatchError
from cohortflow.sources.csv import WRITE_OPTIONS, read_csv
from cohortflow.sources.dated import SnapshotMissingError, read_dated, write_dated
from cohortflow.streaming import jobs

NAN = float("nan")


def test_csv_round_trip_keeps_text_null_empty_and_nan(spark, scratch):
    # Made-up proctor notes with commas, quotes, line breaks, accents and spaces.
    rows = [
        (1, None, 1.5, dt.datetime(2025, 1, 2, 3, 4, 5, 678901)),
        (2, "", NAN, dt.datetime(2025, 1, 2, 3, 4, 5)),
        (3, '  Élodie said "fine", then\nleft  ', None, None),
        (3, '  Élodie said "fine", then\nleft  ', None, None),
    ]
    df = spark.createDataFrame(rows, "record_id BIGINT, notes STRING, age DOUBLE, taken_at TIMESTAMP")
    df.coalesce(1).write.options(**WRITE_OPTIONS).csv(f"{scratch}/landing")
    back = read_csv(spark, f"{scratch}/landing", schema="record_id BIGINT, notes STRING, age DOUBLE, taken_at TIMESTAMP")
    got = sorted((tuple(r) for r in back.collect()), key=lambda r: r[0])
    assert got[0][1] is None and got[1][1] == "" and math.isnan(got[1][2])
    assert got[2][1] == '  Élodie said "fine", then\nleft  ' and got[2] == got[3]
    assert got[0][3] == rows[0][3]


def test_dated_write_replaces_one_day_only(spark, scratch, small_dir):
    facts, lookup = tables.assessments(spark, small_dir), tables.degrees(spark, small_dir)
    curate_snapshot(facts, lookup, scratch, "2026-01-15", DEFAULT_COHORT)
    curate_snapshot(facts, lookup, scratch, "2026-01-16", DEFAULT_COHORT.replace(gender="m"))
    curate_snapshot(facts, lookup, scratch, "2026-01-15", DEFAULT_COHORT.replace(country="CA"))
    assert os.path.isdir(f"{scratch}/year=2026/month=01/day=15")
    day15 = read_dated(spark, scratch, "2026-01-15")
    assert {tuple(r) for r in day15.select("gender", "country").distinct().collect()} == {("Female", "CA")}
    assert {tuple(r) for r in read_dated(spark, scratch, "2026-01-16").select("gender").distinct().collect()} == {("Male",)}
    assert "year" not in day15.columns and day15.columns[-1] == "description"
    with pytest.raises(SnapshotMissingError):
        read_dated(spark, scratch, "2026-01-17")


def test_write_dated_rejects_date_columns_and_bad_dates(spark, scratch):
    df = spark.createDataFrame([(1, "2026")], "a INT, year STRING")
    with pytest.raises(ValueError):
        write_dated(df, scratch, "2026-01-15")
    with pytest.raises(ValueError):
        write_dated(df.drop("year"), scratch, "2026-1-5")


def test_failed_gate_writes_nothing(spark, scratch, small_dir):
    facts, lookup = tables.assessments(spark, small_dir), tables.degrees(spark, small_dir)
    with pytest.raises(EmptyCohortError):
        curate_snapshot(facts, lookup, scratch, "2026-01-15", DEFAULT_COHORT.replace(country="ZZ"))
    # NaN ages only: the age floor fails on a NaN minimum.
    nan_age = facts.withColumn("age", F.lit(NAN))
    with pytest.raises(DataQualityError):
        curate_snapshot(nan_age, lookup, scratch, "2026-01-15", DEFAULT_COHORT)
    assert not glob.glob(f"{scratch}/year=*")


def test_publish_matches_by_name_and_keeps_rows_on_mismatch(spark, small_dir):
    ws = workspace(spark, "test-publish")
    facts, lookup = tables.assessments(spark, small_dir), tables.degrees(spark, small_dir)
    daily_refresh(spark, facts, lookup, ws.curated, ws.table, ws.location, "2026-01-15", DEFAULT_COHORT)
    before = sorted(tuple(r) for r in spark.table(ws.table).select("record_id", "gender").collect())
    males = curate(facts, lookup, DEFAULT_COHORT.replace(gender="m"))
    with pytest.raises(SchemaMismatchError):
        catalog.refresh_table(spark, males.drop("notes"), ws.table)
    with pytest.raises(SchemaMismatchError):
        catalog.refresh_table(spark, males.withColumn("extra", F.lit(1)), ws.table)
    assert sorted(tuple(r) for r in spark.table(ws.table).select("record_id", "gender").collect()) == before
    catalog.refresh_table(spark, males.select(*reversed(males.columns)), ws.table)
    got = spark.table(ws.table)
    assert got.columns == males.columns
    assert got.exceptAll(males).count() == 0 and males.exceptAll(got).count() == 0
    with pytest.raises(SnapshotMissingError):
        publish_snapshot(spark, ws.curated, "2020-01-01", ws.table, ws.location)


def test_rerun_is_idempotent(spark, small_dir):
    ws = workspace(spark, "test-rerun")
    facts, lookup = tables.assessments(spark, small_dir), tables.degrees(spark, small_dir)
    first = daily_refresh(spark, facts, lookup, ws.curated, ws.table, ws.location, "2026-01-15")
    second = daily_refresh(spark, facts, lookup, ws.curated, ws.table, ws.location, "2026-01-15")
    assert first.published_rows == second.published_rows == spark.table(ws.table).count()
    assert read_dated(spark, ws.curated, "2026-01-15").count() == first.curated_rows


def test_incremental_restart_neither_loses_nor_repeats(spark, scratch, small_dir):
    facts, lookup = tables.assessments(spark, small_dir), tables.degrees(spark, small_dir)
    incremental.incremental_curate(spark, facts, lookup, scratch, "2025-09-01T00:00:00Z")
    mark = incremental.current_mark(spark, scratch)
    # A run that stopped after writing its increment but before committing its mark.
    partial = facts.where(F.unix_micros("loaded_at") > F.lit(mark)).limit(3)
    curate(partial, lookup).write.mode("overwrite").parquet(f"{scratch}/increments/after={mark}")
    incremental.incremental_curate(spark, facts, lookup, scratch, "2026-03-01T00:00:00Z")
    incremental.incremental_curate(spark, facts, lookup, scratch)
    assert incremental.incremental_curate(spark, facts, lookup, scratch) == 0
    got = incremental.read_increments(spark, scratch)
    want = curate(facts, lookup)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streaming_restart_resumes_without_duplicates(spark, scratch, small_dir):
    events = tables.run_events(spark, small_dir)
    cut = events.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    early = events.where(F.unix_micros("ingested_at") <= cut)
    late = events.where(F.unix_micros("ingested_at") > cut)
    early.coalesce(1).write.parquet(f"{scratch}/landing/part=1")
    jobs.run_outcomes(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt")
    late.coalesce(1).write.parquet(f"{scratch}/landing/part=2")
    late.coalesce(1).write.parquet(f"{scratch}/landing/part=3")  # a late file delivered twice
    jobs.run_outcomes(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt")
    from cohortflow.operators.runs import run_outcomes

    got = jobs.current_outcomes(spark, f"{scratch}/out")
    want = run_outcomes(events)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_approximate_distinct_within_five_percent(spark, small_dir):
    from cohortflow.plans.cohort_reports import approx_distinct_respondents

    raw = tables.assessments(spark, small_dir)
    exact = {r.country: r.n for r in raw.groupBy("country").agg(F.countDistinct("respondent_id").alias("n")).collect()}
    for r in approx_distinct_respondents(spark, small_dir).collect():
        assert abs(r.distinct_respondents - exact[r.country]) <= 0.05 * max(exact[r.country], 1) + 1e-9


def test_quantiles_within_one_percent_of_rank(spark, small_dir):
    from cohortflow.plans.cohort_reports import raw_score_quantiles

    raw = tables.assessments(spark, small_dir).where("raw_score IS NOT NULL AND NOT isnan(raw_score)")
    values = {}
    for r in raw.select("country", "raw_score").collect():
        values.setdefault(r.country, []).append(r.raw_score)
    for r in raw_score_quantiles(spark, small_dir).collect():
        xs = sorted(values[r.country])
        n = len(xs)
        assert r.scores == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert any(abs(k - rank) <= max(0.01 * n, 0) + 1e-9 for k in ranks), (r.country, q, got)


def test_create_stores_location_and_properties_and_leaves_existing_tables(spark):
    ws = workspace(spark, "test-create")
    df = spark.createDataFrame([(1, "a", {"k": 1.5}, [1, 2])], "id BIGINT, Name STRING, m MAP<STRING, DOUBLE>, xs ARRAY<INT>")
    assert catalog.ensure_table(spark, ws.table, df.schema, ws.location, properties={"team": "cohort's team"})
    assert catalog.table_location(spark, ws.table).rstrip("/").endswith(ws.location.rstrip("/").split(":")[-1])
    props = {r.key: r.value for r in catalog.table_properties(spark, ws.table).collect()}
    assert props.get("team") == "cohort's team"
    other = df.select("xs", "id").withColumn("extra", F.lit(1))
    assert not catalog.ensure_table(spark, ws.table, other.schema, ws.location)
    cols = [(r.column_name, r.data_type) for r in catalog.table_columns(spark, ws.table).collect()]
    assert cols == [("id", "bigint"), ("Name", "string"), ("m", "map<string,double>"), ("xs", "array<int>")]


def test_optional_lookup_coverage_fails_before_writing(spark, scratch, small_dir):
    facts, lookup = tables.assessments(spark, small_dir), tables.degrees(spark, small_dir)
    only_phd = lookup.where("education_level = 7")
    with pytest.raises(DataQualityError, match="description"):
        curate_snapshot(facts, only_phd, scratch, "2026-01-15", DEFAULT_COHORT, require_lookup_coverage=True)
    assert not glob.glob(f"{scratch}/year=*")
    result = curate_snapshot(facts, only_phd, scratch, "2026-01-15", DEFAULT_COHORT)
    assert read_dated(spark, scratch, "2026-01-15").where("description IS NULL").count() > 0
    assert result.curated_rows == result.joined_rows
