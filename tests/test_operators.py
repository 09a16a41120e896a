"""Operators on small hand-built tables with boundary, case, NULL and NaN rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cohortflow.functions.params import DEFAULT_COHORT, gender_label
from cohortflow.operators import audit, monitor, quality
from cohortflow.operators.cohort import relabel, select_cohort
from cohortflow.operators.enrich import enrich
from cohortflow.sources.tables import DEGREES_DDL

NAN = float("nan")
EDGE_DDL = "record_id BIGINT, gender STRING, age DOUBLE, country STRING, education_level DOUBLE, raw_score DOUBLE"

# Boundary cases of the default cohort; the last column says whether the row is kept.
EDGE_ROWS = [
    (1, "f", 31.0, "US", 7.0, 301.0, True),
    (2, "f", 30.0, "US", 7.0, 301.0, False),
    (3, "f", 31.0, "US", 6.0, 301.0, False),
    (4, "f", 31.0, "US", 7.0, 300.0, False),
    (5, "m", 45.0, "US", 7.0, 400.0, False),
    (6, "F", 45.0, "US", 7.0, 400.0, False),
    (7, "f", 45.0, "us", 7.0, 400.0, False),
    (8, "f", None, "US", 7.0, 400.0, False),
    (9, "f", 45.0, "US", None, 400.0, False),
    (10, "f", 45.0, "US", 8.0, 400.0, True),
    (11, "f", 45.0, "US", 99.0, 400.0, True),
    (12, "f", 45.0, "US", 9.0, 400.0, True),
    (13, "f", 45.0, "US", 6.5, 400.0, True),
    (14, "f", NAN, "US", 7.0, 400.0, True),
    (15, "f", 45.0, "US", NAN, 400.0, True),
    (16, None, 45.0, "US", 7.0, 400.0, False),
    (17, "f", 45.0, None, 7.0, 400.0, False),
    (18, "f", 45.0, "US", 7.0, None, False),
    (19, " f", 45.0, "US", 7.0, 400.0, False),
]

DEGREES = [(1, "Some high school"), (6, "Master's degree"), (7, "Ph.D."), (8, "Associate's degree"), (99, "Other")]


@pytest.fixture
def edge(spark):
    return spark.createDataFrame([r[:-1] for r in EDGE_ROWS], EDGE_DDL)


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame(DEGREES, DEGREES_DDL)


def test_cohort_keeps_exactly_the_expected_rows(edge):
    kept = sorted(r.record_id for r in select_cohort(edge, DEFAULT_COHORT).collect())
    assert kept == [r[0] for r in EDGE_ROWS if r[-1]]


def test_cohort_floors_are_not_pushed_to_parquet_so_nan_rows_survive(spark, scratch):
    # pyarrow-style statistics leave NaN out of min/max; a pushed "x > 30" would skip this row group.
    import pyarrow as pa
    import pyarrow.parquet as pq

    path = f"{scratch}-nan.parquet"
    pq.write_table(pa.table({"gender": ["f"] * 3, "country": ["US"] * 3, "age": [1.0, 2.0, NAN],
                             "education_level": [7.0] * 3, "raw_score": [400.0] * 3}), path, row_group_size=3)
    rows = select_cohort(spark.read.parquet(path), DEFAULT_COHORT).collect()
    assert len(rows) == 1 and math.isnan(rows[0].age)


def test_cohort_equalities_reach_the_scan(spark, small_dir):
    from cohortflow.sources import tables

    plan = select_cohort(tables.assessments(spark, small_dir), DEFAULT_COHORT)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(gender,f)" in plan and "EqualTo(country,US)" in plan


def test_relabel_changes_only_the_exact_code(edge):
    out = {r.record_id: r.gender for r in relabel(edge, "f").collect()}
    assert out[1] == "Female" and out[6] == "F" and out[19] == " f" and out[16] is None and out[5] == "m"


@pytest.mark.parametrize("code,label", [("f", "Female"), ("m", "Male"), ("nb", "Nb"), ("NON binary", "Non binary")])
def test_gender_labels(code, label):
    assert gender_label(code) == label


def test_enrich_truncates_keeps_unmatched_and_multiplies_duplicates(spark, edge, lookup):
    dup = lookup.unionByName(spark.createDataFrame([(7, "Doctorate")], DEGREES_DDL))
    out = enrich(edge, dup).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r.record_id, []).append(r.description)
    assert sorted(by_id[1]) == ["Doctorate", "Ph.D."]
    assert by_id[13] == ["Master's degree"]
    assert by_id[12] == [None] and by_id[15] == [None] and by_id[9] == [None]
    assert len(out) == len(EDGE_ROWS) + sum(1 for r in EDGE_ROWS if r[4] == 7.0)
    assert out[0].__fields__[-1] == "description"


def test_enrich_broadcasts_a_lookup_of_known_small_size(spark, scratch, edge, lookup):
    lookup.write.parquet(scratch)
    plan = enrich(edge, spark.read.parquet(scratch))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_each_rule_counts_its_violations_on_unfiltered_rows(edge):
    report = {(r.rule, r.column_name): r for r in quality.check(edge, quality.cohort_rules(DEFAULT_COHORT)).collect()}
    for c in quality.KEY_COLUMNS:
        assert report[("not_null", c)].violations == 1
    assert report[("equals", "gender")].violations == 3
    assert report[("equals", "country")].violations == 1
    assert report[("greater_than", "age")].violations == 1
    assert report[("greater_than", "education_level")].violations == 1
    assert report[("greater_than", "raw_score")].violations == 1
    assert {r.first_failure for r in report.values()} == {2}


def test_gate_passes_on_the_cohort_and_raises_in_order(edge):
    cohort = select_cohort(edge, DEFAULT_COHORT)
    rows = quality.enforce(cohort, quality.cohort_rules(DEFAULT_COHORT))
    assert rows[0].observed == 7
    with pytest.raises(quality.DataQualityError, match="not_null"):
        quality.enforce(edge, quality.cohort_rules(DEFAULT_COHORT))
    with pytest.raises(quality.EmptyCohortError):
        quality.enforce(select_cohort(edge, DEFAULT_COHORT.replace(country="ZZ")), quality.cohort_rules(DEFAULT_COHORT))


def test_floor_fails_when_every_value_is_nan(spark):
    df = spark.createDataFrame([(NAN,), (NAN,)], "age DOUBLE")
    (row,) = quality.check(df, [quality.greater_than("age", 30)]).collect()
    assert math.isnan(row.observed) and row.passed is False and row.violations == 0


def test_gate_reads_the_input_once(edge):
    plan = quality.check(edge, quality.cohort_rules(DEFAULT_COHORT))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") == 1


def test_audit_minimums_skip_nan_unless_all_nan(spark):
    df = spark.createDataFrame(
        [("Female", "US", NAN, 301.0, 7.9), ("Female", "US", 40.0, NAN, NAN), ("Male", "US", NAN, 350.0, 6.5)],
        "gender STRING, country STRING, age DOUBLE, raw_score DOUBLE, education_level DOUBLE",
    )
    out = {r.gender: r for r in audit.audit(df).collect()}
    assert out["Female"].min_age == 40.0 and out["Female"].min_raw_score == 301.0 and out["Female"].min_education == 7
    assert math.isnan(out["Male"].min_age) and out["Male"].min_education == 6


def test_parameter_sweep_counts_every_grid_point(edge):
    rows = audit.parameter_sweep(edge, ["f", "m"], [30, 44], [300]).collect()
    got = {(r.filter_gender, r.age_min): r.records for r in rows}
    assert got == {("f", 30.0): 7, ("f", 44.0): 6, ("m", 30.0): 1, ("m", 44.0): 1}


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, dt.datetime(2025, 3, 1, h, m, tzinfo=dt.timezone.utc), p, i, s, st) for i, (h, m, p, s, st) in enumerate(rows)],
        "event_id BIGINT, event_ts TIMESTAMP, pipeline STRING, execution_id BIGINT, step STRING, status STRING",
    ).withColumn("execution_name", F.concat(F.lit("run-"), F.col("execution_id").cast("string")))


def test_alarm_transitions_hand_case(spark):
    ev = _events(spark, [(12, 1, "p", None, "FAILED"), (12, 6, "p", None, "FAILED"), (12, 21, "p", None, "FAILED"),
                         (12, 2, "p", "transform", "FAILED"), (12, 30, "p", None, "SUCCEEDED")])
    ev = ev.unionByName(ev.where("event_id = 0"))  # a delivered copy counts once
    got = sorted((r.changed_at.strftime("%H:%M"), r.state) for r in monitor.transitions(monitor.failure_windows(ev)).collect())
    assert got == [("12:00", "ALARM"), ("12:10", "OK"), ("12:20", "ALARM"), ("12:25", "OK")]
    eps = sorted((r.alarm_at.strftime("%H:%M"), r.ok_at.strftime("%H:%M"), r.failed_executions) for r in monitor.episodes(ev).collect())
    assert eps == [("12:00", "12:10", 2), ("12:20", "12:25", 1)]


def test_column_profile_counts_nulls_nans_and_distinct_values(edge):
    out = {r.column_name: r for r in audit.column_profile(edge, ["age", "education_level"]).collect()}
    assert out["age"].nulls == 1 and out["age"].nans == 1 and out["age"].distinct_values == 3
    assert out["education_level"].min_value == 6.0 and out["education_level"].max_value == 99.0


def test_text_numbers_from_a_csv_do_not_fail_the_cohort(spark):
    # Made-up landing rows whose age column arrived as text.
    df = spark.createDataFrame(
        [("f", "45", "US", 7.0, 400.0), ("f", "NA", "US", 7.0, 400.0), ("f", "NaN", "US", 7.0, 400.0)],
        "gender STRING, age STRING, country STRING, education_level DOUBLE, raw_score DOUBLE",
    )
    assert sorted(r.age for r in select_cohort(df, DEFAULT_COHORT).collect()) == ["45", "NaN"]
    (row,) = quality.check(df, [quality.greater_than("age", 30)]).collect()
    assert row.observed == 45.0 and row.violations == 0
