"""Physical plans: no report evaluates Python, and shuffles stay where intended."""

import pytest
from cohortflow.plans import cohort_reports, run_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

REPORTS = [
    getattr(mod, name)
    for mod in (cohort_reports, run_reports)
    for name in sorted(dir(mod))
    if name.endswith(("_report", "_audit", "_counts", "_check", "_profile", "_census", "_reconciliation",
                      "_respondents", "_quantiles", "_sweep", "_attempt", "_deduplicate", "_snapshot", "_diff",
                      "_transitions", "_by_day", "_notifications", "_outcomes", "_stats", "_effectiveness",
                      "_backlog", "_summary", "_fulfilment", "_days", "_parameters", "_requests", "_select",
                      "_relabel", "_enrich", "_minimums", "_gaps", "_codes", "_history", "_consistency"))
    and callable(getattr(mod, name))
    and getattr(getattr(mod, name), "__module__", None) == mod.__name__
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_evaluation(spark, small_dir, report):
    plan = _plan(report(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_latest_version_limits_rows_before_the_shuffle(spark, small_dir):
    plan = _plan(cohort_reports.raw_deduplicate(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_file_reconciliation_shuffles_twice(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(cohort_reports.landing_file_reconciliation(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("Exchange hashpartitioning") == 2
    assert "ReadSchema: struct<record_id:bigint,loaded_at:timestamp,source_file:string>" in plan


@pytest.mark.parametrize("report", [cohort_reports.cohort_parameter_sweep, cohort_reports.quality_non_empty])
def test_shared_cohort_conditions_reach_the_scan(spark, small_dir, report):
    pushed = _plan(report(spark, small_dir)).split("PushedFilters: ")[1].split("]")[0]
    assert "gender" in pushed and "country" in pushed


def test_relabelling_reads_the_table_once(spark, small_dir):
    assert _plan(cohort_reports.gender_relabel(spark, small_dir)).count("FileScan") == 1


def _broadcast_and_shuffled(spark, build):
    """Rows of the same join as Spark plans it for a small side and for one over its byte threshold."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        small = build()
        assert "BroadcastExchange" in _plan(small)
        rows = [tuple(r) for r in small.collect()]
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        large = build()
        assert "BroadcastExchange" not in _plan(large) and "SortMergeJoin" in _plan(large)
        return rows, [tuple(r) for r in large.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lookup_join_follows_the_size_of_the_lookup_with_the_same_rows(spark, small_dir):
    from cohortflow.operators.enrich import enrich
    from cohortflow.sources import tables
    from tests.compare import same

    facts, lookup = tables.assessments(spark, small_dir), tables.degrees(spark, small_dir)
    assert same(*_broadcast_and_shuffled(spark, lambda: enrich(facts, lookup))) is None


def test_events_are_shuffled_once_for_execution_summaries(spark, small_dir):
    from cohortflow.operators import runs
    from cohortflow.sources import tables

    events = tables.run_events(spark, small_dir)
    for summary in (runs.run_outcomes, runs.publish_mismatches, runs.execution_outcomes):
        assert _plan(summary(events)).count("Exchange hashpartitioning") == 1
