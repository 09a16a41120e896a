"""Property tests: random rows with NULL, NaN and boundary values against plain Python."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortflow.functions.params import DEFAULT_COHORT
from cohortflow.operators import quality
from cohortflow.operators.cohort import select_cohort
from cohortflow.operators.enrich import enrich, with_multiplicity
from cohortflow.sources.tables import DEGREES_DDL

NAN = float("nan")
DDL = "record_id BIGINT, gender STRING, age DOUBLE, country STRING, education_level DOUBLE, raw_score DOUBLE"

genders = st.sampled_from(["f", "m", "F", " f", "", None])
countries = st.sampled_from(["US", "us", "US ", "CA", None])
ages = st.sampled_from([None, NAN, 29.5, 30.0, 30.0001, 31.0, 999.0, -1.0])
codes = st.sampled_from([None, NAN, 0.0, 5.0, 6.0, 6.5, 7.0, 7.9, 8.0, 9.0, 99.0, -6.5, 1e12])
scores = st.sampled_from([None, NAN, 299.0, 300.0, 300.5, 600.0])
rows = st.lists(st.tuples(genders, ages, countries, codes, scores), min_size=0, max_size=30)

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _above(v, t):
    return v is not None and (math.isnan(v) or v > t)


def _in_cohort(r):
    g, a, c, e, s = r
    return g == "f" and c == "US" and _above(a, 30) and _above(e, 6) and _above(s, 300)


def _frame(spark, data):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(data)], DDL)


@SETTINGS
@given(data=rows)
def test_cohort_matches_python(spark, data):
    got = sorted(r.record_id for r in select_cohort(_frame(spark, data), DEFAULT_COHORT).collect())
    assert got == [i for i, r in enumerate(data) if _in_cohort(r)]


def _min(values):
    nums = [v for v in values if v is not None]
    if not nums:
        return None
    real = [v for v in nums if not math.isnan(v)]
    return min(real) if real else NAN


@SETTINGS
@given(data=rows)
def test_gate_report_matches_python(spark, data):
    report = {r.position: r for r in quality.check(_frame(spark, data), quality.cohort_rules(DEFAULT_COHORT)).collect()}
    cols = list(zip(*data)) if data else [[]] * 5
    assert report[1].observed == len(data)
    for pos, col in zip(range(2, 7), cols):
        assert report[pos].violations == sum(v is None for v in col)
    assert report[7].violations == sum(g is not None and g != "f" for g in cols[0])
    assert report[9].violations == sum(c is not None and c != "US" for c in cols[2])
    for pos, col, t in ((8, cols[1], 30), (10, cols[3], 6), (11, cols[4], 300)):
        low = _min(col)
        assert report[pos].violations == sum(v is not None and not math.isnan(v) and v <= t for v in col)
        assert report[pos].passed == (low is not None and not math.isnan(low) and low > t)
    failing = [p for p, r in report.items() if not r.passed]
    assert {r.first_failure for r in report.values()} == {min(failing) if failing else None}


@SETTINGS
@given(data=rows, lookup=st.lists(st.tuples(st.sampled_from([0, 5, 6, 7, 8, 99]), st.sampled_from(["a", "b", None])), max_size=8))
def test_enrich_row_counts_match_python(spark, data, lookup):
    facts = _frame(spark, data)
    table = spark.createDataFrame(lookup, DEGREES_DDL)
    per_code = {}
    for code, _ in lookup:
        per_code[code] = per_code.get(code, 0) + 1

    def key(e):
        if e is None or math.isnan(e) or abs(e) >= 2**31:
            return None
        return int(e)

    want = sum(per_code.get(key(r[3]), 1) for r in data)
    assert enrich(facts, table).count() == want
    weights = with_multiplicity(facts, table).agg({"__rows": "sum"}).first()[0]
    assert (weights or 0) == want
