"""Data-quality rules evaluated together in one aggregate.

A rule is a set of aggregate expressions. Any list of rules is evaluated by a
single ``df.agg`` over the input, and the report has one row per rule:
``position, rule, column_name, violations, observed, passed``. Only the report
(one row per rule) is ever collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.expressions import qcol
from cohortflow.functions.params import Cohort


class DataQualityError(Exception):
    """Raised when a quality rule fails; carries the failing report row."""

    def __init__(self, message: str, report: "list | None" = None):
        super().__init__(message)
        self.report = report or []


class EmptyCohortError(ValueError):
    """Raised when a cohort has no rows, before anything is written."""


@dataclass(frozen=True)
class Rule:
    """One quality rule as aggregate expressions over the checked table."""

    rule: str
    column: "str | None"
    violations: Column
    observed: Column
    passed: Column


def non_empty() -> Rule:
    """The table has at least one row; observed is the row count."""
    n = F.count(F.lit(1))
    return Rule("non_empty", None, F.when(n > 0, F.lit(0)).otherwise(F.lit(1)), n, n > 0)


def not_null(column: str) -> Rule:
    """No NULL in ``column`` (NaN and empty text are values)."""
    nulls = F.count_if(qcol(column).isNull())
    return Rule("not_null", column, nulls, nulls, nulls == 0)


def equals(column: str, value: str) -> Rule:
    """Every non-NULL value equals ``value`` exactly; NULLs are not counted."""
    bad = F.count_if(qcol(column) != F.lit(value))
    return Rule("equals", column, bad, bad, bad == 0)


def greater_than(column: str, threshold: float) -> Rule:
    """The minimum is a number strictly above ``threshold``.

    Violations count values that are neither NULL nor NaN and at most the
    threshold. The minimum skips NULL and skips NaN unless every value is NaN;
    a NaN or NULL minimum fails.
    """
    c = qcol(column).try_cast("double")
    t = F.lit(float(threshold))
    bad = F.count_if(c.isNotNull() & ~F.isnan(c) & (c <= t))
    low = F.min(c)
    ok = F.coalesce((low > t) & ~F.isnan(low), F.lit(False))
    return Rule("greater_than", column, bad, low, ok)


KEY_COLUMNS = ["gender", "age", "country", "education_level", "raw_score"]


def cohort_rules(cohort: Cohort, include_non_empty: bool = True) -> list[Rule]:
    """The gate of a refresh, in order: non-empty, five not-null rules, then
    gender, age, country, education and score."""
    rules = [non_empty()] if include_non_empty else []
    rules += [not_null(c) for c in KEY_COLUMNS]
    rules += [
        equals("gender", cohort.gender),
        greater_than("age", cohort.age_min),
        equals("country", cohort.country),
        greater_than("education_level", cohort.education_min),
        greater_than("raw_score", cohort.raw_score_min),
    ]
    return rules


def lookup_coverage(column: str = "description") -> Rule:
    """Opt-in rule after enrichment: every row found a lookup entry."""
    return not_null(column)


def check(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Evaluate all ``rules`` in one aggregate; one report row per rule.

    The columns are position (from 1), rule, column_name, violations,
    observed, passed and first_failure, the smallest failing position (NULL
    when all pass).
    """
    entries = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(r.rule).alias("rule"),
            F.lit(r.column).cast("string").alias("column_name"),
            r.violations.cast("bigint").alias("violations"),
            r.observed.cast("double").alias("observed"),
            r.passed.alias("passed"),
        )
        for i, r in enumerate(rules, start=1)
    ]
    failing = [F.when(~F.coalesce(r.passed, F.lit(False)), F.lit(i)) for i, r in enumerate(rules, start=1)]
    first = F.least(*failing) if len(failing) > 1 else failing[0]
    summary = df.agg(F.array(*entries).alias("rules"), first.cast("int").alias("first_failure"))
    return summary.select(F.inline("rules"), "first_failure")


def enforce(df: DataFrame, rules: list[Rule]) -> list:
    """Raise for the first failing rule in position order; return the report rows.

    A failing ``non_empty`` raises :class:`EmptyCohortError`, any other rule
    :class:`DataQualityError`. The input is read once.
    """
    rows = check(df, rules).orderBy("position").collect()
    for row in rows:
        if not row["passed"]:
            if row["rule"] == "non_empty":
                raise EmptyCohortError("no rows match the cohort; nothing is written")
            raise DataQualityError(
                f"rule {row['position']} {row['rule']}({row['column_name']}) failed: "
                f"violations={row['violations']}, observed={row['observed']}",
                rows,
            )
    return rows
