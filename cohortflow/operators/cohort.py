"""Cohort selection and gender relabelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.expressions import above, qcol
from cohortflow.functions.params import Cohort, gender_label


def cohort_condition(cohort: Cohort) -> Column:
    """The cohort predicate: two exact equalities and three strict floors.

    Equalities are case-sensitive and untrimmed; NULL fails everything and NaN
    passes every floor. The string equalities reach the Parquet scan as pushed
    filters.
    """
    return (
        (qcol("gender") == F.lit(cohort.gender))
        & (qcol("country") == F.lit(cohort.country))
        & above("age", cohort.age_min)
        & above("education_level", cohort.education_min)
        & above("raw_score", cohort.raw_score_min)
    )


def select_cohort(df: DataFrame, cohort: Cohort) -> DataFrame:
    """Rows of ``df`` in the cohort, all columns and repeats kept."""
    return df.where(cohort_condition(cohort))


def relabel(df: DataFrame, code: str, column: str = "gender", label: "str | None" = None) -> DataFrame:
    """Replace ``code`` in ``column`` by its display label, in place.

    Only exact matches change; every other value, NULL included, is kept.
    """
    label = gender_label(code) if label is None else label
    c = qcol(column)
    return df.withColumn(column, F.when(c == F.lit(code), F.lit(label)).otherwise(c))
