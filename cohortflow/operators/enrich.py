"""Left join of facts to a code lookup such as the degree table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.expressions import code_key, qcol

LOOKUP_KEY = "__lookup_code"


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    key: str = "education_level",
    lookup_key: str = "education_level",
) -> DataFrame:
    """Attach the lookup's other columns to every row of ``df``.

    The fact key is truncated toward zero to an integer code (NaN and NULL
    give no code). Unmatched rows keep one row with NULL lookup columns; a
    code listed twice yields two rows. The output holds the columns of ``df``
    in order, then the lookup's other columns.

    Spark chooses the join by the size of the lookup in bytes: one like the
    degree table is broadcast, and a larger one is joined by a shuffle whose
    crowded codes adaptive execution splits.
    """
    others = [c for c in lookup.columns if c != lookup_key]
    right = lookup.select(qcol(lookup_key).alias(LOOKUP_KEY), *[qcol(c) for c in others])
    joined = df.join(right, code_key(df[f"`{key}`"]) == right[LOOKUP_KEY], "left")
    return joined.select(*[df[f"`{c}`"] for c in df.columns], *[right[f"`{c}`"] for c in others])


def match_counts(lookup: DataFrame, lookup_key: str = "education_level") -> DataFrame:
    """Rows per lookup code, as (``__lookup_code``, ``__matches``)."""
    return lookup.groupBy(qcol(lookup_key).alias(LOOKUP_KEY)).agg(F.count(F.lit(1)).alias("__matches"))


def with_multiplicity(
    df: DataFrame,
    lookup: DataFrame,
    key: str = "education_level",
    lookup_key: str = "education_level",
) -> DataFrame:
    """Add ``__rows``: how many rows each fact row becomes after :func:`enrich`.

    Counting the rows of an enriched cohort needs only this weight, not the
    joined rows themselves: a matched code gives its number of lookup rows,
    no match gives one.
    """
    counts = match_counts(lookup, lookup_key)
    joined = df.join(counts, code_key(df[f"`{key}`"]) == counts[LOOKUP_KEY], "left")
    return joined.select(
        *[df[f"`{c}`"] for c in df.columns],
        F.coalesce(counts["__matches"], F.lit(1)).cast("bigint").alias("__rows"),
    )
