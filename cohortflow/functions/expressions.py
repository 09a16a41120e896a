"""Column expressions with the null and NaN semantics the jobs rely on.

Comparisons follow Spark SQL: NULL never passes a predicate, and NaN is
greater than every number, so it passes every strict lower bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def qcol(name: str) -> Column:
    """Column by its exact name, even when it holds dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def above(column: "str | Column", threshold: float) -> Column:
    """Strict lower bound where NaN passes and NULL fails.

    ``c > t`` alone already means this in Spark, but a Parquet scan may skip a
    row group by its min/max statistics, which leave NaN out; the explicit
    ``isnan`` keeps such rows from being skipped. The value is read with
    ``try_cast`` to double, so a column that landed as text (one stray
    ``NA`` in a CSV) gives NULL for non-numbers instead of failing the job;
    on a double column the cast is removed by the optimizer.
    """
    c = qcol(column) if isinstance(column, str) else column
    c = c.try_cast("double")
    return (c > F.lit(float(threshold))) | F.isnan(c)


def code_key(column: "str | Column") -> Column:
    """Integer code of a floating-point code: truncated toward zero, NULL for NaN or overflow."""
    c = qcol(column) if isinstance(column, str) else column
    return c.try_cast("int")


def utc_date(ts: "str | Column") -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = qcol(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_timestamp(value: "str | dt.datetime") -> Column:
    """Timestamp literal for an instant given as ISO text ('...Z' allowed) or datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def same_value(a: Column, b: Column) -> Column:
    """Null-safe equality where NULL equals NULL and NaN equals NaN."""
    return a.eqNullSafe(b)
