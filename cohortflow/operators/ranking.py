"""Positions of rows in a sort order, without sorting a group of any size in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Value ranges that each group is split into; a task orders one range of one group.
RANGES = 1000


def in_ranges(rows: DataFrame, value: str, ranges: int = RANGES) -> DataFrame:
    """``rows`` with ``_range``: a number that rises with ``value``, with about equally many rows for each.

    NULL has no number. NaN has the highest.
    """
    number = F.col(value).cast("double")
    cuts = rows.where(~F.isnan(number)).agg(
        F.percentile_approx(number, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    infinite = float("inf")
    splits = [-infinite, *sorted({0.0, *(x for x in cuts if abs(x) < infinite)}), infinite]
    cut = Bucketizer(splits=splits, inputCol="_number", outputCol="_range", handleInvalid="keep")
    return cut.transform(rows.withColumn("_number", number)).drop("_number")


def count_before(rows: DataFrame, group: Sequence[str], value: str, ties: Sequence[str | Column] = (),
                 weight: str | None = None, ranges: int = RANGES) -> DataFrame:
    """``rows`` with ``before``: how many rows of its ``group`` come before each one, by ``value`` and then ``ties``.

    With ``weight``, the sum of that column over those rows. ``value`` is numeric; NULLs come first and NaN last.
    The values are cut into ranges that hold about equally many rows, so only totals per range are put in
    order across a whole group. Rows that are equal in all order columns may come in any order. ``rows`` is read
    more than once, so save it beforehand if it is costly.
    """
    placed = in_ranges(rows, value, ranges)
    amount = F.lit(1) if weight is None else F.col(weight)
    keys = [*group, "_range"]
    totals = placed.groupBy(*keys).agg(F.sum(amount).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(k).alias(f"{k}_of") for k in keys], F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy(F.col(value), *ties).rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys]
    return (placed.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(starts, same).withColumn("before", F.col("_start") + F.col("_inside"))
            .select(*rows.columns, "before"))
