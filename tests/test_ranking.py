"""Positions in a sort order against a plain sort."""

import random

import pytest

from cohortflow.operators.ranking import count_before


@pytest.mark.parametrize("ranges", [2, 40])
def test_count_before_equals_a_plain_sort(spark, ranges):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "b", None]), draw.choice([None, float("nan"), float("inf"), 999.0, *map(float, range(30))]), i) for i in range(500)]
    table = spark.createDataFrame(rows, "site string, score double, id int").repartition(5)
    place = lambda r: (r[1] is not None, r[1] != r[1], 0 if r[1] is None or r[1] != r[1] else r[1], r[2])
    expected = {}
    for site in ("a", "b", None):
        group = sorted((r for r in rows if r[0] == site), key=place)
        expected |= {r[2]: i for i, r in enumerate(group)}
    found = count_before(table, ["site"], "score", ["id"], ranges=ranges)
    assert found.columns == [*table.columns, "before"]
    assert {r.id: r.before for r in found.collect()} == expected


def test_count_before_adds_weights_and_takes_an_empty_table(spark):
    table = spark.createDataFrame([(1, 5), (2, 7), (3, 1)], "value int, n int")
    assert {r.value: r.before for r in count_before(table, [], "value", weight="n").collect()} == {1: 0, 2: 5, 3: 12}
    assert count_before(table.where("false"), [], "value").count() == 0
