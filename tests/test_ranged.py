"""Tables that are updated one range of keys at a time."""

import os

import pytest

from cohortflow.sources import ranged
from cohortflow.sources.ranged import create_ranged, read_ranged, update_ranged


@pytest.fixture
def table(spark, scratch):
    path = f"{scratch}/table"
    rows = spark.createDataFrame([(i, "old") for i in range(50)], "id long, state string")
    create_ranged(spark, path, rows.schema, keys_per_range=10)
    update_ranged(spark, path, "id", rows, lambda now: now.union(rows))
    return path


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path.removeprefix("file:")) for f in names if f.endswith(".parquet")}


def content(spark, path):
    return sorted(map(tuple, read_ranged(spark, path).collect()))


def test_only_touched_ranges_are_rewritten_and_lost_ones_emptied(spark, table):
    before = files(table)
    keys = spark.createDataFrame([(i,) for i in [21, *range(40, 50)]], "id long")
    update_ranged(spark, table, "id", keys, lambda now: now.join(keys, "id", "left_anti"))
    assert content(spark, table) == [(i, "old") for i in range(40) if i != 21]
    kept = {f for f in before if not any(f"key_range={r}/" in f for r in (2, 4))}
    assert kept <= files(table) and not (before - kept) & files(table)
    assert ranged.read_ranged(spark, f"{table}/key_range=4").count() == 0


def test_an_update_without_keys_writes_nothing(spark, table):
    before = files(table)
    update_ranged(spark, table, "id", spark.createDataFrame([], "id long"), lambda now: now.where("false"))
    assert files(table) == before


def test_an_interrupted_update_is_finished_by_the_next(spark, table, monkeypatch):
    new = spark.createDataFrame([(3, "new"), (60, "new")], "id long, state string")
    merge = lambda now: now.join(new, "id", "left_anti").union(new)

    def stop_midway(session, path, ranges):
        # As if the job died after old files went and before new ones came.
        session.createDataFrame([], "id long, state string").write.mode("overwrite").parquet(f"{path}/key_range=0")
        raise RuntimeError("injected stop")

    with monkeypatch.context() as patched:
        patched.setattr(ranged, "_apply", stop_midway)
        with pytest.raises(RuntimeError):
            update_ranged(spark, table, "id", new, merge)
    assert len(content(spark, table)) == 40
    more = spark.createDataFrame([(45, "newer")], "id long, state string")
    update_ranged(spark, table, "id", more, lambda now: now.join(more, "id", "left_anti").union(more))
    assert content(spark, table) == sorted([(i, "old") for i in range(50) if i not in (3, 45)] + [(3, "new"), (60, "new"), (45, "newer")])
