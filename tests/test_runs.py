"""Step durations: exact attempt counts and percentiles within 1% of rank of the exact answer."""

import math

import pytest

from cohortflow.plans.run_reports import run_duration_stats
from tests.compare import duck

# Durations of every step attempt with a STARTED and a finishing event, exactly.
ATTEMPTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events WHERE step IS NOT NULL)
SELECT max(pipeline) AS pipeline, step,
       (epoch_us(min(event_ts) FILTER (WHERE status IN ('SUCCEEDED', 'FAILED', 'TIMED_OUT')))
        - epoch_us(min(event_ts) FILTER (WHERE status = 'STARTED'))) / 1e6 AS duration
FROM e GROUP BY execution_id, step, attempt
HAVING count(*) FILTER (WHERE status = 'STARTED') > 0
   AND count(*) FILTER (WHERE status IN ('SUCCEEDED', 'FAILED', 'TIMED_OUT')) > 0
"""


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_duration_percentiles_within_rank_tolerance(spark, request, data):
    d = request.getfixturevalue(data)
    _, rows = duck(d, ATTEMPTS_SQL)
    groups = {}
    for pipeline, step, duration in rows:
        groups.setdefault((pipeline, step), []).append(duration)
    got = {(r.pipeline, r.step): r for r in run_duration_stats(spark, d).collect()}
    assert got.keys() == groups.keys()
    for k, xs in groups.items():
        xs.sort()
        n = len(xs)
        assert got[k].attempts == n
        for q, value in ((0.5, got[k].p50_sec), (0.95, got[k].p95_sec)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - value) < 1e-6]
            assert any(abs(r - rank) <= 0.01 * n for r in ranks), (k, q, value)
