"""Jobs write under the session's shared folder and cut lineage there."""

import os
import subprocess
import sys

from cohortflow.session import CHECKPOINT_KEY, checkpointed, run_dir, shared_dir


def test_shared_dir_is_the_sessions_checkpoint_dir(spark):
    assert shared_dir(spark) == spark.conf.get(CHECKPOINT_KEY).rstrip("/")


def test_each_run_gets_a_new_folder_under_it(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark)) and not os.path.exists(a)


def test_checkpointed_frames_keep_their_rows_and_drop_their_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    saved = checkpointed(df)
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, df.collect()))
    plan = saved._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


PLAIN_SESSION = """
import sys
from pyspark.sql import SparkSession
from cohortflow.plans.refresh_reports import cohort_audit
from cohortflow.session import checkpointed, shared_dir
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
assert shared_dir(spark) == shared_dir(spark)
assert checkpointed(spark.range(3)).count() == 3
assert cohort_audit(spark, sys.argv[1]).count() == 1
"""


def test_jobs_run_in_a_plain_local_session(small_dir, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": root, "TMPDIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", PLAIN_SESSION, small_dir], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
