"""Where jobs put the files they write.

Jobs that write snapshots, tables or streaming checkpoints need a folder every
executor can reach. On a cluster that is the folder the session names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the session, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder under the system
    temporary directory, which becomes its checkpoint folder, so later calls
    agree. A cluster session without it is an error: a machine-local folder
    would not be visible to executors or survive their loss.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cohortflow-"))
    return context.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def run_token() -> str:
    """A short random token, used to give per-run catalog objects unique names."""
    return uuid.uuid4().hex[:10]


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written under the shared folder.

    Spark knows the size of the files, so it can broadcast a small result of a
    large input. Of a checkpoint it only knows the input's size.
    """
    path = run_dir(df.sparkSession, "saved")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared folder, its lineage cut.

    Later uses read the saved rows instead of recomputing them, and a lost
    executor does not force the whole plan to run again.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
