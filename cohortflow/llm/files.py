"""Byte access to files in the shared folder, from inside tasks."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme that the cluster resolves it by, so that tasks on any machine find it."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(name).toString()


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that ``uri`` names and the path in it. ``s3a`` and ``s3n`` are Hadoop's names for ``s3``."""
    scheme, colon, rest = uri.partition(":")
    return fs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + colon + rest)
