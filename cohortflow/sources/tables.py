"""Raw input tables, stored as one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ASSESSMENTS_DDL = (
    "record_id BIGINT, respondent_id BIGINT, site_code STRING, battery_version STRING, "
    "taken_at TIMESTAMP, loaded_at TIMESTAMP, gender STRING, age DOUBLE, country STRING, "
    "education_level DOUBLE, raw_score DOUBLE, duration_sec INT, notes STRING, "
    "source_file STRING, "
    + ", ".join(f"sub{i:02d} DOUBLE" for i in range(1, 15))
)

DEGREES_DDL = "education_level INT, description STRING"

SUBTESTS = [f"sub{i:02d}" for i in range(1, 15)]


def ddl_columns(ddl: str) -> "list[str]":
    """Column names of a flat DDL schema such as ``"a BIGINT, b STRING"``."""
    return [part.strip().split()[0] for part in ddl.split(",")]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table: the Parquet dataset ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assessments")


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "degrees")


def run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_requests")


def run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events")
