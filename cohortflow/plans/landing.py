"""Jobs over landed text files: intake of raw results, and a refresh straight from the files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.params import DEFAULT_COHORT, Cohort
from cohortflow.plans.refresh import RETRY_DELAY_SEC, RefreshResult, daily_refresh
from cohortflow.sources.csv import LINE, READ_OPTIONS, read_csv, read_csv_with_faults
from cohortflow.sources.tables import ASSESSMENTS_DDL, DEGREES_DDL, ddl_columns

_OUTCOME = "outcome"


def take_in(spark: SparkSession, path: str, out: str, schema: str = ASSESSMENTS_DDL) -> None:
    """Write the rows of the landed CSV files at ``path``, typed, below ``out``, malformed records apart from the rest.

    The files are read once. Read the result with :func:`accepted` and :func:`quarantined`.
    """
    rows = read_csv_with_faults(spark, path, schema)
    outcome = F.when(F.col(LINE).isNull(), "accepted").otherwise("quarantined")
    rows.withColumn(_OUTCOME, outcome).write.partitionBy(_OUTCOME).parquet(out)


def _part(spark: SparkSession, out: str, outcome: str, schema: str) -> DataFrame:
    rows = spark.read.schema(f"{schema}, {_OUTCOME} STRING").parquet(out)
    return rows.where(F.col(_OUTCOME) == outcome).drop(_OUTCOME)


def accepted(spark: SparkSession, out: str, schema: str = ASSESSMENTS_DDL) -> DataFrame:
    """The typed raw rows."""
    return _part(spark, out, "accepted", schema)


def quarantined(spark: SparkSession, out: str, schema: str = ASSESSMENTS_DDL) -> DataFrame:
    """The malformed records: ``record_id`` and ``source_file`` as far as they could be read, ``reason`` and ``line``.

    ``reason`` is ``fields`` if the record has not as many fields as the header, else ``value``: a field does not fit
    its column's type. Read as text alone, a record of the second kind is sound.
    """
    as_text = ", ".join(f"{c} STRING" for c in ddl_columns(schema))
    options = {**READ_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_fault"}
    text = F.from_csv(F.col(LINE), f"{as_text}, _fault STRING", options)
    reason = F.when(text["_fault"].isNotNull(), "fields").otherwise("value")
    return _part(spark, out, "quarantined", f"{schema}, {LINE} STRING").select(
        "record_id", "source_file", reason.alias("reason"), F.col(LINE).alias("line"))


def refresh_from_landing(
    spark: SparkSession,
    results: str,
    degrees: str,
    curated_root: str,
    table: str,
    location: str,
    day: "str | dt.date | None" = None,
    cohort: Cohort = DEFAULT_COHORT,
    retry_delay_sec: float = RETRY_DELAY_SEC,
) -> RefreshResult:
    """Run the daily refresh from landed CSV files of results and degrees. ``day`` is today in UTC by default."""
    day = day or dt.datetime.now(dt.timezone.utc).date()
    facts, lookup = read_csv(spark, results), read_csv(spark, degrees, DEGREES_DDL)
    return daily_refresh(spark, facts, lookup, curated_root, table, location, day, cohort, retry_delay_sec=retry_delay_sec)
