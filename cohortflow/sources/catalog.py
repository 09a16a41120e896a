"""The published cohort table in the session catalog.

A refresh replaces the whole content of the table with one snapshot. Table
formats with atomic commits (``provider`` such as ``iceberg`` or ``delta``)
use ``INSERT OVERWRITE``. A plain Parquet table has no atomic overwrite: a
failed ``INSERT OVERWRITE`` leaves it empty. For Parquet the new content is
therefore written to a fresh folder beside the table, counted, and only then
swapped in with ``ALTER TABLE ... SET LOCATION``; readers see either the old
or the new rows, never a partial table. This assumes one writer per table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortflow.functions.expressions import qcol

ATOMIC_PROVIDERS = {"iceberg", "delta"}

DEFAULT_PROPERTIES = {"write.format.default": "parquet"}


class SchemaMismatchError(ValueError):
    """The snapshot's column names differ from the table's."""


class PublishCountError(RuntimeError):
    """The row count read back differs from the snapshot's."""


def quote_name(name: str) -> str:
    """Quote every part of a qualified table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def sql_string(value: str) -> str:
    """``value`` as a SQL string literal, quotes and backslashes escaped."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_database(spark: SparkSession, database: str, location: "str | None" = None) -> None:
    """Create ``database`` when it is absent, at ``location`` or the session's default."""
    where = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}{where}")


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the database part of a qualified table name when it is absent."""
    if "." in table:
        create_database(spark, table.rsplit(".", 1)[0])


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    provider: str = "parquet",
    properties: "dict[str, str] | None" = None,
) -> bool:
    """Create ``name`` with the columns of ``schema`` when it does not exist.

    Returns True when the table was created. An existing table is left as it
    is, whatever columns ``schema`` holds. A missing database is created in
    the session's default location. Column types come from
    ``StructType.toDDL()``, which keeps nested field names as they are.
    """
    if table_exists(spark, name):
        return False
    ensure_database(spark, name)
    props = DEFAULT_PROPERTIES if properties is None else properties
    tblprops = ""
    if props:
        pairs = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items())
        tblprops = f" TBLPROPERTIES ({pairs})"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({schema.toDDL()}) "
        f"USING {provider} LOCATION {sql_string(location)}{tblprops}"
    )
    return True


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()
    for row in rows:
        if row["col_name"] == "Location":
            return row["data_type"]
    raise ValueError(f"table {name} has no location")


def versions_folder(spark: SparkSession, name: str) -> str:
    """The folder that holds the current and earlier contents of a Parquet table, each in a folder of its own."""
    return table_location(spark, name).split("/_versions/")[0] + "/_versions"


def table_provider(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()
    for row in rows:
        if row["col_name"] == "Provider":
            return row["data_type"].lower()
    return "parquet"


def align_to_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` with the table's columns, matched by name, in the table's order.

    A missing or extra column raises :class:`SchemaMismatchError` before
    anything is written.
    """
    target = spark.table(name).schema
    want = [f.name for f in target.fields]
    have = df.columns
    if sorted(want) != sorted(have) or len(set(have)) != len(have):
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        raise SchemaMismatchError(f"columns differ from {name}: missing {missing}, extra {extra}")
    return df.select(*[qcol(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def refresh_table(spark: SparkSession, df: DataFrame, name: str, expected_rows: "int | None" = None) -> int:
    """Replace every row of ``name`` with ``df``, columns matched by name.

    Returns the row count read back from the table. When ``expected_rows`` is
    given and the count read back differs, the previous content is restored
    (Parquet) and :class:`PublishCountError` is raised.
    """
    aligned = align_to_table(spark, df, name)
    provider = table_provider(spark, name)
    if provider in ATOMIC_PROVIDERS:
        sql_over(spark, f"INSERT OVERWRITE TABLE {quote_name(name)} SELECT * FROM {{snapshot}}", snapshot=aligned)
        n = spark.table(name).count()
        if expected_rows is not None and n != expected_rows:
            raise PublishCountError(f"{name} holds {n} rows, expected {expected_rows}")
        return n

    previous = table_location(spark, name)
    version = f"{versions_folder(spark, name)}/{uuid.uuid4().hex}"
    aligned.write.mode("errorifexists").parquet(version)
    staged = spark.read.parquet(version).count()
    if expected_rows is not None and staged != expected_rows:
        raise PublishCountError(f"staged {staged} rows for {name}, expected {expected_rows}")
    _set_location(spark, name, version)
    n = spark.table(name).count()
    if expected_rows is not None and n != expected_rows:
        _set_location(spark, name, previous)
        raise PublishCountError(f"{name} holds {n} rows, expected {expected_rows}")
    return n


def _set_location(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION {sql_string(location)}")
    spark.sql(f"REFRESH TABLE {quote_name(name)}")


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL in which ``{name}`` stands for the DataFrame passed as ``name``.

    Spark binds the frames for this statement only, so no temporary view
    outlives it or clashes with a concurrent job.
    """
    return spark.sql(query, **frames)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The published table by its qualified name."""
    return spark.table(name)


def table_properties(spark: SparkSession, name: str) -> DataFrame:
    """The table's properties as (key, value) rows."""
    return spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}")


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """The table's columns: position from 1, column_name and lower-case data_type."""
    fields = spark.table(name).schema.fields
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields, start=1)]
    return spark.createDataFrame(rows, "position INT, column_name STRING, data_type STRING")

