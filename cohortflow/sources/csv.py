"""Delimited landing files with a header row.

Reading with a declared schema costs one pass; inference costs an extra pass
over every file and turns a numeric column with one stray ``NA`` into text.
The options keep text exact: quoted fields may hold commas, quotes and line
breaks, surrounding white space is kept, an empty unquoted field is NULL and
a quoted empty field is empty text, and ``NaN`` is a double NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources.tables import ASSESSMENTS_DDL

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

# Landing files: NULL is an empty unquoted field, empty text is "".
WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""'}

# Spark turns a field equal to nullValue into NULL, so an empty nullValue
# would make "" NULL too. The parser hands an unquoted empty field over as the
# nullValue and a quoted empty field as the emptyValue; a NUL character as
# nullValue keeps the two apart.
READ_OPTIONS = {**_COMMON, "nullValue": "\u0000", "emptyValue": ""}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: "str | None" = ASSESSMENTS_DDL,
    multiline: bool = True,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read landing CSV files into typed columns.

    With ``schema=None`` the types are inferred, at the price of one more pass.
    ``multiline`` allows line breaks inside quoted text; such files are read
    one task per file, so land many files rather than one large file. A row
    that does not fit the schema fails the read (``mode='FAILFAST'``) rather
    than turning silently into NULLs.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower()).option("mode", mode)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


#: Holds a malformed record as it was delivered.
LINE = "_line"


def read_csv_with_faults(spark: SparkSession, path: str, schema: str = ASSESSMENTS_DDL) -> DataFrame:
    """Landing CSV files in typed columns, with malformed records in ``_line``, which is NULL for sound rows.

    A malformed record keeps the fields that could be read. All columns are parsed whatever is selected later, as a
    fault in an unused column would else go unseen.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": LINE, "multiLine": "true", "enforceSchema": "false", "columnPruning": "false"}
    return spark.read.options(**READ_OPTIONS).options(**options).schema(f"{schema}, {LINE} STRING").csv(path)
