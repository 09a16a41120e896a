"""Analysts' SQL reports over the day's snapshot and the raw tables.

A report is a query that reads its tables by plain names. The names hold for that one statement, so nothing is
registered in the session and jobs that run at the same time cannot mix up their tables.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NullType

from cohortflow.functions.expressions import qcol
from cohortflow.functions.params import DEFAULT_COHORT, DEFAULT_EXECUTION_DATE
from cohortflow.plans.cohort_reports import CURATED_SQL
from cohortflow.plans.refresh import curate_snapshot
from cohortflow.session import run_dir
from cohortflow.sources import catalog, tables
from cohortflow.sources.dated import read_dated


class ReportRefusedError(ValueError):
    """The statement does something else than query its tables."""


def report_rows(spark: SparkSession, query: str, sources: "dict[str, DataFrame]") -> DataFrame:
    """The result of ``query``, in which each name of ``sources`` stands for its table.

    The query is placed where SQL allows nothing but a query, so a command is never run. One that Spark could have
    run elsewhere raises :class:`ReportRefusedError`.
    """
    query = query.strip().rstrip(";")
    named = ", ".join(f"{catalog.quote_name(name)} AS (SELECT * FROM {{{name}}})" for name in sources)
    # The query's own braces are doubled, as single ones name tables; the line break ends a closing comment.
    text = query.replace("{", "{{").replace("}", "}}")
    try:
        return catalog.sql_over(spark, f"WITH {named} SELECT * FROM (\n{text}\n)", **sources)
    except ParseException:
        if _is_command(spark, query):
            raise ReportRefusedError("a report may only read") from None
        raise


def _is_command(spark: SparkSession, statement: str) -> bool:
    """Whether Spark understands ``statement``. Explaining a statement does not run it."""
    try:
        spark.sql(f"EXPLAIN {statement}")
    except ParseException:
        return False
    except AnalysisException:
        pass
    return True


def _storable(rows: DataFrame) -> DataFrame:
    """Rows with column names made unique and columns that hold only NULL as text, as Parquet needs both."""
    names: list[str] = []
    for name in rows.columns:
        taken, n, new = {x.lower() for x in names}, 1, name
        while new.lower() in taken:
            n, new = n + 1, f"{name}_{n + 1}"
        names.append(new)
    rows = rows.toDF(*names)
    return rows.select(*[qcol(f.name).cast("string").alias(f.name) if isinstance(f.dataType, NullType) else qcol(f.name)
                         for f in rows.schema.fields])


def report_path(root: str, name: str) -> str:
    """Where :func:`run_sql_reports` stores the rows of the report ``name``."""
    return f"{root}/report={quote(name, safe='')}"


def run_sql_reports(spark: SparkSession, reports: "list[tuple[str, str]]", sources: "dict[str, DataFrame]", root: str) -> DataFrame:
    """Run named queries one after another and store each one's rows under its name; one outcome row per report.

    ``status`` is ``done``, ``refused`` for a statement that does more than read, which is never run, or
    ``failed``; ``error`` then says why. A report that fails does not stop the others. Names must differ.
    """
    if len({name for name, _ in reports}) < len(reports):
        raise ValueError("two reports have the same name")
    outcomes = []
    for position, (name, query) in enumerate(reports, start=1):
        path = report_path(root, name)
        try:
            _storable(report_rows(spark, query, sources)).write.parquet(path)
            outcomes.append((position, name, "done", spark.read.parquet(path).count(), None))
        except ReportRefusedError as e:
            outcomes.append((position, name, "refused", None, str(e)))
        except Exception as e:  # Whatever an analyst's query runs into is that report's outcome.
            outcomes.append((position, name, "failed", None, str(e)))
    spark.createDataFrame(outcomes, "position INT, report STRING, status STRING, result_rows BIGINT, error STRING").coalesce(1).write.parquet(
        f"{root}/outcomes")
    return spark.read.parquet(f"{root}/outcomes")


#: A first set of reports: one that groups, one that compares tables, one that lists, and two that cannot be run.
REPORTS = [
    ("centres", "SELECT site_code, MIN(age) FROM curated GROUP BY site_code"),
    ("unserved", "SELECT site_code FROM raw EXCEPT SELECT site_code FROM curated"),
    ("people", "SELECT respondent_id, description FROM curated"),
    ("broken", "SELECT no_such_column FROM raw"),
    ("cleanup", "DROP VIEW curated"),
]


def sql_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SQL reports over the day's snapshot and the raw tables; each report's outcome and row count."""
    root = run_dir(spark, "sql-reports")
    raw, degrees = tables.assessments(spark, data_dir), tables.degrees(spark, data_dir)
    curate_snapshot(raw, degrees, f"{root}/curated", DEFAULT_EXECUTION_DATE, DEFAULT_COHORT)
    sources = {"raw": raw, "degrees": degrees, "curated": read_dated(spark, f"{root}/curated", DEFAULT_EXECUTION_DATE)}
    return run_sql_reports(spark, REPORTS, sources, f"{root}/reports").select("position", "report", "status", "result_rows")


SQL_REPORT_BATCH_SQL = f"""
WITH curated AS ({CURATED_SQL})
SELECT 1 AS position, 'centres' AS report, 'done' AS status, (SELECT count(*) FROM (SELECT DISTINCT site_code FROM curated)) AS result_rows
UNION ALL SELECT 2, 'unserved', 'done', (SELECT count(*) FROM (SELECT site_code FROM assessments EXCEPT SELECT site_code FROM curated))
UNION ALL SELECT 3, 'people', 'done', (SELECT count(*) FROM curated)
UNION ALL SELECT 4, 'broken', 'failed', NULL
UNION ALL SELECT 5, 'cleanup', 'refused', NULL
"""
