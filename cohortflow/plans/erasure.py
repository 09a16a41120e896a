"""Remove respondents from every place that holds their results.

Raw results, dated snapshots and the published table each keep copies, and the published table also keeps
earlier versions of itself. Erasure first looks which ranges, days and versions hold a respondent, reading two
columns, and rewrites only those. A second erasure therefore finds nothing and writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.session import run_dir, saved
from cohortflow.sources import catalog
from cohortflow.sources.dated import DATE_COLUMNS, day_path
from cohortflow.sources.ranged import read_ranged, update_ranged
from cohortflow.sources.versions import publish_version


def _holding(rows: DataFrame, people: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of the given people, or with ``how='left_anti'`` all others, those of nobody known included."""
    return rows.join(people, F.col("respondent_id") == F.col("erased_id"), how)


def _rewrite(spark: SparkSession, folder: str, people: DataFrame) -> None:
    """Replace a Parquet folder by its rows without ``people``. The new rows are complete elsewhere before the old ones go."""
    rows = spark.read.parquet(folder)
    staged = run_dir(spark, "erasure")
    _holding(rows, people, "left_anti").write.parquet(staged)
    spark.read.schema(rows.schema).parquet(staged).write.mode("overwrite").parquet(folder)


def erase_from_raw(spark: SparkSession, path: str, people: DataFrame) -> None:
    """Erase from a table of raw results that is kept in ranges of record ids."""
    found = _holding(read_ranged(spark, path), people).select("record_id")
    update_ranged(spark, path, "record_id", found, lambda rows: _holding(rows, people, "left_anti"))


def erase_from_snapshots(spark: SparkSession, curated_root: str, people: DataFrame) -> None:
    days = _holding(spark.read.parquet(curated_root), people).select(*DATE_COLUMNS).distinct().collect()
    for year, month, day in sorted((int(d.year), int(d.month), int(d.day)) for d in days):
        _rewrite(spark, day_path(curated_root, dt.date(year, month, day)), people)


def erase_from_published(spark: SparkSession, table: str, people: DataFrame) -> None:
    """Erase from a published table and, if it is a Parquet table, from all versions that it keeps.

    The table moves to a new version in one step. Formats with snapshots of their own keep old ones until their own
    maintenance expires them.
    """
    rows = catalog.read_table(spark, table)
    if not _holding(rows, people).isEmpty():
        publish_version(spark, _holding(rows, people, "left_anti"), table)
    if catalog.table_provider(spark, table) in catalog.ATOMIC_PROVIDERS:
        return
    versions = catalog.versions_folder(spark, table)
    file = F.col("_metadata.file_path")
    kept = spark.read.parquet(f"{versions}/*").select("respondent_id", F.element_at(F.split(file, "/"), -2).alias("version"))
    for row in sorted(_holding(kept, people).select("version").distinct().collect()):
        _rewrite(spark, f"{versions}/{row['version']}", people)


def erase_respondents(spark: SparkSession, people: DataFrame, raw: str, curated_root: str, table: str) -> None:
    """Remove all rows of ``people``, a table with ``respondent_id``, from the three stores. NULL stands for nobody."""
    erased = saved(people.select(F.col("respondent_id").alias("erased_id")).where("erased_id is not null").distinct())
    erase_from_raw(spark, raw, erased)
    erase_from_snapshots(spark, curated_root, erased)
    erase_from_published(spark, table, erased)
