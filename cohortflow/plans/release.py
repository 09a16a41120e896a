"""Extracts of the test results that may be shared with researchers.

An extract names nobody: it holds pseudonyms in place of ids, months in place of times, and neither centres nor
notes. People could still be found by what is known about them, so a record is released only if enough people share
its gender, country, age band and education.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.expressions import utc_date
from cohortflow.operators.dedup import latest_per_key
from cohortflow.operators.scores import age_band
from cohortflow.plans.score_reports import CURRENT_SQL
from cohortflow.session import checkpointed, run_dir
from cohortflow.sources import tables
from cohortflow.sources.tables import SUBTESTS

#: What others may know about a person.
KNOWN = ["gender", "country", "age_band", "education_level"]
#: People who must share all of it.
PEOPLE = 5


def pseudonym(respondent: Column, secret: str) -> Column:
    """A keyed hash of ``respondent``: the same for the same person and secret, and not to be traced back without the secret."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:"), respondent.cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)


def releasable(current: DataFrame, secret: str, people: int = PEOPLE) -> DataFrame:
    """The records of ``current`` results that single nobody out, without anything that names a person.

    Groups of alike records with fewer than ``people`` different respondents are withheld whole. Records without a
    respondent are left out. NULL and NaN count as values like any other.
    """
    records = checkpointed(current.where("respondent_id is not null").select(
        pseudonym(F.col("respondent_id"), secret).alias("person"), "gender", "country", age_band("age").alias("age_band"), "education_level",
        "battery_version", F.trunc(utc_date("taken_at"), "month").alias("month"), "raw_score", *SUBTESTS))
    # One row per person first, so that a group of any size is counted by many tasks.
    crowds = records.select(*KNOWN, "person").distinct().groupBy(*[F.col(c).alias(f"in_{c}") for c in KNOWN]).count()
    alike = [F.col(c).eqNullSafe(F.col(f"in_{c}")) for c in KNOWN]
    return records.join(crowds.where(F.col("count") >= people), alike, "left_semi")


def write_release(current: DataFrame, path: str, secret: "str | None" = None, people: int = PEOPLE) -> None:
    """Write the extract to ``path``, ordered by pseudonym so that its order tells nothing.

    Pass the same ``secret`` again to give people the same pseudonyms as in an earlier extract, and keep it apart from
    both. Without one, a new secret is drawn and forgotten, so nobody can trace the pseudonyms back.
    """
    released = releasable(current, secret or secrets.token_hex(32), people)
    # One account may hold a tenth of all records, so its records are spread by their scores too.
    released.repartition("person", "raw_score", *SUBTESTS).sortWithinPartitions("person", "month", "raw_score").write.parquet(path)


def research_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """An extract of the current results in which gender, age, country and education single nobody out."""
    path = f"{run_dir(spark, 'research-release')}/extract"
    write_release(latest_per_key(tables.assessments(spark, data_dir)), path)
    return spark.read.parquet(path)


#: The extract with respondents in place of their pseudonyms.
RELEASED_RECORDS_SQL = f"""
WITH c AS (SELECT respondent_id AS person, gender, country, CASE WHEN isfinite(age) THEN 10 * floor(age / 10) END AS age_band, education_level,
                  battery_version, CAST(date_trunc('month', make_timestamp(epoch_us(taken_at))) AS DATE) AS month, raw_score, {", ".join(SUBTESTS)}
           FROM ({CURRENT_SQL}) WHERE respondent_id IS NOT NULL),
g AS (SELECT gender, country, age_band, education_level FROM c GROUP BY ALL HAVING count(DISTINCT person) >= {PEOPLE})
SELECT c.* FROM c JOIN g ON c.gender IS NOT DISTINCT FROM g.gender AND c.country IS NOT DISTINCT FROM g.country
    AND c.age_band IS NOT DISTINCT FROM g.age_band AND c.education_level IS NOT DISTINCT FROM g.education_level
"""
