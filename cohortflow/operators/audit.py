"""Audits and profiles of raw and curated cohort tables.

Every function is one declarative aggregate. Groups such as (gender,
country) are few and skewed (one country holds most rows); Spark's partial
aggregation combines each task's rows before the shuffle, so a hot group
costs one row per task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.expressions import above, code_key, qcol, seconds_between, utc_date
from cohortflow.operators.enrich import LOOKUP_KEY


def _minimums(age: str = "age", score: str = "raw_score", score_name: str = "min_raw_score") -> list[Column]:
    return [F.min(qcol(age)).alias("min_age"), F.min(qcol(score)).alias(score_name)]


def audit(df: DataFrame, keys: "tuple[str, ...]" = ("gender", "country"), weight: "str | None" = None) -> DataFrame:
    """Per group: records, min_age, min_raw_score and min_education.

    ``min_education`` is the minimum of the truncated integer code (NaN and
    NULL give no value). Spark's ``min`` skips NULL and orders NaN above every
    number, so it skips NaN unless every value is NaN. With ``weight`` the
    records column sums that column instead of counting rows.
    """
    records = F.count(F.lit(1)) if weight is None else F.sum(qcol(weight))
    return df.groupBy(*[qcol(k) for k in keys]).agg(
        records.cast("bigint").alias("records"),
        *_minimums(),
        F.min(code_key("education_level")).alias("min_education"),
    )


def spot_check(df: DataFrame, keys: "tuple[str, ...]" = ("gender", "country")) -> DataFrame:
    """Per group: min_age and min_score (the minimum raw score)."""
    return df.groupBy(*[qcol(k) for k in keys]).agg(*_minimums(score_name="min_score"))


def minimums(df: DataFrame) -> DataFrame:
    """Global minimum of age, education code and raw score, in one aggregate."""
    return df.agg(
        F.min("age").alias("min_age"),
        F.min("education_level").alias("min_education"),
        F.min("raw_score").alias("min_raw_score"),
    )


def total(df: DataFrame) -> DataFrame:
    """One row: total, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("total"))


def stage_counts(spark: SparkSession, counts: "list[tuple[str, int]]") -> DataFrame:
    """Row counts per stage, as (stage, n_rows)."""
    return spark.createDataFrame(counts, "stage STRING, n_rows BIGINT")


def degree_summary(curated: DataFrame) -> DataFrame:
    """Curated rows per degree description; NULL (no degree) is its own group."""
    return curated.groupBy("description").agg(F.count(F.lit(1)).alias("records"))


def coverage_gaps(cohort: DataFrame, lookup: DataFrame, lookup_key: str = "education_level") -> DataFrame:
    """Education codes of cohort rows that find no lookup entry, with row counts.

    The truncated code is anti-joined to the lookup's codes; NaN never
    matches, and all NaN values form one group.
    """
    codes = lookup.select(qcol(lookup_key).alias(LOOKUP_KEY)).distinct()
    uncovered = cohort.join(codes, code_key(cohort["education_level"]) == codes[LOOKUP_KEY], "left_anti")
    return uncovered.groupBy("education_level").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_codes(lookup: DataFrame, key: str = "education_level", value: str = "description") -> DataFrame:
    """Lookup codes listed more than once, with their distinct non-NULL descriptions sorted."""
    return (
        lookup.groupBy(qcol(key).alias(key))
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set(qcol(value))).alias("descriptions"))
        .where(F.col("copies") > 1)
    )


def column_profile(df: DataFrame, columns: "list[str]") -> DataFrame:
    """Per numeric column: rows, nulls, nans, min, max and exact distinct values.

    The columns are unpivoted to (column_name, value) and aggregated twice:
    first per distinct value, which partial aggregation shrinks before the
    shuffle, then per column. This computes every exact distinct count in one
    pass instead of one expanded copy of the input per column.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), qcol(c).cast("double").alias("value")) for c in columns])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    number = v.isNotNull() & ~F.isnan(v)
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.isnan(v), F.col("n"))), F.lit(0)).alias("nans"),
        F.min(F.when(number, v)).alias("min_value"),
        F.max(F.when(number, v)).alias("max_value"),
        F.count_if(number).alias("distinct_values"),
    )


# Canonical forms of the code columns: white space trimmed, then
# lower-cased for gender and upper-cased for country.
CANONICAL = {"gender": F.lower, "country": F.upper}


def strip(c: Column) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def code_variants(df: DataFrame, columns: "dict | None" = None) -> DataFrame:
    """Per code column and distinct raw value: canonical form, rows and whether it is canonical."""
    columns = CANONICAL if columns is None else columns
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), qcol(c).alias("raw_value")) for c in columns]))
    long = df.select(cells.alias("cell")).select("cell.*").where(F.col("raw_value").isNotNull())
    counted = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    canonical = F.lit(None).cast("string")
    for name, fold in columns.items():
        canonical = F.when(F.col("column_name") == name, fold(strip(F.col("raw_value")))).otherwise(canonical)
    return counted.select(
        "column_name",
        "raw_value",
        canonical.alias("canonical"),
        "rows",
        (F.col("raw_value") == canonical).alias("exact"),
    )


def late_arrivals(df: DataFrame, lag_hours: float = 72.0) -> DataFrame:
    """Per UTC load day: rows, late rows (loaded over ``lag_hours`` after the test) and the largest lag."""
    lag = seconds_between(F.col("loaded_at"), F.col("taken_at")) / F.lit(3600.0)
    return df.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > F.lit(float(lag_hours))).alias("late_rows"),
        F.max(lag).alias("max_lag_hours"),
    )


def file_reconciliation(df: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Per landing file: rows, distinct records, repeated rows and first/last load time.

    Rows of a file that agree in ``record_id`` and ``loaded_at`` are copies of
    each other, so only these three columns are read and shuffled. The rows are
    hash-partitioned once on (file, record), which also clusters the copies, so
    even one huge file is spread over all tasks by its record ids.
    """
    keys = [qcol(file_column), qcol("record_id"), qcol("loaded_at")]
    whole = df.select(*keys).repartition(*keys[:2]).groupBy(*keys).agg(F.count(F.lit(1)).alias("__copies"))
    return whole.groupBy(qcol(file_column).alias(file_column)).agg(
        F.sum("__copies").alias("rows"),
        F.countDistinct("record_id").alias("distinct_records"),
        (F.sum("__copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def approx_distinct(
    df: DataFrame,
    key: str = "country",
    value: str = "respondent_id",
    rsd: float = 0.01,
    name: str = "distinct_respondents",
) -> DataFrame:
    """Per group: exact rows and a HyperLogLog++ estimate of distinct non-NULL values.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps the
    error within a few percent with high probability.
    """
    return df.groupBy(qcol(key).alias(key)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(qcol(value), rsd).cast("double").alias(name),
    )


def quantiles(
    df: DataFrame,
    key: str = "country",
    value: str = "raw_score",
    fractions: "tuple[float, ...]" = (0.25, 0.5, 0.75, 0.9),
    accuracy: int = 10_000,
    count_name: str = "scores",
) -> DataFrame:
    """Per group: count of numeric values and approximate percentiles.

    ``percentile_approx`` keeps a bounded summary per group per task, so the
    rank error is at most count / accuracy and no group is ever sorted whole.
    """
    v = qcol(value)
    numbers = df.where(v.isNotNull() & ~F.isnan(v))
    q = F.percentile_approx(v, list(fractions), accuracy)
    names = [f"p{int(round(f * 100))}" for f in fractions]
    return (
        numbers.groupBy(qcol(key).alias(key))
        .agg(F.count(F.lit(1)).alias(count_name), q.alias("__q"))
        .select(key, count_name, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
    )


def parameter_sweep(df: DataFrame, genders, age_mins, score_mins, country: str = "US", education_min: float = 6.0) -> DataFrame:
    """Cohort sizes over a grid of gender, age and score thresholds, in one scan.

    Each grid point is a conditional count inside a single aggregate, so the
    input is read once and no row is copied per grid point. The conditions that
    all points share filter the scan.
    """
    df = df.where((qcol("country") == F.lit(country)) & qcol("gender").isin(list(genders)) & above("education_level", education_min))
    points = [(g, float(a), float(s)) for g in genders for a in age_mins for s in score_mins]
    counts = [
        F.struct(
            F.lit(g).alias("filter_gender"),
            F.lit(a).alias("age_min"),
            F.lit(s).alias("raw_score_min"),
            F.count_if((qcol("gender") == F.lit(g)) & above("age", a) & above("raw_score", s)).alias("records"),
        )
        for g, a, s in points
    ]
    return df.agg(F.array(*counts).alias("grid")).select(F.inline("grid"))


def score_consistency(df: DataFrame, parts: "list[str]", tolerance: float = 0.5, key: str = "battery_version") -> DataFrame:
    """Per ``key``: rows compared, rows whose total differs from the sum of ``parts``, and the largest gap."""
    numeric = F.lit(True)
    for c in ["raw_score", *parts]:
        numeric = numeric & qcol(c).isNotNull() & ~F.isnan(qcol(c))
    total = sum((qcol(c) for c in parts[1:]), qcol(parts[0]))
    gap = F.abs(qcol("raw_score") - total)
    return (
        df.where(numeric)
        .groupBy(qcol(key).alias(key))
        .agg(
            F.count(F.lit(1)).alias("compared"),
            F.count_if(gap > F.lit(float(tolerance))).alias("mismatched"),
            F.max(gap).alias("max_abs_difference"),
        )
    )
