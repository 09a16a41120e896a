"""cohortflow: quality-gated cohort refreshes and run monitoring on Spark.

The library selects a demographic cohort from raw psychometric test results,
checks it against data-quality rules in one pass, enriches it from a degree
lookup, writes date-partitioned Parquet snapshots, publishes them as catalog
tables, and audits both the cohort and the refresh executions.

Every function works on DataFrames and lets Catalyst plan the work; nothing
is collected to the driver except small rule reports and counts.
"""

from cohortflow.functions.params import Cohort

__all__ = ["Cohort"]
