"""Command line: run the refresh jobs or a report (spark-submit, or python -m cohortflow).

    spark-submit --py-files cohortflow.zip cohortflow/__main__.py refresh --raw DIR --curated ROOT --table DB.T --location URI --date 2026-01-15
    spark-submit --py-files cohortflow.zip cohortflow/__main__.py backfill --raw DIR ... --date 2025-03-01 --date 2025-03-02
    spark-submit --py-files cohortflow.zip cohortflow/__main__.py requests --raw DIR --out ROOT
    spark-submit --py-files cohortflow.zip cohortflow/__main__.py report NAME --raw DIR --out URI
    spark-submit --py-files cohortflow.zip cohortflow/__main__.py sql NAME=QUERY ... --raw DIR --curated ROOT --date 2026-01-15 --out NEW_DIR
    spark-submit --py-files cohortflow.zip cohortflow/__main__.py stream JOB --source DIR --out DIR --checkpoint DIR [--degrees DIR]

``--raw`` is the folder holding ``assessments.parquet``, ``degrees.parquet``,
``run_requests.parquet`` and ``run_events.parquet``. With ``--format csv``, a refresh
reads the landing files ``assessments.csv`` and ``degrees.csv`` instead. Cohort options
default to the scheduled run's parameters, and the date of a refresh to today in UTC.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from cohortflow.functions.params import DEFAULT_COHORT, Cohort


def _reports() -> dict:
    from cohortflow.plans import (
        cohort_reports,
        history_reports,
        incremental,
        refresh_reports,
        release,
        request_jobs,
        run_reports,
        score_reports,
        sql_reports,
    )

    found = {}
    for mod in (cohort_reports, history_reports, run_reports, refresh_reports, request_jobs, incremental, score_reports, release, sql_reports):
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", None) == mod.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir"):
                    found[name] = fn
    return found


# Streaming jobs by command name; each processes what has landed and stops.
STREAM_JOBS = {
    "failure-windows": "failure_windows",
    "alarm-transitions": "alarm_transitions",
    "run-outcomes": "run_outcomes",
    "raw-dedup": "raw_dedup",
    "cohort-append": "cohort_append",
}


def _cohort(args) -> Cohort:
    return Cohort(
        gender=args.gender,
        age_min=args.age_min,
        country=args.country,
        education_min=args.education_min,
        raw_score_min=args.raw_score_min,
    )


def main(argv: "list[str] | None" = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortflow", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def cohort_options(p):
        p.add_argument("--gender", default=DEFAULT_COHORT.gender)
        p.add_argument("--age-min", type=float, default=DEFAULT_COHORT.age_min)
        p.add_argument("--country", default=DEFAULT_COHORT.country)
        p.add_argument("--education-min", type=float, default=DEFAULT_COHORT.education_min)
        p.add_argument("--raw-score-min", type=float, default=DEFAULT_COHORT.raw_score_min)

    for name in ("refresh", "backfill"):
        p = sub.add_parser(name)
        p.add_argument("--raw", required=True)
        p.add_argument("--curated", required=True)
        p.add_argument("--table", required=True)
        p.add_argument("--location", required=True)
        p.add_argument("--date", action="append", required=name == "backfill")
        p.add_argument("--format", choices=("parquet", "csv"), default="parquet")
        cohort_options(p)
    p = sub.add_parser("requests")
    p.add_argument("--raw", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("stream")
    p.add_argument("job", choices=sorted(STREAM_JOBS))
    p.add_argument("--source", required=True, help="landing folder of Parquet files")
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--degrees", help="folder holding degrees.parquet (cohort-append only)")
    p = sub.add_parser("report")
    p.add_argument("name", choices=sorted(_reports()))
    p.add_argument("--raw", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("sql", help="run queries over raw, degrees and curated, the snapshot of a date")
    p.add_argument("queries", nargs="+", metavar="NAME=QUERY")
    p.add_argument("--raw", required=True)
    p.add_argument("--curated", required=True)
    p.add_argument("--date", required=True)
    p.add_argument("--out", required=True, help="a new folder; each result is stored there under its name")
    args = parser.parse_args(argv)
    if args.command == "sql" and not all("=" in q for q in args.queries):
        parser.error("write each query as NAME=QUERY")

    from pyspark.sql import SparkSession

    from cohortflow.plans import refresh
    from cohortflow.sources import tables
    from cohortflow.sources.csv import read_csv

    spark = SparkSession.builder.appName(f"cohortflow-{args.command}").getOrCreate()
    if args.command in ("refresh", "backfill"):
        if args.format == "csv":
            facts = read_csv(spark, f"{args.raw}/assessments.csv")
            lookup = read_csv(spark, f"{args.raw}/degrees.csv", tables.DEGREES_DDL)
        else:
            facts, lookup = tables.assessments(spark, args.raw), tables.degrees(spark, args.raw)
        dates = args.date or [dt.datetime.now(dt.timezone.utc).date().isoformat()]
        days = dates if args.command == "backfill" else dates[-1:]
        results = refresh.backfill(spark, facts, lookup, args.curated, args.table, args.location, days, _cohort(args))
        for r in results:
            print(json.dumps({"execution_date": r.execution_date.isoformat(), "filtered": r.filtered_rows,
                              "joined": r.joined_rows, "curated": r.curated_rows, "published": r.published_rows}))
    elif args.command == "requests":
        from cohortflow.plans.request_jobs import batch_refresh

        report = batch_refresh(tables.run_requests(spark, args.raw), tables.assessments(spark, args.raw),
                               tables.degrees(spark, args.raw), args.out)
        report.groupBy("outcome").count().show()
    elif args.command == "sql":
        from cohortflow.plans.sql_reports import run_sql_reports
        from cohortflow.sources.dated import read_dated

        sources = {"raw": tables.assessments(spark, args.raw), "degrees": tables.degrees(spark, args.raw),
                   "curated": read_dated(spark, args.curated, args.date)}
        queries = [tuple(q.split("=", 1)) for q in args.queries]
        run_sql_reports(spark, queries, sources, args.out).orderBy("position").show(len(queries), truncate=False)
    elif args.command == "stream":
        from cohortflow.streaming import jobs

        if args.job == "cohort-append":
            jobs.cohort_append(spark, args.source, tables.degrees(spark, args.degrees), args.out, args.checkpoint)
        else:
            getattr(jobs, STREAM_JOBS[args.job])(spark, args.source, args.out, args.checkpoint)
    else:
        _reports()[args.name](spark, args.raw).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
