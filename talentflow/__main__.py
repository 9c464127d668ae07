"""Command line: run one job over a table folder, or the whole pipeline over raw files.

    python -m talentflow list
    python -m talentflow tables --lake /data/lake
    python -m talentflow query time_to_hire_per_department --tables /data/tables [--out /data/out]
    python -m talentflow etl --jobs raw/jobs_csv --candidates raw/candidates_json \\
        --education raw/education_csv --applications raw/applications_csv \\
        --events raw/events_jsonl --lake /data/lake

Without ``--master`` the session comes from spark-submit (or local mode when
run directly).  Results are shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from talentflow.plans import jobs
from talentflow.plans.pipeline import RawFiles, run_etl
from talentflow.session import RECOMMENDED_CONF
from talentflow.sources.lake import Lake


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("talentflow")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _show_all(listing: DataFrame) -> None:
    """Prints a listing of tables or steps, however many there are."""
    listing.show(max(1, listing.count()), truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="talentflow")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    q = sub.add_parser("query", help="run one job over a folder of Parquet tables")
    q.add_argument("name", choices=job_names())
    q.add_argument("--tables", required=True)
    q.add_argument("--out", default=None)
    q.add_argument("--rows", type=int, default=20)
    e = sub.add_parser("etl", help="rebuild bronze, silver, gold, metrics and quality from raw files")
    for field in ("jobs", "candidates", "education", "applications", "events"):
        e.add_argument(f"--{field}", required=True)
    e.add_argument("--lake", required=True)
    t = sub.add_parser("tables", help="list the lake's tables with their row counts")
    t.add_argument("--lake", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = _session(args.master)
    if args.command == "tables":
        inventory = Lake(spark, args.lake).inventory()
        if inventory is None:
            print("no tables")
        else:
            _show_all(inventory.orderBy("layer", "table_name"))
        return
    if args.command == "query":
        result = getattr(jobs, args.name)(spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.rows, truncate=False)
    else:
        raw = RawFiles(jobs=args.jobs, candidates=args.candidates, education=args.education,
                       applications=args.applications, workflow_events=args.events)
        _show_all(run_etl(Lake(spark, args.lake), raw))


if __name__ == "__main__":
    main()
