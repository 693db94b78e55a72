"""Run one job from the command line.

    python -m tablewarden list
    python -m tablewarden run <job> <data_dir> [--out <parquet folder>] [--show <rows>]
    python -m tablewarden ingest <customers|orders|payments> <landing folder> <bronze root> [--table <name>]
    python -m tablewarden review <data_dir> <state folder>

Without ``--out`` the first rows are printed; with it the whole result is
written as parquet (the usual way to keep a result at scale). The job
``integrity_gate`` ends with an error when a foreign key has orphans.
``review`` sets the accepted comments in the session's catalog, then writes the
action log's new state to a new folder.
"""

from __future__ import annotations

import argparse

from tablewarden.jobs import JOBS
from tablewarden.plans.integrity import stop_on_orphans
from tablewarden.session import build_session
from tablewarden.sinks.action_log import apply_review
from tablewarden.sources.tables import open_tables
from tablewarden.streaming.ingest import BronzeTarget, ingest_available, refused_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tablewarden")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a data folder")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: as configured")
    ingest = sub.add_parser("ingest", help="load new CSV files of a landing folder into a bronze table")
    ingest.add_argument("entity", choices=["customers", "orders", "payments"])
    ingest.add_argument("landing_folder", help="folder whose *.csv files are loaded")
    ingest.add_argument("bronze_root", help="folder for the table, refused-file log and checkpoint")
    ingest.add_argument("--table", help="catalog table name (default bronze_<entity>)")
    ingest.add_argument("--master", help="Spark master; default: as configured")
    review = sub.add_parser("review", help="set accepted comments in the catalog, then write the decided action log")
    review.add_argument("data_dir")
    review.add_argument("state_folder", help="new folder for the action log's new state")
    review.add_argument("--master", help="Spark master; default: as configured")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return

    spark = build_session(master=args.master)
    if args.command == "ingest":
        target = BronzeTarget.under(args.bronze_root, args.entity, args.table)
        table = ingest_available(spark, args.landing_folder, target)
        print(f"{target.table_name}: {table.count()} rows; refused files: {refused_files(spark, target).count()}")
        return
    if args.command == "review":
        t = open_tables(spark, args.data_dir)
        state = apply_review(t.govern_actions, t.review_decisions, t.catalog_tables, args.state_folder)
        state.groupBy("previous_status", "status").count().orderBy("previous_status", "status").show()
        return
    job = stop_on_orphans if args.job == "integrity_gate" else JOBS[args.job]
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
