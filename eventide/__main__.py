"""Command line: run one job over a folder of tables, or append a topic's new records to a table.

    python -m eventide list
    python -m eventide run JOB --tables DIR [--out PATH] [--format parquet|csv|json]
    python -m eventide append JOB --tables DIR --work DIR [--jdbc URL --table NAME [--driver CLASS]]
"""

from __future__ import annotations

import argparse

from eventide.catalog import JOBS
from eventide.session import build_session
from eventide.sinks.database import DatabaseTable
from eventide.streaming.append import APPEND_JOBS, append_topic


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventide")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="output folder; prints a sample when omitted")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None, help="Spark master; spark-submit decides if unset")
    append = sub.add_parser("append", help="append the rows of a topic's new records, each once")
    append.add_argument("job", choices=sorted(APPEND_JOBS))
    append.add_argument("--tables", required=True, help="folder holding the topic dumps")
    append.add_argument("--work", required=True, help="folder of this job's progress and tables")
    append.add_argument("--jdbc", help="database to append to; a Parquet table in --work if omitted")
    append.add_argument("--table", help="database table")
    append.add_argument("--driver", help="JDBC driver class")
    append.add_argument("--master", default=None, help="Spark master; spark-submit decides if unset")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    spark = build_session(master=args.master)
    if args.command == "append":
        driver = {"driver": args.driver} if args.driver else {}
        sink = DatabaseTable(spark, args.jdbc, args.table, driver) if args.jdbc else None
        append_topic(spark, args.tables, args.job, args.work, sink)
        return
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
