"""Run a named job over a stored star and write its result.

    python -m starmetrics list
    python -m starmetrics run star_summary --root /data/star --out /data/reports/star_summary

The session is taken from the environment (``getOrCreate``), so the same entry
point runs under ``spark-submit`` with the cluster's settings; jobs that write
their own tables use the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from starmetrics.jobs import available_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmetrics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder of the stored star")
    run.add_argument("--out", help="where to write the result (printed when absent)")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see `python -m starmetrics list`")
    spark = SparkSession.builder.appName(f"starmetrics-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.format(args.format).mode(args.mode).save(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
