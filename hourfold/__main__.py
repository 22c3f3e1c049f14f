"""Run one batch job over a traffic store from the command line.

    python -m hourfold service_stats /data/traffic --as-of 1780305630 --output /data/out/stats
    python -m hourfold --list

Without ``--output`` the first rows are printed.  The session comes from
``spark-submit`` or ``pyspark`` settings as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import time

from pyspark.sql import SparkSession

from hourfold.model import LIVE_WINDOW
from hourfold.plans import jobs


def job_names() -> list[str]:
    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hourfold", description="Run a traffic analytics job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. service_stats")
    parser.add_argument("root", nargs="?", help="folder holding the store's Parquet tables")
    parser.add_argument("--as-of", type=int, help="query time in epoch seconds; now, if not given")
    parser.add_argument("--cutoff", type=int, help="compaction cutoff in epoch seconds; an hour ago, if not given")
    parser.add_argument("--network", help="report on this network only")
    parser.add_argument("--service", help="report on this service only")
    parser.add_argument("--period", help="report on this look-back period only")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.root:
        parser.error(f"unknown job {args.job!r} or missing store folder")
    job = getattr(jobs, f"{args.job}_job")
    accepted = inspect.signature(job).parameters
    now = int(time.time())
    options = {name: value for name, value in (("as_of", now), ("cutoff", now - LIVE_WINDOW)) if name in accepted}
    for name in ("as_of", "cutoff", "network", "service", "period"):
        value = getattr(args, name)
        if value is not None:
            if name not in accepted:
                parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
            options[name] = value
    spark = SparkSession.builder.appName(f"hourfold-{args.job}").getOrCreate()
    result = job(spark, args.root, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
