"""Run one job from the command line.

    python -m keelson JOB BASE [--out PATH] [--format parquet|json|csv] [--show N]
    python -m keelson --list

BASE is the folder holding the raw tables as ``<name>.parquet``. With
``--out`` the result is written there (replacing earlier contents);
otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from keelson.config import apply_recommended_conf
from keelson.jobs import all_jobs


def main(argv: list[str] | None = None) -> int:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="python -m keelson", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("base", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs and what they return")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if not args.job or not args.base:
        parser.error("JOB and BASE are required")
    spark = SparkSession.builder.appName(f"keelson-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = jobs[args.job](spark, args.base)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
