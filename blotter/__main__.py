"""Command line: run one job on a folder of landed tables.

    python -m blotter JOB TABLES_DIR [--show N] [--output PATH]

JOB is any job of ``blotter.plans.refresh``, ``blotter.plans.analyses`` or
``blotter.streaming.jobs`` (for example ``refresh_all`` or ``monthly_trend``).
The result is shown, written as Parquet to ``--output``, or both.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans import analyses, refresh
from .streaming import jobs as streaming_jobs


def find_job(name: str):
    for module in (refresh, analyses, streaming_jobs):
        job = getattr(module, name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m blotter", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="write the result as Parquet here, replacing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"blotter {args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
