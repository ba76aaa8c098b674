"""Runs one job and stores its result: ``python -m ledgerlake JOB SOURCE TARGET``.

JOB is a function of ``ledgerlake.plans.jobs``, with or without its ``_job``,
SOURCE the folder of the input tables and TARGET a new folder for the result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ledgerlake.plans import jobs


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerlake", description=__doc__)
    for name in ("job", "source", "target"):
        parser.add_argument(name)
    args = parser.parse_args()
    job = getattr(jobs, f"{args.job}_job", None) or getattr(jobs, args.job, None)
    if job is None:
        parser.error(f"there is no job {args.job}")
    job(SparkSession.builder.appName(f"ledgerlake {args.job}").getOrCreate(), args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
