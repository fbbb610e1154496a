"""Command line: run one job over a folder of delivered tables.

    python -m tunestar <job> <input_dir> [--output PATH] [--show N]

With ``--output`` the result is written as Parquet (overwriting PATH); otherwise the
first rows are printed. ``python -m tunestar --list`` names the jobs. The Spark session
comes from the environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tunestar import jobs
from tunestar.session import apply_recommended


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "input_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tunestar", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("input_dir", nargs="?", help="folder holding the delivered Parquet tables")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in known or not args.input_dir:
        parser.error(f"unknown job {args.job!r} or missing input folder; see --list")
    from pyspark import SparkConf

    preset = dict(SparkConf().getAll())
    builder = apply_recommended(SparkSession.builder.appName(f"tunestar-{args.job}"), preset)
    spark = builder.getOrCreate()
    result = known[args.job](spark, args.input_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
