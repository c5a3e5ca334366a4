"""Command line: run one job over a data folder and save its result.

    python -m shelflife monthly_revenue /data/pharmacy /reports/monthly_revenue --format csv
    python -m shelflife --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shelflife.plans import jobs


def available_jobs() -> dict:
    """Job functions of the form ``job(spark, path) -> DataFrame``, by name."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "path"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelflife", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("path", nargs="?", help="folder holding the six raw tables")
    parser.add_argument("out", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.path and args.out) or args.job not in registry:
        parser.error("give a known job, a data folder and an output location")
    session = spark or SparkSession.builder.appName(f"shelflife-{args.job}").getOrCreate()
    result = registry[args.job](session, args.path)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
