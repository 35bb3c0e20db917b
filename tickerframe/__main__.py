"""Run one named job over a folder of landed tables and store its result.

    spark-submit --py-files tickerframe.zip tickerframe/__main__.py mart_build /data/landed /data/published/mart_prices
    python -m tickerframe mart_build /data/landed /data/published/mart_prices
    python -m tickerframe --list

The job's result replaces the Parquet table at the output path whole; an
empty result leaves the previous table in place. The row count is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickerframe.plans import checks, loads, metrics, periods, refresh
from tickerframe.streaming import jobs as streaming_jobs

MODULES = (loads, metrics, periods, checks, refresh, streaming_jobs)


def named_jobs() -> dict:
    """Every public job function: first parameters ``(spark, base_dir)``, the rest with defaults."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.startswith("publish"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "base_dir"] and rest_defaulted:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickerframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, such as mart_build or kpi_panel")
    parser.add_argument("landed", nargs="?", help="folder holding price_bars.parquet, profiles.parquet, ...")
    parser.add_argument("output", nargs="?", help="Parquet path the result replaces")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = named_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.landed and args.output):
        parser.error("job, landed and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    from tickerframe.sources.sinks import replace_table

    spark = SparkSession.builder.appName(f"tickerframe-{args.job}").getOrCreate()
    rows = replace_table(jobs[args.job](spark, args.landed), args.output)
    print(f"{args.job}: {rows} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
