"""Run one job from the command line.

    spark-submit ratelens/cli.py rate_gap /data/mortality --output /data/results/rate_gap
    python -m ratelens pooled_area_rate /data/mortality --show 20
    python -m ratelens area_extremes /data/mortality --param k=3 --param years=[2010,2015]
    python -m ratelens --list

Jobs are the public functions of the plan and streaming modules whose
first two parameters are ``(spark, source_dir)``.  With ``--output`` the
result is written as Parquet (replacing that folder); otherwise the first
rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratelens.plans import (
    areas,
    audits,
    categories,
    compare,
    ingest,
    publish,
    rate_models,
    record_rates,
    records,
    surveillance,
    trends,
)
from ratelens.streaming import monthly_counts
from ratelens.streaming import records as record_stream
from ratelens.streaming import sheets as sheet_stream

JOB_MODULES = [
    ingest,
    compare,
    trends,
    areas,
    categories,
    audits,
    records,
    record_rates,
    rate_models,
    surveillance,
    publish,
    record_stream,
    monthly_counts,
    sheet_stream,
]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def parameters(given: list[str]) -> dict[str, object]:
    """Job parameters from ``NAME=VALUE`` texts; values that are not JSON stay text."""
    found = {}
    for name, _, value in (text.partition("=") for text in given):
        try:
            found[name] = json.loads(value)
        except ValueError:
            found[name] = value
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ratelens", description="Run one ratelens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE", help="parameter of the job, as JSON or plain text"
    )
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in available or not args.source_dir:
        parser.error(f"give a job ({', '.join(sorted(available))}) and a source folder")
    spark = SparkSession.builder.appName(f"ratelens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.source_dir, **parameters(args.param))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
