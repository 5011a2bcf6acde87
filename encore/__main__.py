"""Run one job from the command line (for example under ``spark-submit``).

    python -m encore JOB FOLDER [--output PATH] [--show N] [--set NAME=VALUE ...]

``FOLDER`` holds the job's input tables (``<table>.parquet``).  The result is
written as Parquet to ``--output`` (the folder must not exist yet) or, without
it, its first ``--show`` rows are printed.  ``--set`` passes a job parameter,
such as ``mode=insert`` or ``warehouse=/path``.  The exit code is 1 if a load
refused a feed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from encore import jobs
from encore.session import RECOMMENDED_CONF


def available() -> dict:
    """Jobs of :mod:`encore.jobs`: public functions taking (spark, folder, ...)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def _param(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    if value.isdigit():
        return name, int(value)
    return name, value


def main(argv: list[str] | None = None) -> int:
    known = available()
    parser = argparse.ArgumentParser(prog="python -m encore", description="Run one encore job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"encore {args.job}").getOrCreate()
    explicit = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        # Settings given explicitly (for example with --conf) win.
        if not explicit.contains(key):
            spark.conf.set(key, value)
    jobs.refusals.clear()
    result = known[args.job](spark, args.folder, **dict(_param(p) for p in args.set))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 1 if jobs.refusals else 0


if __name__ == "__main__":
    sys.exit(main())
