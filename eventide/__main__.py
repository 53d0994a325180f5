"""Run one job from the command line.

    python -m eventide list
    python -m eventide <job> <tables_dir> [--set NAME=VALUE ...] [--output PATH] [--show N] [--master URL]

The job reads the ``<name>.parquet`` tables in ``tables_dir``. With ``--output`` the
result is written there as Parquet; otherwise the first ``--show`` rows are printed. ``--set``
gives a parameter of the job: its interval (``--set start=2015-01-06T14:00``) or the lasting folder
of its tables (``--set target=/warehouse/events``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from eventide.jobs import available_jobs


def job_options(function: Callable, settings: list[str]) -> dict:
    """``NAME=VALUE`` settings as arguments, read like the default of the parameter they name."""
    defaults = {name: p.default for name, p in list(inspect.signature(function).parameters.items())[2:]}
    options = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in defaults:
            raise ValueError(f"no parameter {name!r}; there are {sorted(defaults)}")
        default = defaults[name]
        readable = isinstance(default, dt.date)
        options[name] = type(default).fromisoformat(value) if readable \
            else value if default is None else type(default)(value)
    return options


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventide", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <name>.parquet tables")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, such as start, first, last, day or target")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        for name, function in jobs.items():
            summary = (function.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; try 'list' ({len(jobs)} jobs)")

    try:
        options = job_options(jobs[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"eventide-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
