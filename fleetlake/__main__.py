"""Run one job over a folder of extracts: ``python -m fleetlake JOB FOLDER [--output PATH]``.

JOB is the name of a job function in ``fleetlake.plans`` (for example
``route_profitability`` or ``silver_trips``). The result is shown, or written as
Parquet to ``--output``, which must be a new path. ``--set NAME=VALUE`` gives a job one of its
further parameters, such as ``k``, ``as_of`` or ``max_rejects``. A load in which a table failed
ends with exit code 1.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from pyspark.sql import SparkSession

PLAN_MODULES = ("explore", "checks", "bronze", "silver", "gold", "reports", "network", "learn", "streams", "dispatch", "warehouse")
# Jobs that report a status per table.
LOAD_JOBS = ("load_reference_group", "load_transaction_group", "load_bronze_layer", "load_bronze_text_files",
             "warehouse_refresh")


def jobs() -> dict:
    found = {}
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"fleetlake.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if fn.__module__ == mod.__name__ and names[:2] == ["spark", "data_dir"] \
                    and not extra_required and not name.startswith("_"):
                found[name] = fn
    return found


def parameter(job, text: str) -> tuple[str, object]:
    """NAME=VALUE as the job's parameter takes it: dates as 2024-12-31, numbers, else text."""
    name, _, value = text.partition("=")
    known = inspect.signature(job).parameters
    if name not in list(known)[2:]:
        raise SystemExit(f"{job.__name__} has no parameter {name!r}; it takes {', '.join(list(known)[2:]) or 'none'}")
    for read in (int, float, dt.date.fromisoformat):
        try:
            return name, read(value)
        except ValueError:
            continue
    return name, value


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="fleetlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the <table>.parquet extracts")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it; "
                                         "the path must not exist yet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="parameters",
                        help="a further parameter of the job")
    args = parser.parse_args(argv)
    given = dict(parameter(available[args.job], p) for p in args.parameters)
    spark = SparkSession.builder.appName(f"fleetlake-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder, **given)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    if args.job in LOAD_JOBS and not result.where("status = 'failed'").isEmpty():
        raise SystemExit(1)


if __name__ == "__main__":
    main()
