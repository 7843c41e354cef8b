"""Batch entry point: run one report over a folder of tables and store it as Parquet.

    python -m tidewater course_engagement /data/tables /data/out/engagement
    python -m tidewater --list

Every function ``plans.<module>.<name>(spark, table_dir)`` is a report. The output path
must be new; existing output is never replaced.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import tidewater.plans as plans_pkg
from tidewater.session import build_session


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """All plan functions taking (spark, table_dir), by name."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"{plans_pkg.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "table_dir"] and all(
                p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("table_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out_path", nargs="?", help="new folder for the Parquet output")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    available = reports()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.report and args.table_dir and args.out_path) or args.report not in available:
        parser.error("give a known report, a table folder and an output path (see --list)")
    session = spark or build_session(app=f"tidewater-{args.report}", master=args.master)
    available[args.report](session, args.table_dir).write.parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
