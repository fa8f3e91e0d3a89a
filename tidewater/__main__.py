"""Run one job from the command line and write its result.

    python -m tidewater JOB TABLES_DIR OUTPUT [--format parquet|json|csv] [--master local[8]]
    python -m tidewater --list

``TABLES_DIR`` holds the stored tables (``<name>.parquet``); the result is written to
``OUTPUT`` (replaced).  Jobs are the functions of ``tidewater.plans`` and
``tidewater.streaming.products`` that take ``(spark, tables_dir)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import catalog, customers, exports, products, quality, stock
from .streaming import products as streaming_products

MODULES = (products, catalog, customers, stock, exports, quality, streaming_products)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"] and all(
                    p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                    if p.name not in ("spark", "tables")):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            summary = (inspect.getdoc(fn) or "").split("\n\n")[0].replace("\n", " ")
            print(f"{name}: {summary}")
        return 0
    if args.job not in registry or not (args.tables and args.output):
        parser.error("give a job from --list, a tables folder and an output folder")
    from .session import get_session
    spark = get_session(f"tidewater-{args.job}", master=args.master)
    result = registry[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        from .sinks.files import CSV_WRITE_OPTIONS
        writer = writer.options(**CSV_WRITE_OPTIONS)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
