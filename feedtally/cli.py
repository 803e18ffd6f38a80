"""Command-line runner: ``python -m feedtally REPORT TABLES_DIR [OUTPUT]``.

Runs one report or job over the tables in TABLES_DIR and writes the result as
Parquet to OUTPUT (replacing it), or prints the first rows when no output is
given. ``python -m feedtally --list`` lists the reports.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from feedtally.session import build_session

PLAN_MODULES = ["recharge", "topups", "sales", "text", "positions", "analytics", "jobs"]
HELPERS = {"facts", "all_records", "record_outcomes", "load_dictionary", "load_index"}


def reports() -> dict:
    """Report name -> function(spark, tables_dir), from the plan modules."""
    out = {}
    for mod in PLAN_MODULES:
        m = importlib.import_module(f"feedtally.plans.{mod}")
        for name, f in inspect.getmembers(m, inspect.isfunction):
            if f.__module__ == m.__name__ and name not in HELPERS and not name.startswith("_") and \
                    list(inspect.signature(f).parameters) == ["spark", "tables_dir"]:
                out[name] = f
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedtally", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without an output path")
    args = parser.parse_args(argv)
    available = reports()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if not args.report or not args.tables_dir or args.report not in available:
        parser.error(f"give a report ({', '.join(sorted(available))}) and a tables folder")
    spark = build_session(f"feedtally-{args.report}", master=args.master)
    df = available[args.report](spark, args.tables_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
