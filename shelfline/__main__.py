"""Run one lakehouse table or report from the command line.

    python -m shelfline fact_sales /data/retail --show 20
    python -m shelfline profit_margin /data/retail --out /data/reports/profit_margin

``root`` is the folder holding ``<table>.parquet`` for each raw table. With
``--out`` the result is written as Parquet (a new folder); otherwise the first
rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from shelfline.plans import governance, landing, retail, runlog, writes
from shelfline.session import build_session

PLAN_MODULES = (retail, landing, runlog, governance, writes)


def find_plan(name: str):
    """The plan function called ``name`` in one of the plan modules."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and inspect.isfunction(fn) \
                and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown table or report: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("name", help="table or report, e.g. fact_sales")
    parser.add_argument("root", help="folder holding the raw tables")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    df = find_plan(args.name)(spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
