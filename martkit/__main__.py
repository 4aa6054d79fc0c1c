"""Command line: run one job over a folder of raw tables.

    python -m martkit <job> <data_dir> [--show N] [--out PATH]
    spark-submit --py-files martkit.zip martkit/__main__.py <job> <data_dir> ...

``<job>`` is any function name of the ``martkit.jobs`` modules (for example
``full_warehouse_build`` or ``skill_demand_monthly``). The result is printed
(``--show``) or written as Parquet (``--out``). ``full_warehouse_build`` exits
with status 1 when a step failed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from martkit.jobs import analytics, build, edits, learned, marts, refresh, streaming, warehouse

MODULES = (warehouse, marts, refresh, build, streaming, edits, analytics, learned)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martkit", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"martkit-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if args.job == "full_warehouse_build" and result.where("status = 'FAILED'").limit(1).count():
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
