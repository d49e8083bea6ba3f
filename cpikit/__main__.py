"""Run one named job from the command line.

    python -m cpikit cpi_monthly /data/prices --output /data/out/cpi_monthly
    python -m cpikit consolidate_feed_directory /landing/daily_price /data/prices --set output_dir=/data/out/feeds
    spark-submit --py-files cpikit.zip cpikit/__main__.py combined_cpi_report /data/prices

Positional arguments after the job name are passed in order (a folder of
tables, or a folder of delivered files and then the tables); ``--set
name=value`` passes a keyword argument as text.  Without ``--output`` the
first rows are printed; ``--explain`` prints the physical plan of the result
(steps a job runs before returning, such as input checks, still run).  The
job's intermediate tables are deleted at the end.  Jobs
are the public functions of
``cpikit.plans.cpi``, ``feeds``, ``price_store`` and ``store`` that
take ``spark`` and then a folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cpikit.plans import cpi, feeds, price_store, store
from cpikit.session import temporary_tables

MODULES = (cpi, feeds, price_store, store)
FOLDER_PARAMS = ("data_dir", "directory")


def jobs() -> dict:
    """``{name: function}`` of every job taking ``(spark, <folder>, ...)``."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if len(params) >= 2 and params[0] == "spark" and params[1] in FOLDER_PARAMS:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write or print its result."""
    known = jobs()
    parser = argparse.ArgumentParser(prog="cpikit", description="Run a cpikit job on folders of tables or files.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folders", nargs="+", help="the job's folder arguments, in order")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="keyword argument passed to the job as text")
    parser.add_argument("--output", help="write the result here as parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan of the result instead of computing it")
    args = parser.parse_args(argv)
    options = {}
    for item in args.set:
        name, sep, value = item.partition("=")
        if not sep:
            parser.error(f"--set expects NAME=VALUE, got {item!r}")
        options[name] = value
    spark = SparkSession.builder.appName(f"cpikit-{args.job}").getOrCreate()
    with temporary_tables(spark):
        result = known[args.job](spark, *args.folders, **options)
        if args.explain:
            result.explain("formatted")
        elif args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
