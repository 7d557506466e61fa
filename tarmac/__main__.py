"""Run one job from the command line.

    python -m tarmac JOB DATA_DIR [--out PATH] [--show N]

JOB is the name of a job function in ``tarmac.plans`` or
``tarmac.streaming`` (for example ``top_destination_airports_report``), and
DATA_DIR the folder holding the tables. With ``--out`` the result is written
as Parquet to a new folder PATH; otherwise its first N rows are printed.
``python -m tarmac --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tarmac.plans import (
    airports,
    classifier,
    cleaning,
    coordinates,
    enrichment,
    estimates,
    filings,
    forecasts,
    loading,
    names,
    network,
    quality,
    reports,
    traffic,
)
from tarmac.streaming import filing_jobs, flight_jobs

MODULES = [
    reports, traffic, enrichment, coordinates, airports, network, filings, forecasts, cleaning, quality, names, classifier,
    estimates, loading, flight_jobs, filing_jobs,
]


def jobs() -> dict:
    """Every public function of the job modules whose first two
    parameters are ``spark`` and ``data_dir``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tarmac", description="Run one tarmac job.")
    parser.add_argument("job", nargs="?", help="job name, for example top_destination_airports_report")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not args.job or not args.data_dir:
        parser.error("JOB and DATA_DIR are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tarmac-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
