"""Run one job from the command line.

    python -m trendspark crossover_summary /data/landed --local --show 20
    python -m trendspark daily_signal_refresh /data/landed --local

Without ``--local`` the job uses the active (or default) session, as it would
under ``spark-submit`` with the package shipped in ``--py-files``.  Without
``--output`` the result is shown; with it, the result is written there (Parquet
by default), replacing what the folder held.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from trendspark.plans import jobs, research


def all_jobs() -> dict:
    """Every public function of the job modules that takes ``(spark, root)``, by name."""
    return {
        name: function
        for module in (jobs, research)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "root"]
    }


def job_names() -> list[str]:
    return sorted(all_jobs())


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m trendspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names(), metavar="job", help="job name, e.g. crossover_summary")
    parser.add_argument("root", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--output", help="write the result to this folder instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--local", action="store_true", help="run on a local session instead of the active one")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from trendspark.session import local_session
    from trendspark.sinks import write_table

    spark = local_session() if args.local else SparkSession.builder.getOrCreate()
    result = all_jobs()[args.job](spark, args.root)
    if args.output:
        write_table(result, args.output, args.format)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
