"""Run one job over a data folder from the command line.

    python -m firmlens top_weighted /data/reviews --show 10
    python -m firmlens merge_review_sources /data/reviews --output /data/out/merged
    python -m firmlens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from firmlens.plans import (
    approximate,
    cleaning,
    csv_files,
    employers,
    insights,
    keywords,
    leaderboards,
    lines,
    models,
    profiles,
    review_tables,
)
from firmlens.session import build_session
from firmlens.streaming import runs as streaming

MODULES = (
    leaderboards, profiles, keywords, cleaning, lines, csv_files, approximate, models, streaming,
    insights, review_tables, employers,
)


def jobs() -> dict:
    """Every ``run_<name>(spark, data_dir)`` function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="firmlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default from spark-submit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(available))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    spark = build_session(args.master, app_name=f"firmlens-{args.job}")
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
