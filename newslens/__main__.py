"""Run one job from the command line.

    python -m newslens list
    python -m newslens <job> <data_dir> [--output PATH] [--show N]

``<job>`` is a job name such as ``sentiment_per_minute`` (any ``*_job`` in
``newslens.plans``), ``<data_dir>`` a folder of ``<table>.parquet``.  With
``--output`` the result is written there as Parquet; otherwise its first rows
are shown.
"""

from __future__ import annotations

import argparse
import sys

from newslens.plans import (corpus, entry, evaluation, feed, features, reconciliation, reports, streams, terms, topic,
                            training)
from newslens.session import build_session

MODULES = (corpus, features, feed, topic, reports, terms, evaluation, training, reconciliation, streams, entry)


def jobs() -> dict:
    """Every job of the package by name (the function name without ``_job``)."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_job"):
                found[name[:-len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    """Run the command line; returns the exit status."""
    parser = argparse.ArgumentParser(prog="newslens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error("unknown job or missing data folder; try: python -m newslens list")
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
