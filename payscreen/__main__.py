"""Run a batch job from the command line.

    python -m payscreen list
    python -m payscreen run combined_alerts /data/screening /data/out/alerts

A job reads the tables of the data folder and its result is written as
Parquet to the output folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from payscreen import session
from payscreen.plans import behaviour, delivery, feed, reports, screening

_MODULES = (screening, feed, reports, behaviour, delivery)
_HELPERS = {"save_spend_baseline", "load_spend_baseline"}


def jobs() -> dict:
    """Job name to function of (spark, data_dir), for every batch job."""
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="payscreen", description="Payment screening jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet")
    run.add_argument("out", help="output folder (must not exist)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m payscreen list'")
    spark = session.builder(f"payscreen-{args.job}").getOrCreate()
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
