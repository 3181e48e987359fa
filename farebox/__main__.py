"""Run a farebox job from the command line.

    python -m farebox list
    python -m farebox run <job> --data <folder> [--out <folder>] [--show N]

``run`` writes the job's result as Parquet under ``--out`` (a new run folder)
or prints the first rows with ``--show``.
"""

from __future__ import annotations

import argparse
import sys

from farebox.jobs import catalog


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farebox")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="folder to publish the result under")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = catalog()
    if args.command == "list":
        print("\n".join(jobs))
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job}; see 'python -m farebox list'", file=sys.stderr)
        return 2
    from farebox.session import build_session
    from farebox.sources.store import publish

    spark = build_session(master=args.master, app_name=f"farebox-{args.job}")
    result = jobs[args.job](spark, args.data)
    if args.out:
        print(publish(result, args.out, args.job))
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
