"""Command line: list the named jobs or run one over a folder of tables.

    python -m mercato list
    python -m mercato run state_late_rate --source /data/marketplace [--show 20] [--output out/]
"""

from __future__ import annotations

import argparse
import sys

from mercato.catalog import JOBS
from mercato.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mercato")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("--source", required=True, help="folder holding the nine <table>.parquet inputs")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--output", help="also write the result as Parquet to this path")
    run.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(f"mercato-{args.name}", master=args.master)
    df = JOBS[args.name](spark, args.source)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
