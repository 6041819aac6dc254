"""Run one warehouse job: ``python -m yardstar <job> <source_dir> [--rows N]``.

``python -m yardstar list`` names the jobs. The result is shown on the
console; jobs that load or publish tables write them under the warehouse
folder (``spark.yardstar.warehouse.dir``).
"""

from __future__ import annotations

import argparse
import sys

from yardstar.jobs import JOBS
from yardstar.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="yardstar")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet feeds")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.source_dir:
        parser.error("give a job name from 'list' and a source folder")
    spark = get_session(args.master)
    JOBS[args.job](spark, args.source_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
