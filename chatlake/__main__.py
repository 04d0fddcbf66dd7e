"""Command line: ``python -m chatlake NAME DATA_DIR [--show N]`` runs one named job.

``python -m chatlake --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from chatlake.plans.catalog import JOBS
from chatlake.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job, printing its first rows."""
    parser = argparse.ArgumentParser(prog="chatlake", description="Run a chatlake job over a folder of tables.")
    parser.add_argument("name", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list job names")
    args = parser.parse_args(argv)
    if args.list or not args.name:
        print("\n".join(JOBS))
        return 0
    if args.name not in JOBS or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = build_session()
    df = JOBS[args.name](spark, args.data_dir)
    df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
