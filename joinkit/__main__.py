"""Command line: join two headered CSV files on a column and count identical joined rows.

    python -m joinkit LEFT RIGHT COLUMN MACHINES --out DIR [--no-resume] [--raw] [--set-aside]

MACHINES is the degree of parallelism: the number of buckets each relation is
stored in before the join.  DIR receives ``buckets/``, ``joined/`` (CSV with
one header line per file) and ``counts/`` (one ``fields<TAB>count`` line per
distinct joined row).  Rerunning with the same DIR reuses the stages that were
finished with the same arguments and inputs, and redoes all others.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from joinkit.plans.program import run_join_count
from joinkit.session import build_session
from joinkit.sources.csv import read_csv, read_csv_setting_aside

MAX_MACHINES = 2147483647
# Spark stores tables in at most so many buckets; more machines share them.
MAX_BUCKETS = 100_000


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m joinkit", description=__doc__.splitlines()[0])
    parser.add_argument("left", help="left CSV file or folder (R)")
    parser.add_argument("right", help="right CSV file or folder (S)")
    parser.add_argument("column", help="join column, matched case-sensitively against both headers")
    parser.add_argument("machines", help="degree of parallelism: buckets per relation, 1 to 2^31-1")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--no-resume", action="store_true", help="redo every stage even if finished")
    parser.add_argument("--raw", action="store_true", help="split lines on every comma; quotes are ordinary characters")
    parser.add_argument("--set-aside", action="store_true", help="put lines with too few or too many fields into DIR/rejected instead of stopping")
    args = parser.parse_args(argv)
    if not (args.machines.isascii() and args.machines.isdigit() and 1 <= int(args.machines) <= MAX_MACHINES):
        parser.error(f"machines must be a whole number from 1 to {MAX_MACHINES}, got {args.machines!r}")
    return args


def _relation(spark: SparkSession, path: str, side: str, args: argparse.Namespace) -> DataFrame:
    """One input; with ``--set-aside`` its malformed lines are stored apart."""
    quote = None if args.raw else '"'
    if not args.set_aside:
        return read_csv(spark, path, quote=quote)
    good, bad = read_csv_setting_aside(spark, path, quote=quote)
    bad.write.mode("overwrite").text(f"{args.out.rstrip('/')}/rejected/{side}")
    return good


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(app_name="joinkit")
    try:
        left, right = (_relation(spark, path, side, args) for path, side in ((args.left, "R"), (args.right, "S")))
        buckets = min(int(args.machines), MAX_BUCKETS)
        run_join_count(spark, left, right, args.column, args.out.rstrip("/"), num_buckets=buckets, resume=not args.no_resume)
    except ValueError as err:
        print(f"error: {err}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
