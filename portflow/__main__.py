"""Command line: list the queries, run one, or refresh the dashboard tables.

    python -m portflow list
    python -m portflow run top_entry_points --data /path/to/tables [--out out.csv] [--set year=2022] [--show 20]
    python -m portflow refresh --data /path/to/tables --out /path/to/dashboard
    python -m portflow flow-csv --arrivals arrivals.csv --poe poe.csv --countries countries.csv --out /path/to/flow
"""

from __future__ import annotations

import argparse
import json
import sys

from portflow.catalog import QUERIES
from portflow.session import build_session


def _setting(text: str) -> tuple[str, object]:
    """A query parameter: numbers and true/false typed, anything else as text."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="portflow")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("name", choices=sorted(QUERIES))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as headed CSV")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the query, such as year=2022")
    ref = sub.add_parser("refresh", help="rerun every job and republish the dashboard tables")
    ref.add_argument("--data", required=True)
    ref.add_argument("--out", required=True)
    flow = sub.add_parser("flow-csv", help="run the flow job over headed CSV files")
    for name in ("arrivals", "poe", "countries", "out"):
        flow.add_argument(f"--{name}", required=True)
    p.add_argument("--master", help="Spark master, for example local[8]")
    args = p.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(sorted(QUERIES)))
        return 0
    spark = build_session(args.master)
    if args.cmd == "run":
        df = QUERIES[args.name](spark, args.data, **dict(map(_setting, args.set)))
        if args.out:
            from portflow.sources.csv import csv_sink

            csv_sink(df, args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    if args.cmd == "flow-csv":
        from portflow.plans.csv_flow import flow_from_csv

        print(f"{flow_from_csv(spark, args.arrivals, args.poe, args.countries, args.out).count()} rows of detail under {args.out}")
        return 0
    from portflow.plans.jobs import refresh

    results = refresh(spark, args.data, args.out)
    for table, path, status, n in results:
        print(f"{table}\t{status}\t{n}\t{path}")
    return int(any(status != "ok" for _, _, status, _ in results))


if __name__ == "__main__":
    sys.exit(main())
