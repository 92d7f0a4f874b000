"""Run one job over a folder of feeds from the command line.

    python -m reviewlens list
    python -m reviewlens run top_business_names /data/feeds --show 10
    python -m reviewlens run answer_requests /data/feeds --out /data/answers

``--master`` sets the Spark master (for example ``local[8]``); on a cluster leave it out and
launch with spark-submit. ``--out`` writes the result as Parquet; ``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import inspect

from reviewlens.jobs import business, dialog, opinions, recommend, reviews, storage, streams
from reviewlens.session import build_session

MODULES = (business, reviews, opinions, dialog, storage, recommend, streams)


def available_jobs() -> dict:
    """Every job function ``(spark, data_dir) -> DataFrame`` by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "data_dir"]:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reviewlens", description="Run review analytics jobs.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <feed>.parquet tables")
    run.add_argument("--master", default=None)
    run.add_argument("--shuffle-partitions", type=int, default=None)
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--out", default=None, help="write the result here as Parquet")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m reviewlens list'")
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
