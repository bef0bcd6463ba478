"""Run one job from the command line.

    python -m ordercraft daily_sales_kpi /data/shop --show 20
    python -m ordercraft top_products /data/shop --output /data/reports/top_products
    python -m ordercraft            (lists the jobs)
"""

from __future__ import annotations

import argparse

from .catalog import job, job_names
from .session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ordercraft", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name; omit it to list the jobs")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    if not args.job:
        print("\n".join(job_names()))
        return
    if not args.root:
        parser.error("a table root folder is required")
    spark = build_session(args.master or "local[*]", app=f"ordercraft-{args.job}",
                          shuffle_partitions=args.shuffle_partitions)
    result = job(args.job)(spark, args.root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
