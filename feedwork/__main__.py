"""Run one job from the command line.

    python -m feedwork payments.card_fraud_alerts /data/landed [--out /data/results/alerts] [--master local[8]]

Without ``--out`` the first rows are shown; with it the result is written as Parquet
to a new folder (an existing folder is never replaced).
"""

from __future__ import annotations

import argparse
import importlib

from feedwork.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m feedwork", description="Run one feedwork job.")
    parser.add_argument("job", help="<module>.<function> under feedwork.plans, e.g. payments.card_fraud_alerts")
    parser.add_argument("base_dir", help="folder holding the landed <feed>.parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default="local[*]", help="Spark master when no cluster session is configured")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"feedwork.plans.{module}"), name)
    spark = build_session(args.master)
    result = job(spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
