"""Run one job from the command line and write its result as Parquet.

    python -m touchline squad_overview /data/league /data/reports/squad_overview
    python -m touchline expiring_contracts /data/league /data/reports/expiring --as-of "2025-01-15 08:00:00" --months 6
    python -m touchline transfer_day /data/forms /data/reports/transfers --store /data/published
    python -m touchline squad_overview /data/published /data/reports/after_transfers

The league may be a folder of tables or a store of published versions, of which
the newest is read.

The session comes from ``spark-submit`` or the local defaults; workflows and
streams also need ``spark.checkpoint.dir`` to name shared storage.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from touchline import jobs
from touchline.sources.versions import newest

OPTIONS = ("as_of", "season", "months", "store", "old", "new")


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="touchline", description="Run a league job and write its result.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("league", help="folder holding <table>.parquet for every league table and form log")
    parser.add_argument("output", help="new folder for the result (must not exist)")
    parser.add_argument("--as-of", help="the instant that counts as now, such as 2025-01-15 or '2025-01-15 08:00:00'")
    parser.add_argument("--season", type=int, help="the season to report")
    parser.add_argument("--months", type=int, help="how many months ahead to look")
    parser.add_argument("--store", help="where to publish the changed league")
    parser.add_argument("--old", help="the league to compare with, a folder or a store")
    parser.add_argument("--new", help="the league to compare, a folder or a store")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    given = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    if unknown := sorted(set(given) - set(inspect.signature(job).parameters)):
        parser.error(f"{args.job} takes no {', '.join(unknown)}")
    spark = SparkSession.builder.appName(f"touchline-{args.job}").getOrCreate()
    job(spark, newest(spark, args.league), **given).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
