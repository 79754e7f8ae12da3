"""Run one job from the command line.

    python -m gridlake JOB ROOT [--start DATE] [--end DATE] [--enforce] [--lake PATH] [--out PATH] [--show N] [--local]
    spark-submit -m gridlake ...   (or any launcher that runs this module)

``ROOT`` is the folder with the input tables. ``--lake`` names a standing lakehouse: ``feed_to_gold`` brings it up to
date, and every other job then reads its stored tables instead of ``ROOT``. Jobs that take a date range run for
``--start`` to ``--end``; with ``--enforce``, gates and gated runs end with an error if a check fails. The result is written as
Parquet to ``--out`` or shown on the console. Without ``--local`` the
session comes from the launcher's configuration (``getOrCreate``); with it,
a local session is started.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from gridlake import jobs
from gridlake.plans.standing import ensure_tables
from gridlake.plans.store import Lakehouse
from gridlake.session import local_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gridlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--local", action="store_true", help="start a local session")
    parser.add_argument("--start", help="first date, as YYYY-MM-DD")
    parser.add_argument("--end", help="last date, as YYYY-MM-DD")
    parser.add_argument("--lake", help="location of a standing lakehouse")
    parser.add_argument("--enforce", action="store_true", help="fail if a check fails")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    given = {k: v for k in ("start", "end", "enforce") if (v := getattr(args, k))}
    takes_lake = "lake" in inspect.signature(job).parameters
    if takes_lake and not args.lake:
        parser.error(f"{args.job} needs --lake")
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{min(unknown)}")
    spark = local_session() if args.local else SparkSession.builder.getOrCreate()
    if takes_lake:
        given["lake"] = args.lake
    elif args.lake:
        args.root = Lakehouse(spark, args.lake, standing=True)
        ensure_tables(args.root)
    result = job(spark, args.root, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
