"""Run one job from the command line.

    python -m orderwash JOB FOLDER [--out PATH] [--show N]
    python -m orderwash --list

``JOB`` is a function name from ``orderwash.plans.jobs`` (for example
``clean_and_report`` or ``revenue_by_country``) and ``FOLDER`` holds the
input tables as Parquet.  With ``--out`` the result is written there as
Parquet (replacing earlier output); otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from orderwash.plans import jobs


def available_jobs() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    if argv is None:
        import sys

        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name in available_jobs():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    parser = argparse.ArgumentParser(prog="orderwash", description="Run an order-cleaning or reporting job "
                                     "(--list shows them all).")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("folder", help="folder holding the input tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"orderwash-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
