"""Command line: ``python -m spokewise <job> <root> [--output PATH] [--show N]``.

Runs one job from :mod:`spokewise.jobs` over the raw tables in ``root`` and
either writes the result as Parquet to ``--output`` or prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from spokewise import jobs
from spokewise.session import apply_scale_settings


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spokewise", description="Run a retail analytics job on Spark.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument(
        "--keep-settings",
        action="store_true",
        help="do not size shuffles and scan splits from the input (see spokewise.session.scale_settings)",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"spokewise-{args.job}").getOrCreate()
    if not args.keep_settings:
        apply_scale_settings(spark, args.root)
    result = getattr(jobs, args.job)(spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
