"""Run one named job from the command line.

    python -m orderpulse <job> <tables_dir> [--output PATH] [--show N]

``tables_dir`` holds the input tables as ``<name>.parquet``. The job's result is shown,
or written as Parquet to ``--output``. Jobs write their own tables below
``spark.checkpoint.dir``, which must name a folder every executor can reach; pass it with
``--conf spark.checkpoint.dir=...`` to ``spark-submit`` or with ``--checkpoint-dir`` here.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from orderpulse.plans import jobs


def available_jobs() -> dict:
    """Job functions of ``orderpulse.plans.jobs`` that take ``(spark, tables_dir)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="orderpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--checkpoint-dir", help="shared folder for job tables, if the session names none")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"orderpulse-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
