"""Command line: build the stored tables, merge a late delivery, or write a
report, with ``spark-submit`` or ``python -m meterflow``.

    python -m meterflow build   --input DIR --root DIR
    python -m meterflow refresh --input DIR --root DIR --bronze DIR
    python -m meterflow report  NAME --input DIR --out DIR

``--input`` holds ``trips.parquet``, ``late_trips.parquet`` and
``zone_lookup.parquet``.  ``build`` lands nothing: it cleans the raw trips
into ``ROOT/silver_trips`` and writes the summary tables.  ``refresh``
merges the late delivery into the landed raw trips at ``--bronze`` and
rebuilds only the months it touched.  ``report`` writes any batch job of
:mod:`meterflow.plans.jobs` as Parquet to a new folder ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from meterflow.plans import jobs, pipeline
from meterflow.plans.tables import bronze, late, zones
from meterflow.sources.files import fresh_dir


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterflow")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="clean raw trips and write the summary tables")
    b.add_argument("--input", required=True)
    b.add_argument("--root", required=True)
    b.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "resume"])
    r = sub.add_parser("refresh", help="merge the late delivery and refresh the months it touched")
    r.add_argument("--input", required=True)
    r.add_argument("--root", required=True)
    r.add_argument("--bronze", required=True, help="landed raw trips (year=/month= folders)")
    p = sub.add_parser("report", help="write one report as Parquet")
    p.add_argument("name", choices=report_names())
    p.add_argument("--input", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"meterflow-{args.command}").getOrCreate()
    if args.command == "build":
        report = pipeline.build_gold_tables(
            spark, bronze(spark, args.input), zones(spark, args.input), args.root, mode=args.mode
        )
        print(f"built under {report.root}; skipped {report.skipped or 'nothing'}")
    elif args.command == "refresh":
        merged = pipeline.refresh_late_months(
            spark,
            args.bronze,
            late(spark, args.input),
            zones(spark, args.input),
            args.root,
            fresh_dir(spark, "staging"),
        )
        print(
            f"delivered {merged.delivered_rows}, re-sent {merged.resent_rows}, "
            f"added {merged.added_rows}; refreshed {merged.months}"
        )
    else:
        getattr(jobs, args.name)(spark, args.input).write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.name} to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
