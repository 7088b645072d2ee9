"""Command line: run the layer jobs with spark-submit or python -m inspectra.

    python -m inspectra refresh RAW_ROOT WAREHOUSE_ROOT [--gate] [--run-id ID] [--raw-format csv]
    python -m inspectra silver RAW_ROOT SILVER_ROOT [--run-id ID] [--raw-format csv]
    python -m inspectra gold SILVER_ROOT GOLD_ROOT

The Spark session comes from the submitting environment (master, memory,
``spark.checkpoint.dir``); nothing is configured here.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from inspectra.plans import layers
from inspectra.sources.tables import table_path


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="inspectra", description="Vehicle-inspection layer jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="raw to Silver to Gold, then register Gold")
    refresh.add_argument("raw_root")
    refresh.add_argument("warehouse_root")
    refresh.add_argument("--gate", action="store_true", help="write nothing when a quality rule fails")
    silver = sub.add_parser("silver", help="raw to Silver only")
    silver.add_argument("raw_root")
    silver.add_argument("silver_root")
    gold = sub.add_parser("gold", help="Silver to Gold only")
    gold.add_argument("silver_root")
    gold.add_argument("gold_root")
    for p in (refresh, silver):
        p.add_argument("--run-id", default=None)
        p.add_argument("--raw-format", default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"inspectra-{args.command}").getOrCreate()
    if args.command == "refresh":
        counts = layers.refresh(spark, args.raw_root, args.warehouse_root, gate=args.gate,
                                run_id=args.run_id, raw_fmt=args.raw_format)
        for row in counts.orderBy("table_name").collect():
            print(f"{row['table_name']}\t{row['row_count']}")
    elif args.command == "silver":
        layers.bronze_to_silver(spark, args.raw_root, args.silver_root,
                                table_path(args.silver_root, layers.RESULTS), args.run_id,
                                raw_fmt=args.raw_format)
    else:
        layers.silver_to_gold(spark, args.silver_root, args.gold_root)
    return 0


if __name__ == "__main__":
    sys.exit(main())
