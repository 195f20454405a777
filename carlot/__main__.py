"""Command-line entry for schedulers: run one day's batch, seed a warehouse for a span, or keep a stored one up to date.

    python -m carlot daily --sources /data/extracts --warehouse /data/dw --run-date 2024-06-30
    python -m carlot backfill --sources /data/extracts --warehouse /data/dw --start 2024-01-01 --end 2024-06-30
    python -m carlot facts --warehouse /data/dw --run-date 2024-06-30
    python -m carlot repair --sources /data/extracts --warehouse /data/dw --run-date 2024-06-30
    python -m carlot pages --warehouse /data/dw --run-date 2024-06-30
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from carlot.functions.dates import date_range
from carlot.plans import archive, daily, upkeep
from carlot.settings import cluster_conf
from carlot.sources.tables import read_sources


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="carlot")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily", help="ingest all tables for one run date, then build its facts")
    seed = sub.add_parser("backfill", help="seed lakes and facts for every day of a span")
    seed.add_argument("--start", required=True)
    seed.add_argument("--end", required=True)
    facts = sub.add_parser("facts", help="rebuild the facts of one date from the lakes")
    repair = sub.add_parser("repair", help="load the rows up to a date that committed late, and extend the facts")
    pages = sub.add_parser("pages", help="archive the report pages of one date from the stored facts")
    for p in (run, facts, repair, pages):
        p.add_argument("--run-date", required=True)
    for p in (run, seed, repair):
        p.add_argument("--sources", required=True, help="folder with one Parquet extract per table")
    for p in (run, seed, facts):
        p.add_argument("--scope", default="cumulative", choices=["cumulative", "same_day"])
    for p in (run, seed, facts, repair, pages):
        p.add_argument("--warehouse", required=True, help="root folder of the lakes and facts")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"carlot-{args.command}")
    for key, value in cluster_conf().items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    layout = daily.Layout(args.warehouse.rstrip("/"))
    if args.command == "daily":
        report = daily.run_daily_batch(spark, read_sources(spark, args.sources), layout, args.run_date, args.scope)
    elif args.command == "backfill":
        runs = date_range(args.start, args.end)
        daily.backfill(spark, read_sources(spark, args.sources), layout, runs, args.scope)
        report = {"runs": len(runs), "warehouse": layout.root}
    elif args.command == "facts":
        report = {"built": daily.build_facts_for_date(spark, layout, args.run_date, args.scope)}
    elif args.command == "repair":
        gained = upkeep.repair_late_rows(spark, read_sources(spark, args.sources), layout, args.run_date)
        report = {"gained": dict(gained.groupBy("fact").count().collect())}
    else:
        archive.archive_pages(spark, layout, [args.run_date])
        report = {"archived": args.run_date}
    print(json.dumps(report, default=str))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
