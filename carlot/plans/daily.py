"""The daily batch: ingest the seven tables for a run date, then build that date's facts.

``run_daily_batch`` is the job a scheduler calls once per date. It is
idempotent: rerunning a date finds nothing new to ingest and rewrites the
date's fact partitions with the same rows, so a run stopped midway is
finished by running it again. ``backfill`` produces the same lakes and facts
for a whole span of dates in one set-based pass per table, which is how a
new warehouse is seeded without hundreds of small jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carlot.functions.dates import date_range, parse_run_date, parts_to_date
from carlot.operators import facts as fx
from carlot.operators.ingest import incremental_ingest, partition_dates, record_load, replay_many, write_lake_span
from carlot.schemas import (REVIEW_FACT_SCHEMA, SOURCE_TABLES, TRANSACTION_FACT_SCHEMA, lake_schema)
from carlot.plans.warehouse import SPAN_END, SPAN_START, fact_sql, lake_sql
from carlot.sources.lake import replace_partition, scan_day, scan_partitioned, write_partitions
from carlot.sources.tables import read_sources
from carlot.workspace import new_work_dir, store

FACTS = {
    "transaction_fact": (fx.TRANSACTION_FACT, "dealer_transactions", TRANSACTION_FACT_SCHEMA),
    "review_fact": (fx.REVIEW_FACT, "reviews", REVIEW_FACT_SCHEMA),
}


@dataclass(frozen=True)
class Layout:
    """Folder layout of one warehouse: a lake per source table, a folder per fact and one for the report pages."""

    root: str

    def lake(self, table: str) -> str:
        return f"{self.root}/lake/{table}"

    def fact(self, name: str) -> str:
        return f"{self.root}/warehouse/{name}"

    def rejects(self, name: str) -> str:
        return f"{self.root}/warehouse/{name}_rejects"

    @property
    def pages(self) -> str:
        return f"{self.root}/warehouse/report_pages"


def read_lake(spark: SparkSession, layout: Layout, table: str) -> DataFrame:
    return scan_partitioned(spark, layout.lake(table), lake_schema(table))


def read_fact(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    return scan_partitioned(spark, layout.fact(name), FACTS[name][2])


def read_rejects(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """The loaded rows that a fact leaves out, with the reason."""
    return scan_partitioned(spark, layout.rejects(name), f"{FACTS[name][0].key_alias} long, reason string, load_date date")


def _lakes_upto(spark, layout, run_date, table):
    """The rows of a fact lake and both dimensions with a load date on or before ``run_date`` (partition-pruned)."""
    return [read_lake(spark, layout, t).where(parts_to_date() <= F.lit(run_date)) for t in (table, "customers", "car_models")]


def _split_classified(classified: DataFrame, spec: fx.FactSpec) -> tuple[DataFrame, DataFrame]:
    fact = classified.where(F.col("reject_reason").isNull()).select(*spec.columns)
    rejects = classified.where(F.col("reject_reason").isNotNull()).select(
        spec.key_alias, "load_date", F.col("reject_reason").alias("reason"))
    return fact, rejects


def build_facts_for_date(spark: SparkSession, layout: Layout, run_date, scope: str = "cumulative", names=tuple(FACTS)) -> dict:
    """Rebuild one date's partitions of the named facts and their rejects from the lakes; return the fact row counts."""
    day = parse_run_date(run_date)
    counts = {}
    for name in names:
        spec, table, _ = FACTS[name]
        lake, customers, models = _lakes_upto(spark, layout, day, table)
        # The fact and its rejects come from one join, stored for the two writes.
        classified = store(fx.classify_facts(lake.where(parts_to_date() == F.lit(day)), customers, models, spec, scope), name)
        fact, rejects = _split_classified(classified, spec)
        written = Observation()
        replace_partition(fact.observe(written, F.count(F.lit(1)).alias("n")), layout.fact(name),
                          dict(zip(spec.partition_columns, (day.year, day.month, day.day))))
        replace_partition(rejects, layout.rejects(name), {"load_date": day})
        counts[name] = written.get["n"]
    return counts


def run_daily_batch(spark: SparkSession, sources: dict[str, DataFrame], layout: Layout, run_date,
                    scope: str = "cumulative") -> dict:
    """Ingest every source table for ``run_date``, then build its facts; return what was done."""
    day = parse_run_date(run_date)
    loaded = {t: incremental_ingest(spark, sources[t], layout.lake(t), day) for t in SOURCE_TABLES}
    built = build_facts_for_date(spark, layout, day, scope)
    return {"load_date": day, "loaded": loaded, "built": built}


def backfill(spark: SparkSession, sources: dict[str, DataFrame], layout: Layout, runs,
             scope: str = "cumulative", names=tuple(FACTS)) -> None:
    """Seed lakes of ``sources`` and the named facts with what daily runs on ``runs`` would have produced.

    Repeating a backfill replaces its dates. A lake that already holds other
    dates is refused before anything is written: it was loaded by a different
    series of runs, and its rows would be loaded again under new dates.
    """
    runs = [parse_run_date(r) for r in runs]
    for t in sources:
        other = next((d for d in partition_dates(spark, layout.lake(t)) if dt.date(*d) not in set(runs)), None)
        if other:
            raise ValueError(f"the lake of {t} already holds {dt.date(*other)}, which is not among the dates to backfill")
    for t, lake in replay_many(sources, runs).items():
        written = Observation()
        write_lake_span(lake.observe(written, F.max("id").alias("mark")), layout.lake(t))
        if written.get["mark"] is not None:
            record_load(spark, layout.lake(t), max(runs), written.get["mark"])
    for name in names:
        spec, table, _ = FACTS[name]
        lakes = [read_lake(spark, layout, t) for t in (table, "customers", "car_models")]
        # Stored by date, so that neither write moves the rows again.
        fact, rejects = _split_classified(store(fx.classify_facts(*lakes, spec, scope).hint("rebalance", "load_date"), name), spec)
        _replace_table(fact, read_fact(spark, layout, name), layout.fact(name), spec.partition_columns)
        _replace_table(rejects, read_rejects(spark, layout, name), layout.rejects(name), ["load_date"])


def _replace_table(rows: DataFrame, stored: DataFrame, path: str, columns) -> None:
    """Make ``rows`` the whole table; a partition of the ``stored`` one that gets no rows ends up empty."""
    dates = lambda df: {tuple(r) for r in df.select(*columns).distinct().collect()}
    before = dates(stored)
    write_partitions(rows, path, columns)
    for old in before - dates(rows) if before else ():
        replace_partition(rows.limit(0), path, dict(zip(columns, old)))


def batch_report(spark: SparkSession, layout: Layout, runs) -> DataFrame:
    """One row per run date: ids loaded per table, fact rows and revenue, read from the stored tables."""
    days = sorted(parse_run_date(r) for r in runs)
    calendar = spark.createDataFrame([(d,) for d in days], "load_date date")

    def loaded(table, out):
        return (read_lake(spark, layout, table).groupBy(parts_to_date().alias("load_date"))
                .agg(F.count("id").alias(out)))

    tx = read_fact(spark, layout, "transaction_fact")
    tx_rows = tx.groupBy(parts_to_date("transaction_").alias("load_date")).agg(
        F.count(F.lit(1)).alias("transaction_fact_rows"), F.sum("amount").alias("revenue"))
    rv_rows = read_fact(spark, layout, "review_fact").groupBy(parts_to_date("review_").alias("load_date")).agg(
        F.count(F.lit(1)).alias("review_fact_rows"))
    report = calendar
    # Every side has at most one row per calendar day: small joins.
    for part in (loaded("dealer_transactions", "transactions_loaded"), loaded("reviews", "reviews_loaded"),
                 loaded("customers", "customers_loaded"), loaded("car_models", "car_models_loaded"),
                 tx_rows, rv_rows):
        report = report.join(part, "load_date", "left")
    counts = ["transactions_loaded", "reviews_loaded", "customers_loaded", "car_models_loaded",
              "transaction_fact_rows", "review_fact_rows"]
    return report.select("load_date", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts], "revenue")


# ---------------------------------------------------------------- queries

SPAN = (SPAN_START, SPAN_END)


def _seeded_layout(spark: SparkSession, source_root: str, tables=None) -> Layout:
    layout = Layout(new_work_dir(spark, "warehouse"))
    sources = read_sources(spark, source_root)
    if tables is None:
        backfill(spark, {t: sources[t] for t in SOURCE_TABLES}, layout, date_range(*SPAN))
    else:
        for t, lake in replay_many({t: sources[t] for t in tables}, date_range(*SPAN)).items():
            write_lake_span(lake, layout.lake(t))
    return layout


def daily_batch_end_to_end(spark: SparkSession, source_root: str) -> DataFrame:
    """Lakes and facts for every date of the span, stored, with a per-date report."""
    layout = _seeded_layout(spark, source_root)
    return batch_report(spark, layout, date_range(*SPAN))


def lake_root_scan(spark: SparkSession, source_root: str) -> DataFrame:
    """The stored transactions lake read back from its root."""
    layout = _seeded_layout(spark, source_root, ["dealer_transactions"])
    return read_lake(spark, layout, "dealer_transactions")


def single_day_scan(spark: SparkSession, source_root: str) -> DataFrame:
    """The reviews loaded on the last day of the span, read from the stored lake."""
    layout = _seeded_layout(spark, source_root, ["reviews"])
    return scan_day(spark, layout.lake("reviews"), SPAN[1], lake_schema("reviews"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _loaded_sql(table: str, out: str) -> str:
    return f"(SELECT load_date, count(*) AS {out} FROM {lake_sql(table)} GROUP BY load_date)"


DAILY_BATCH_END_TO_END_SQL = f"""
WITH cal AS (SELECT CAST(d AS DATE) AS load_date FROM generate_series(DATE '{SPAN_START}', DATE '{SPAN_END}',
             INTERVAL 1 DAY) g(d)),
tx AS (SELECT make_date(transaction_year, transaction_month, transaction_day) AS load_date,
              count(*) AS transaction_fact_rows, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
       FROM ({fact_sql('dealer_transactions')}) GROUP BY 1),
rv AS (SELECT make_date(review_year, review_month, review_day) AS load_date, count(*) AS review_fact_rows
       FROM ({fact_sql('reviews')}) GROUP BY 1)
SELECT cal.load_date, coalesce(a.transactions_loaded, 0) AS transactions_loaded,
       coalesce(b.reviews_loaded, 0) AS reviews_loaded, coalesce(c.customers_loaded, 0) AS customers_loaded,
       coalesce(m.car_models_loaded, 0) AS car_models_loaded,
       coalesce(tx.transaction_fact_rows, 0) AS transaction_fact_rows,
       coalesce(rv.review_fact_rows, 0) AS review_fact_rows, tx.revenue
FROM cal
LEFT JOIN {_loaded_sql('dealer_transactions', 'transactions_loaded')} a USING (load_date)
LEFT JOIN {_loaded_sql('reviews', 'reviews_loaded')} b USING (load_date)
LEFT JOIN {_loaded_sql('customers', 'customers_loaded')} c USING (load_date)
LEFT JOIN {_loaded_sql('car_models', 'car_models_loaded')} m USING (load_date)
LEFT JOIN tx USING (load_date) LEFT JOIN rv USING (load_date)"""
LAKE_ROOT_SCAN_SQL = f"""SELECT *, CAST(year(load_date) AS INT) AS year, CAST(month(load_date) AS INT) AS month,
    CAST(day(load_date) AS INT) AS day FROM {lake_sql('dealer_transactions')}""".replace("SELECT *,", "SELECT * EXCLUDE (load_date),")
SINGLE_DAY_SCAN_SQL = f"SELECT * EXCLUDE (load_date) FROM {lake_sql('reviews')} WHERE load_date = DATE '{SPAN_END}'"
