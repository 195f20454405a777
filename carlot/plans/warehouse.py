"""The dealership warehouse: lakes of the seven source tables and the two daily facts.

``Warehouse`` reads the source extracts under one folder and derives, lazily,
what the daily ingest over a span of run dates leaves in each lake and the
transaction and review facts built on those lakes. Query functions below take
``(spark, source_root)`` and return DataFrames; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions.dates import date_range
from carlot.operators import facts as fx
from carlot.operators.ingest import load_plans, replay_with_plan
from carlot.operators.ranking import top_k
from carlot.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from carlot.sources.tables import read_source
from carlot.workspace import materialize, store

SPAN_START = "2024-01-01"
SPAN_END = "2024-06-30"


class Warehouse:
    """Lazily built lakes and facts for daily runs over ``runs`` (every day of the span by default)."""

    def __init__(self, spark: SparkSession, source_root: str, runs=None, catch_late: bool = False):
        self.spark = spark
        self.source_root = source_root
        self.runs = list(runs) if runs is not None else date_range(SPAN_START, SPAN_END)
        self.catch_late = catch_late
        self._sources: dict[str, DataFrame] = {}
        self._lakes: dict[str, DataFrame] = {}
        self._plans: dict[str, DataFrame] = {}

    def source(self, table: str) -> DataFrame:
        if table not in self._sources:
            self._sources[table] = read_source(self.spark, self.source_root, table)
        return self._sources[table]

    def prepare(self, *tables: str) -> None:
        """Plan the lakes of several tables together (one aggregation job for all)."""
        missing = [t for t in tables if t not in self._lakes]
        if missing:
            plans = materialize(load_plans({t: self.source(t) for t in missing}, self.runs, catch_late=self.catch_late))
            for t in missing:
                self._plans[t] = plans.where(F.col("table") == t)
                self._lakes[t] = replay_with_plan(self.source(t), self._plans[t])

    def lake(self, table: str) -> DataFrame:
        self.prepare(table)
        return self._lakes[table]

    def load_plan(self, table: str) -> DataFrame:
        """Per commit day of a source table: the run that first sees it and the mark to beat."""
        self.prepare(table)
        return self._plans[table]

    def transaction_fact(self, scope: str = "cumulative") -> DataFrame:
        self.prepare("dealer_transactions", "customers", "car_models")
        return fx.transaction_fact(self.lake("dealer_transactions"), self.lake("customers"),
                                   self.lake("car_models"), scope)

    def review_fact(self, scope: str = "cumulative") -> DataFrame:
        self.prepare("reviews", "customers", "car_models")
        return fx.review_fact(self.lake("reviews"), self.lake("customers"), self.lake("car_models"), scope)

    def loads(self, table: str) -> Iterator[DataFrame]:
        """The rows of each load date, newest first, read from the source by that date's commit days alone."""
        self.prepare(table)
        plan = self._plans[table]
        # One row per run date.
        days = plan.groupBy("load_date").agg(F.min("commit_day").alias("first"), F.max("commit_day").alias("last")).collect()
        for day in sorted(days, reverse=True):
            start, end = (dt.datetime.combine(d, dt.time()) for d in (day["first"], day["last"] + dt.timedelta(days=1)))
            committed = F.col("created_at").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
            yield replay_with_plan(self.source(table).where(committed), plan.where(F.col("load_date") == F.lit(day["load_date"])))

    def latest_load(self, table: str) -> DataFrame:
        """The lake rows of the newest load date that has any."""
        return self._first_with_rows(self.loads(table), self.lake(table))

    def latest_fact(self, table: str, spec: fx.FactSpec) -> DataFrame:
        """The fact rows of the newest load date that has any, without building the fact of other dates."""
        self.prepare(table, "customers", "car_models")
        dimensions = self.lake("customers"), self.lake("car_models")
        return self._first_with_rows((fx.build_fact(load, *dimensions, spec) for load in self.loads(table)),
                                     fx.build_fact(self.lake(table), *dimensions, spec))

    @staticmethod
    def _first_with_rows(days: Iterator[DataFrame], whole: DataFrame) -> DataFrame:
        for day in days:
            day = store(day, "latest-load")
            if not day.isEmpty():
                return day
        return whole.limit(0)

    def rejects(self, spec: fx.FactSpec, facts_table: str) -> DataFrame:
        self.prepare(facts_table, "customers", "car_models")
        return fx.fact_rejects(self.lake(facts_table), self.lake("customers"), self.lake("car_models"), spec)


# ---------------------------------------------------------------- lakes

def ingest_table(table: str):
    """Query function replaying the daily ingest of one source table."""
    def run(spark: SparkSession, source_root: str) -> DataFrame:
        return Warehouse(spark, source_root).lake(table)
    run.__name__ = f"ingest_{table}"
    run.__doc__ = f"Lake of {table} after a daily insert-only ingest on every day of the span."
    return run


ingest_dealer_transactions = ingest_table("dealer_transactions")
ingest_customers = ingest_table("customers")
ingest_car_models = ingest_table("car_models")
ingest_suppliers = ingest_table("suppliers")
ingest_reviews = ingest_table("reviews")
ingest_service_history = ingest_table("service_history")
ingest_employees = ingest_table("employees")


def ingest_with_late_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """Transactions lake when each run loads every visible id not yet loaded."""
    return Warehouse(spark, source_root, catch_late=True).lake("dealer_transactions")


# ---------------------------------------------------------------- facts

def transaction_fact_cumulative(spark: SparkSession, source_root: str) -> DataFrame:
    """Transaction fact over every load date, joined to dimensions loaded up to that date."""
    return Warehouse(spark, source_root).transaction_fact("cumulative")


def transaction_fact_same_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Transaction fact joined only to dimensions loaded on the same date; returning customers drop out."""
    return Warehouse(spark, source_root).transaction_fact("same_day")


def review_fact_cumulative(spark: SparkSession, source_root: str) -> DataFrame:
    """Review fact over every load date, joined to dimensions loaded up to that date."""
    return Warehouse(spark, source_root).review_fact("cumulative")


def review_fact_same_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Review fact joined only to dimensions loaded on the same date."""
    return Warehouse(spark, source_root).review_fact("same_day")


def transaction_fact_from_complete_lake(spark: SparkSession, source_root: str) -> DataFrame:
    """Cumulative transaction fact over lakes that also caught late rows."""
    return Warehouse(spark, source_root, catch_late=True).transaction_fact("cumulative")


def transaction_fact_rejects(spark: SparkSession, source_root: str) -> DataFrame:
    """Loaded transactions the cumulative fact drops, with the first reason."""
    return Warehouse(spark, source_root).rejects(fx.TRANSACTION_FACT, "dealer_transactions")


def review_fact_rejects(spark: SparkSession, source_root: str) -> DataFrame:
    """Loaded reviews the cumulative fact drops, with the first reason."""
    return Warehouse(spark, source_root).rejects(fx.REVIEW_FACT, "reviews")


def review_fact_preview(spark: SparkSession, source_root: str) -> DataFrame:
    """The ten review fact rows with the smallest review ids."""
    fact = Warehouse(spark, source_root).review_fact()
    return top_k(fact, [F.col("review_id").asc()], 10)


def latest_load_preview(spark: SparkSession, source_root: str) -> DataFrame:
    """The ten smallest ids of the transactions lake's newest load date."""
    newest = Warehouse(spark, source_root).latest_load("dealer_transactions")
    return top_k(newest, [F.col("id").asc()], 10)


def latest_load_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Per lake table: its newest load date and the rows loaded on it."""
    wh = Warehouse(spark, source_root)
    wh.prepare(*SOURCE_TABLES)
    per_table = None
    for table in SOURCE_TABLES:
        per_day = (wh.lake(table).groupBy("year", "month", "day").count()
                   .select(F.lit(table).alias("table_name"), "year", "month", "day", F.col("count").alias("n")))
        per_table = per_day if per_table is None else per_table.unionByName(per_day)
    newest = per_table.groupBy("table_name").agg(F.max(F.struct("year", "month", "day", "n")).alias("k"))
    return newest.select("table_name", "k.year", "k.month", "k.day", "k.n")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def lake_sql(table: str, start: str = SPAN_START, end: str = SPAN_END, catch_late: bool = False) -> str:
    """DuckDB query for a lake: the daily rule stated directly on commit days."""
    cols = ", ".join(f"src.{f.name}" for f in SOURCE_SCHEMAS[table].fields)
    keep = "TRUE" if catch_late else (
        f"d.day <= DATE '{start}' OR d.before_max IS NULL OR src.id > d.before_max")
    return f"""(
    WITH src AS (SELECT DISTINCT * FROM {table}),
    per_day AS (SELECT CAST(created_at AS DATE) AS day, max(id) AS day_max FROM src GROUP BY 1),
    d AS (SELECT day, max(day_max) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 AS before_max FROM per_day)
    SELECT {cols}, greatest(d.day, DATE '{start}') AS load_date
    FROM src JOIN d ON CAST(src.created_at AS DATE) = d.day
    WHERE d.day <= DATE '{end}' AND ({keep}))"""


def lake_output_sql(table: str, catch_late: bool = False) -> str:
    cols = ", ".join(f.name for f in SOURCE_SCHEMAS[table].fields)
    return (f"SELECT {cols}, CAST(year(load_date) AS INT) AS year, CAST(month(load_date) AS INT) AS month, "
            f"CAST(day(load_date) AS INT) AS day FROM {lake_sql(table, catch_late=catch_late)}")


def fact_sql(facts_table: str, scope: str = "cumulative", catch_late: bool = False) -> str:
    """DuckDB query for a fact over all load dates."""
    if facts_table == "dealer_transactions":
        key, measures, prefix = "transaction_id", "f.amount, f.payment_method", "transaction_"
    else:
        key, measures, prefix = "review_id", "f.rating, f.comment", "review_"
    op = "=" if scope == "same_day" else "<="
    return f"""
    SELECT f.customer_id, c.customer_name, f.model_id, m.model_name, f.id AS {key}, {measures},
           CAST(year(f.load_date) AS INT) AS {prefix}year, CAST(month(f.load_date) AS INT) AS {prefix}month,
           CAST(day(f.load_date) AS INT) AS {prefix}day
    FROM {lake_sql(facts_table, catch_late=catch_late)} f
    JOIN {lake_sql('customers', catch_late=catch_late)} c ON f.customer_id = c.id AND c.load_date {op} f.load_date
    JOIN {lake_sql('car_models', catch_late=catch_late)} m ON f.model_id = m.id AND m.load_date {op} f.load_date"""


def rejects_sql(facts_table: str) -> str:
    key = "transaction_id" if facts_table == "dealer_transactions" else "review_id"
    return f"""
    SELECT f.id AS {key}, f.load_date,
      CASE WHEN f.customer_id IS NULL THEN 'null_customer'
           WHEN NOT EXISTS (SELECT 1 FROM {lake_sql('customers')} c
                            WHERE c.id = f.customer_id AND c.load_date <= f.load_date) THEN 'unknown_customer'
           WHEN f.model_id IS NULL THEN 'null_model'
           ELSE 'unknown_model' END AS reason
    FROM {lake_sql(facts_table)} f
    WHERE f.customer_id IS NULL OR f.model_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM {lake_sql('customers')} c
                      WHERE c.id = f.customer_id AND c.load_date <= f.load_date)
       OR NOT EXISTS (SELECT 1 FROM {lake_sql('car_models')} m
                      WHERE m.id = f.model_id AND m.load_date <= f.load_date)"""


INGEST_SQL = {f"ingest_{t}": lake_output_sql(t) for t in SOURCE_TABLES}
INGEST_WITH_LATE_ROWS_SQL = lake_output_sql("dealer_transactions", catch_late=True)
TRANSACTION_FACT_CUMULATIVE_SQL = fact_sql("dealer_transactions")
TRANSACTION_FACT_SAME_DAY_SQL = fact_sql("dealer_transactions", "same_day")
REVIEW_FACT_CUMULATIVE_SQL = fact_sql("reviews")
REVIEW_FACT_SAME_DAY_SQL = fact_sql("reviews", "same_day")
TRANSACTION_FACT_FROM_COMPLETE_LAKE_SQL = fact_sql("dealer_transactions", catch_late=True)
TRANSACTION_FACT_REJECTS_SQL = rejects_sql("dealer_transactions")
REVIEW_FACT_REJECTS_SQL = rejects_sql("reviews")
REVIEW_FACT_PREVIEW_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY review_id) AS INT) AS rank, *
    FROM ({REVIEW_FACT_CUMULATIVE_SQL}) ORDER BY review_id LIMIT 10"""
LATEST_LOAD_PREVIEW_SQL = f"""
    WITH lake AS ({INGEST_SQL['ingest_dealer_transactions']}),
    newest AS (SELECT * FROM lake WHERE make_date(year, month, day) =
               (SELECT max(make_date(year, month, day)) FROM lake))
    SELECT CAST(row_number() OVER (ORDER BY id) AS INT) AS rank, * FROM newest ORDER BY id LIMIT 10"""
LATEST_LOAD_COUNTS_SQL = " UNION ALL ".join(
    f"""(SELECT '{t}' AS table_name, CAST(year(load_date) AS INT) AS year, CAST(month(load_date) AS INT) AS month,
         CAST(day(load_date) AS INT) AS day, count(*) AS n FROM {lake_sql(t)} GROUP BY load_date
         ORDER BY load_date DESC LIMIT 1)""" for t in SOURCE_TABLES)
