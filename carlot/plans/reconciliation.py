"""Accounting for every source row: where each extracted transaction and review ended up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions.dates import split_date
from carlot.operators import facts as fx
from carlot.plans.warehouse import SPAN_END, Warehouse, fact_sql, lake_sql

MONEY_SUM = "decimal(22,2)"


def row_outcomes(source: DataFrame, plan: DataFrame, customers_lake: DataFrame, models_lake: DataFrame, amount: str | None = None) -> DataFrame:
    """``commit_date, outcome, n, amount`` for a source table, in one pass over its rows.

    Copies of an id become one row with their number. Its commit day's entry in
    the load plan tells whether a run saw the row and whether the mark hid it,
    and the fact's own joins tell whether the fact keeps it.
    """
    value = F.col(amount) if amount else F.lit(None)
    rows = (source.select("id", "customer_id", "model_id", F.to_date("created_at").alias("commit_date"), value.cast(MONEY_SUM).alias("amount"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("customer_id", "model_id", "commit_date", "amount")]))
    # One row per commit day.
    seen = F.broadcast(plan.select(F.col("commit_day").alias("commit_date"), "load_date", "mark"))
    loads = rows.join(seen, "commit_date", "left").withColumn("missed", F.coalesce(F.col("id") <= F.col("mark"), F.lit(False)))
    lake = loads.withColumns(split_date(F.col("load_date"))).drop("load_date")
    outcome = (F.when(F.col("load_date").isNull(), "not_due").when(F.col("missed"), "missed")
               .when(F.col("reject_reason").isNull(), "fact").otherwise("rejected"))
    more = F.col("copies") - 1
    both = F.array(F.struct(outcome.alias("outcome"), F.lit(1).cast("long").alias("n"), F.col("amount").alias("amount")),
                   F.struct(F.lit("repeated").alias("outcome"), more.alias("n"), (F.col("amount") * more).cast(MONEY_SUM).alias("amount")))
    return (fx.match_facts(lake, customers_lake, models_lake).select("commit_date", F.explode(both).alias("row"))
            .select("commit_date", "row.*").where("n > 0").groupBy("commit_date", "outcome")
            .agg(F.sum("n").alias("n"), F.sum("amount").cast(MONEY_SUM).alias("amount")))


def source_to_fact_reconciliation(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows and amounts of each commit date by outcome: fact, rejected, missed, repeated or not yet due."""
    wh = Warehouse(spark, source_root)
    wh.prepare("dealer_transactions", "reviews", "customers", "car_models")
    parts = [row_outcomes(wh.source(t), wh.load_plan(t), wh.lake("customers"), wh.lake("car_models"), amount)
             .select(F.lit(t).alias("table_name"), "commit_date", "outcome", "n", "amount")
             for t, amount in (("dealer_transactions", "amount"), ("reviews", None))]
    return parts[0].unionByName(parts[1])


def _outcomes_sql(table: str, key: str, amount: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(created_at AS DATE) AS commit_date,
       CASE WHEN copy > 1 THEN 'repeated' WHEN created_at >= DATE '{SPAN_END}' + INTERVAL 1 DAY THEN 'not_due'
            WHEN id NOT IN (SELECT id FROM {lake_sql(table)}) THEN 'missed'
            WHEN id IN (SELECT {key} FROM ({fact_sql(table)})) THEN 'fact' ELSE 'rejected' END AS outcome,
       count(*) AS n, CAST(sum({amount}) AS DECIMAL(22,2)) AS amount
FROM (SELECT *, row_number() OVER (PARTITION BY id) AS copy FROM {table}) GROUP BY ALL"""


SOURCE_TO_FACT_RECONCILIATION_SQL = (_outcomes_sql("dealer_transactions", "transaction_id", "amount") + " UNION ALL "
                                     + _outcomes_sql("reviews", "review_id", "CAST(NULL AS DECIMAL(12,2))"))
