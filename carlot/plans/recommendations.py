"""Offers for each customer, learned from past purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions.dates import parts_to_date
from carlot.operators.offers import learn_brand_weight, rank_offers
from carlot.plans.warehouse import Warehouse
from carlot.workspace import store

LEARN_BEFORE = dt.date(2024, 6, 1)
TUNING_DAYS = 30


def recommend_models(transactions: DataFrame, before: dt.date, tuning_days: int = TUNING_DAYS) -> DataFrame:
    """Five model names for every customer of the transaction fact, learned from the rows loaded before a day.

    How much a customer's own brands count is chosen by trying it on the last
    ``tuning_days`` of these rows.
    """
    day = parts_to_date("transaction_")
    known = store(transactions.where(F.col("model_name").isNotNull() & (day < F.lit(before))).select(
        "customer_id", "model_name", day.alias("day")), "purchases")
    recent = F.col("day") >= F.lit(before - dt.timedelta(days=tuning_days))
    weight = learn_brand_weight(known.where(~recent), known.where(recent))
    return rank_offers(known, (weight,)).select("customer_id", "rank", "model_name")


def customer_model_recommendations(spark: SparkSession, source_root: str) -> DataFrame:
    """What to offer each customer next, learned from the transactions before June 2024."""
    return recommend_models(Warehouse(spark, source_root).transaction_fact(), LEARN_BEFORE)
