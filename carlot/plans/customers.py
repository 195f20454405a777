"""Profiles of the people behind the customer accounts, scores of their purchases and the purchases behind their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions.dates import parts_to_date
from carlot.operators.asof import with_latest
from carlot.operators.scores import even_scores
from carlot.plans.audits import CUSTOMER_IDENTITY_CLUSTERS_SQL, identity_clusters
from carlot.plans.warehouse import REVIEW_FACT_CUMULATIVE_SQL, TRANSACTION_FACT_CUMULATIVE_SQL, Warehouse
from carlot.workspace import store


def person_profiles(clusters: DataFrame, transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per cluster of customer accounts with totals over both facts.

    The facts are first reduced to one row per account, in sums and counts that
    can be added up across accounts; the mean rating is taken from these at
    the end, so an account with many reviews weighs more than one with few.
    """
    def activity(fact: DataFrame, prefix: str, *totals) -> DataFrame:
        day = parts_to_date(prefix)
        return fact.groupBy(F.col("customer_id").alias("id")).agg(*totals, F.min(day).alias(f"{prefix}first"), F.max(day).alias(f"{prefix}last"))

    bought = activity(transactions, "transaction_", F.count(F.lit(1)).alias("n_transactions"), F.sum("amount").alias("revenue"))
    reviewed = activity(reviews, "review_", F.count(F.lit(1)).alias("n_reviews"), F.sum("rating").alias("ratings"), F.count("rating").alias("n_rated"))
    accounts = clusters.join(bought, "id", "left").join(reviewed, "id", "left")
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return accounts.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("accounts"), count("n_transactions"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"), count("n_reviews"),
        F.try_divide(F.sum("ratings").cast("double"), F.sum("n_rated")).alias("avg_rating"),
        F.least(F.min("transaction_first"), F.min("review_first")).alias("first_load_date"),
        F.greatest(F.max("transaction_last"), F.max("review_last")).alias("last_load_date"))


def customer_single_view(spark: SparkSession, source_root: str) -> DataFrame:
    """Accounts, purchases, services and reviews of every person over the whole history."""
    wh = Warehouse(spark, source_root)
    wh.prepare("dealer_transactions", "reviews", "customers", "car_models")
    return person_profiles(identity_clusters(wh.source("customers")), wh.transaction_fact(), wh.review_fact())


def purchase_scores(transactions: DataFrame) -> DataFrame:
    """How recently, how often and for how much each customer of the transaction fact bought, each scored from 1 to 5."""
    day = parts_to_date("transaction_")
    bought = store(transactions.groupBy("customer_id").agg(
        F.max(day).alias("last"), F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(22,2)").alias("revenue")), "customers")
    newest = bought.agg(F.max("last")).first()[0]
    customers = bought.withColumn("days_since_last", F.datediff(F.lit(newest).cast("date"), "last")).withColumn("recency", -F.col("days_since_last"))
    scores = even_scores(customers, ["recency", "n", "revenue"])
    return customers.select("customer_id", "days_since_last", "n", "revenue", scores["recency"].alias("recency_score"),
                            scores["n"].alias("frequency_score"), scores["revenue"].alias("revenue_score"))


def customer_rfm_scores(spark: SparkSession, source_root: str) -> DataFrame:
    """Every customer's recency, frequency and revenue over the whole history, scored to choose whom to contact."""
    return purchase_scores(Warehouse(spark, source_root).transaction_fact())


def backing_transactions(reviews: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each review with the author's latest transaction for a model of that name, up to the review's load date."""
    same = ["customer_id", "model_name"]
    found = with_latest(reviews.select("review_id", *same, parts_to_date("review_").alias("day")),
                        transactions.select("transaction_id", *same, parts_to_date("transaction_").alias("day")), same, "day", "transaction_id")
    return found.select("review_id", "transaction_id", F.datediff("day", "matched_day").alias("days_since"))


def verified_reviews(spark: SparkSession, source_root: str) -> DataFrame:
    """Which reviews are by customers who had bought or serviced the model, and by which transaction last."""
    wh = Warehouse(spark, source_root)
    wh.prepare("dealer_transactions", "reviews", "customers", "car_models")
    return backing_transactions(wh.review_fact(), wh.transaction_fact())


CUSTOMER_RFM_SCORES_SQL = f"""
WITH bought AS (
  SELECT customer_id, max(make_date(transaction_year, transaction_month, transaction_day)) AS last, count(*) AS n,
         CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
  FROM ({TRANSACTION_FACT_CUMULATIVE_SQL}) GROUP BY customer_id)
SELECT customer_id, CAST((SELECT max(last) FROM bought) - last AS INT) AS days_since_last, n, revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue NULLS FIRST) - 1) // count(*) OVER () AS INT) AS revenue_score
FROM bought"""
VERIFIED_REVIEWS_SQL = f"""
WITH r AS (SELECT *, make_date(review_year, review_month, review_day) AS day FROM ({REVIEW_FACT_CUMULATIVE_SQL})),
t AS (SELECT *, make_date(transaction_year, transaction_month, transaction_day) AS day FROM ({TRANSACTION_FACT_CUMULATIVE_SQL}))
SELECT review_id, transaction_id, CAST(r.day - t.day AS INT) AS days_since
FROM r LEFT JOIN t ON r.customer_id = t.customer_id AND r.model_name = t.model_name AND t.day <= r.day
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY t.day DESC NULLS LAST, transaction_id DESC) = 1"""
CUSTOMER_SINGLE_VIEW_SQL = f"""
WITH person AS ({CUSTOMER_IDENTITY_CLUSTERS_SQL}),
activity AS (
  SELECT customer_id AS id, amount, NULL AS rating, 1 AS bought, 0 AS reviewed, make_date(transaction_year, transaction_month, transaction_day) AS day
  FROM ({TRANSACTION_FACT_CUMULATIVE_SQL}) UNION ALL
  SELECT customer_id, NULL, rating, 0, 1, make_date(review_year, review_month, review_day) FROM ({REVIEW_FACT_CUMULATIVE_SQL}))
SELECT cluster_id, count(DISTINCT person.id) AS accounts, CAST(coalesce(sum(bought), 0) AS BIGINT) AS n_transactions,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, CAST(coalesce(sum(reviewed), 0) AS BIGINT) AS n_reviews,
       avg(rating) AS avg_rating, min(day) AS first_load_date, max(day) AS last_load_date
FROM person LEFT JOIN activity USING (id) GROUP BY cluster_id"""
