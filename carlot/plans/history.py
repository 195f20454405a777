"""Reports over the whole fact history rather than the latest day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.functions.dates import parts_to_date
from carlot.functions.text import brand_of
from carlot.operators import facts as fx
from carlot.operators.ranking import share, top_k
from carlot.plans.warehouse import REVIEW_FACT_CUMULATIVE_SQL, TRANSACTION_FACT_CUMULATIVE_SQL, Warehouse

TX = "transaction_"


def _fact(spark, source_root):
    return Warehouse(spark, source_root).transaction_fact()


def _load_date(df: DataFrame) -> DataFrame:
    return df.withColumn("load_date", parts_to_date(TX))


# ---------------------------------------------------------------- operators

def revenue_by_day(tx: DataFrame) -> DataFrame:
    return _load_date(tx).groupBy("load_date").agg(F.sum("amount").alias("revenue"),
                                                   F.count(F.lit(1)).alias("n"))


def running_revenue(per_day: DataFrame) -> DataFrame:
    """Add the revenue to date; ``per_day`` has one row per load date, so the window is small."""
    upto = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("load_date", "revenue", F.sum("revenue").over(upto).cast("decimal(22,2)").alias("cumulative_revenue"))


def customer_totals(tx: DataFrame) -> DataFrame:
    """Lifetime rows, revenue and first and last load dates per customer."""
    # customer_name has one value per id, so grouping by it as well costs nothing.
    return (_load_date(tx).groupBy("customer_id", "customer_name")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"),
                 F.min("load_date").alias("first_load_date"), F.max("load_date").alias("last_load_date")))


def monthly_cohorts(tx: DataFrame) -> DataFrame:
    """Distinct active customers per (first-purchase month, activity month).

    Each customer's active months are gathered as a set (at most one entry per
    calendar month, and partial aggregation keeps a busy account's set small),
    so the cohort is the set's minimum and no join is needed.
    """
    month_no = F.col(f"{TX}year") * 12 + F.col(f"{TX}month") - 1
    per_customer = tx.groupBy("customer_id").agg(F.collect_set(month_no).alias("months"))
    active = per_customer.select(F.array_min("months").alias("cohort"), F.explode("months").alias("m"))
    counts = active.groupBy("cohort", "m").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.select(
        (F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        (F.floor(F.col("m") / 12)).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        (F.col("m") - F.col("cohort")).cast("int").alias("months_since"),
        "active_customers")


# ---------------------------------------------------------------- queries

def daily_revenue_history(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue and transaction count of every load date."""
    return revenue_by_day(_fact(spark, source_root))


def running_revenue_by_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue of each load date beside the revenue to date."""
    return running_revenue(revenue_by_day(_fact(spark, source_root)))


def monthly_revenue_by_model(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue and count per load month and exact model name."""
    tx = _fact(spark, source_root)
    return tx.groupBy(F.col(f"{TX}year").alias("year"), F.col(f"{TX}month").alias("month"), "model_name").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("n"))


def payment_mix_by_month(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of transactions per payment method within each load month."""
    tx = _fact(spark, source_root)
    per = tx.groupBy(F.col(f"{TX}year").alias("year"), F.col(f"{TX}month").alias("month"),
                     "payment_method").agg(F.count(F.lit(1)).alias("n"))
    # One row per method and month: the per-month window holds a handful of rows.
    month_total = F.sum("n").over(Window.partitionBy("year", "month"))
    return per.withColumn("pct", share(F.col("n"), month_total))


def revenue_by_transaction_type(spark: SparkSession, source_root: str) -> DataFrame:
    """Fact revenue split by the source's transaction type, which the fact does not carry."""
    w = Warehouse(spark, source_root)
    spec = fx.FactSpec("transaction_id", ("amount", "transaction_type"), TX)
    tx = fx.build_fact(w.lake("dealer_transactions"), w.lake("customers"), w.lake("car_models"), spec)
    return tx.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"))


def customer_revenue_totals(spark: SparkSession, source_root: str) -> DataFrame:
    """Lifetime totals per customer."""
    return customer_totals(_fact(spark, source_root))


def top_ten_customers_by_revenue(spark: SparkSession, source_root: str) -> DataFrame:
    """The ten customers with the highest lifetime revenue."""
    totals = customer_totals(_fact(spark, source_root)).select("customer_id", "customer_name", "n", "revenue")
    return top_k(totals, [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()], 10)


def model_rating_vs_revenue(spark: SparkSession, source_root: str) -> DataFrame:
    """Whole-history revenue and review ratings side by side per model name.

    Both facts are stacked and grouped once by name, which treats a null name
    as a group of its own without a null-safe outer join.
    """
    w = Warehouse(spark, source_root)
    w.prepare("dealer_transactions", "reviews", "customers", "car_models")
    tx = w.transaction_fact().select("model_name", "amount", F.lit(None).cast("int").alias("rating"),
                                     F.lit(True).alias("is_tx"))
    rv = w.review_fact().select("model_name", F.lit(None).cast("decimal(12,2)").alias("amount"), "rating",
                                F.lit(False).alias("is_tx"))
    return tx.unionByName(rv).groupBy("model_name").agg(
        F.count(F.when(F.col("is_tx"), 1)).alias("n_transactions"),
        F.sum("amount").alias("revenue"),
        F.count(F.when(~F.col("is_tx"), 1)).alias("n_reviews"),
        F.avg("rating").alias("avg_rating"))


def day_over_day_model_revenue(spark: SparkSession, source_root: str) -> DataFrame:
    """Each model name's revenue per load date beside the previous calendar day's."""
    tx = _load_date(_fact(spark, source_root))
    per = tx.groupBy("load_date", "model_name").agg(F.sum("amount").alias("revenue"))
    # At most one row per name and day: each name's window is bounded by the calendar.
    before = Window.partitionBy("model_name").orderBy("load_date")
    prev_date, prev_rev = F.lag("load_date").over(before), F.lag("revenue").over(before)
    out = per.select("load_date", "model_name", "revenue",
                     F.when(prev_date == F.date_sub("load_date", 1), prev_rev).alias("prev_revenue"))
    return out.withColumn("change", F.col("revenue") - F.col("prev_revenue"))


def brand_revenue_rank(spark: SparkSession, source_root: str) -> DataFrame:
    """Model names ranked within their brand by whole-history revenue."""
    tx = _fact(spark, source_root).where(F.col("model_name").isNotNull())
    per = tx.groupBy("model_name").agg(F.sum("amount").alias("revenue"))
    by_brand = Window.partitionBy("brand").orderBy(F.col("revenue").desc_nulls_last(), F.col("model_name"))
    return per.select(brand_of(F.col("model_name")).alias("brand"), "model_name", "revenue").withColumn(
        "rank", F.row_number().over(by_brand))


def customer_monthly_cohorts(spark: SparkSession, source_root: str) -> DataFrame:
    """Active customers of each first-purchase cohort in each later month."""
    return monthly_cohorts(_fact(spark, source_root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FACT_CTE = f"WITH fact AS (SELECT *, make_date(transaction_year, transaction_month, transaction_day) AS load_date FROM ({TRANSACTION_FACT_CUMULATIVE_SQL}))\n"
DAILY_REVENUE_HISTORY_SQL = FACT_CTE + """
SELECT load_date, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS n FROM fact GROUP BY load_date"""
RUNNING_REVENUE_BY_DAY_SQL = FACT_CTE + """
SELECT load_date, revenue, CAST(sum(revenue) OVER (ORDER BY load_date) AS DECIMAL(22,2)) AS cumulative_revenue
FROM (SELECT load_date, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue FROM fact GROUP BY load_date)"""
MONTHLY_REVENUE_BY_MODEL_SQL = FACT_CTE + """
SELECT transaction_year AS year, transaction_month AS month, model_name,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS n FROM fact GROUP BY 1, 2, 3"""
PAYMENT_MIX_BY_MONTH_SQL = FACT_CTE + """
SELECT year, month, payment_method, n,
       CAST(n AS DOUBLE) * 100 / CAST(sum(n) OVER (PARTITION BY year, month) AS DOUBLE) AS pct
FROM (SELECT transaction_year AS year, transaction_month AS month, payment_method, count(*) AS n
      FROM fact GROUP BY 1, 2, 3)"""
REVENUE_BY_TRANSACTION_TYPE_SQL = FACT_CTE + """
SELECT s.transaction_type, count(*) AS n, CAST(sum(fact.amount) AS DECIMAL(22,2)) AS revenue
FROM fact JOIN (SELECT DISTINCT id, transaction_type FROM dealer_transactions) s ON s.id = fact.transaction_id
GROUP BY s.transaction_type"""
CUSTOMER_REVENUE_TOTALS_SQL = FACT_CTE + """
SELECT customer_id, any_value(customer_name) AS customer_name, count(*) AS n,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, min(load_date) AS first_load_date,
       max(load_date) AS last_load_date
FROM fact GROUP BY customer_id"""
TOP_TEN_CUSTOMERS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS INT) AS rank,
       customer_id, customer_name, n, revenue
FROM ({CUSTOMER_REVENUE_TOTALS_SQL}) ORDER BY rank LIMIT 10"""
MODEL_RATING_VS_REVENUE_SQL = f"""
WITH t AS (SELECT model_name, count(*) AS n_transactions, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
           FROM ({TRANSACTION_FACT_CUMULATIVE_SQL}) GROUP BY model_name),
r AS (SELECT model_name, count(*) AS n_reviews, avg(rating) AS avg_rating
      FROM ({REVIEW_FACT_CUMULATIVE_SQL}) GROUP BY model_name)
SELECT coalesce(t.model_name, r.model_name) AS model_name, coalesce(t.n_transactions, 0) AS n_transactions,
       t.revenue, coalesce(r.n_reviews, 0) AS n_reviews, r.avg_rating
FROM t FULL OUTER JOIN r ON t.model_name IS NOT DISTINCT FROM r.model_name"""
DAY_OVER_DAY_MODEL_REVENUE_SQL = FACT_CTE + """,
per AS (SELECT load_date, model_name, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue FROM fact GROUP BY 1, 2)
SELECT a.load_date, a.model_name, a.revenue, b.revenue AS prev_revenue,
       CAST(a.revenue - b.revenue AS DECIMAL(23,2)) AS change
FROM per a LEFT JOIN per b ON a.model_name IS NOT DISTINCT FROM b.model_name AND b.load_date = a.load_date - 1"""
BRAND_REVENUE_RANK_SQL = FACT_CTE + """,
per AS (SELECT model_name, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue FROM fact
        WHERE model_name IS NOT NULL GROUP BY model_name)
SELECT split_part(model_name, ' ', 1) AS brand, model_name, revenue,
       CAST(row_number() OVER (PARTITION BY split_part(model_name, ' ', 1)
                               ORDER BY revenue DESC NULLS LAST, model_name) AS INT) AS rank
FROM per"""
CUSTOMER_MONTHLY_COHORTS_SQL = FACT_CTE + """,
act AS (SELECT DISTINCT customer_id, transaction_year * 12 + transaction_month - 1 AS m FROM fact),
coh AS (SELECT customer_id, min(m) AS c FROM act GROUP BY customer_id)
SELECT CAST(c // 12 AS INT) AS cohort_year, CAST(c % 12 + 1 AS INT) AS cohort_month,
       CAST(m // 12 AS INT) AS year, CAST(m % 12 + 1 AS INT) AS month, CAST(m - c AS INT) AS months_since,
       count(*) AS active_customers
FROM act JOIN coh USING (customer_id) GROUP BY c, m"""
