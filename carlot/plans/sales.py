"""Sales report of the latest load date: totals, revenue rankings, shares and payment mix.

Every figure comes from the transaction fact's newest partition (the
"snapshot"). The operators take any snapshot DataFrame; the query functions
build the snapshot from the warehouse under a source folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.operators.facts import TRANSACTION_FACT
from carlot.operators.ranking import distribution, share, top_k, with_share
from carlot.plans.warehouse import TRANSACTION_FACT_CUMULATIVE_SQL, Warehouse
from carlot.workspace import materialize


def transaction_snapshot(spark: SparkSession, source_root: str) -> DataFrame:
    return Warehouse(spark, source_root).latest_fact("dealer_transactions", TRANSACTION_FACT)


# ---------------------------------------------------------------- operators

def kpis(tx: DataFrame) -> DataFrame:
    """One row: revenue (null when no amount is set) and the number of transactions."""
    return tx.agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("n"))


def revenue_by_model(tx: DataFrame, key: str = "model_name") -> DataFrame:
    return tx.groupBy(key).agg(F.sum("amount").alias("revenue"))


def transactions_by_model(tx: DataFrame, key: str = "model_name") -> DataFrame:
    return tx.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def top_by_revenue(per_model: DataFrame, k: int = 5, key: str = "model_name") -> DataFrame:
    return top_k(per_model, [F.col("revenue").desc_nulls_last(), F.col(key).asc_nulls_first()], k)


def bottom_by_revenue(per_model: DataFrame, k: int = 5, key: str = "model_name") -> DataFrame:
    return top_k(per_model, [F.col("revenue").asc_nulls_first(), F.col(key).asc_nulls_first()], k)


def top_by_count(per_model: DataFrame, k: int = 10, key: str = "model_name") -> DataFrame:
    return top_k(per_model, [F.col("n").desc(), F.col(key).asc_nulls_first()], k)


def sales_page(tx: DataFrame) -> DataFrame:
    """Every figure of the sales page as (section, rank, label, value) rows.

    One grouping-sets aggregate over the snapshot yields the per-model and
    per-payment-method rows at once, so the snapshot is scanned once; every
    section, the totals included, is derived from that small aggregate.
    """
    agg = tx.groupingSets([["model_name"], ["payment_method"]], "model_name", "payment_method").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    # One row per model name or payment method: checkpointed so the sections
    # below read this small result instead of the snapshot again.
    agg = materialize(agg)
    per_model = agg.where("gid = 1").select("model_name", "revenue", "n")
    per_method = agg.where("gid = 2").select("payment_method", "n")
    # A global aggregate of the per-model rows: one row even for an empty snapshot.
    overall = per_model.agg(F.sum("revenue").alias("revenue"),
                            F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    total_revenue = overall.select("revenue").scalar()
    total_n = overall.select("n").scalar()

    def section(df, name, label, value, ranked=True):
        return df.select(F.lit(name).alias("section"),
                         (F.col("rank") if ranked else F.lit(None)).cast("int").alias("rank"),
                         F.col(label).cast("string").alias("label") if label else F.lit(None).cast("string").alias("label"),
                         value.cast("double").alias("value"))

    parts = [
        section(overall, "revenue", None, F.col("revenue"), ranked=False),
        section(overall, "count", None, F.col("n"), ranked=False),
        section(top_by_revenue(per_model), "top_revenue", "model_name", F.col("revenue")),
        section(bottom_by_revenue(per_model), "bottom_revenue", "model_name", F.col("revenue")),
        section(per_model, "share", "model_name", share(F.col("revenue"), total_revenue), ranked=False),
        section(per_method, "payment", "payment_method", share(F.col("n"), total_n), ranked=False),
        section(top_by_count(per_model), "top_count", "model_name", F.col("n")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- queries

def latest_transaction_snapshot(spark: SparkSession, source_root: str) -> DataFrame:
    """Every fact row of the transaction fact's newest load date."""
    return transaction_snapshot(spark, source_root)


def sales_kpis_latest_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Total revenue and number of transactions on the latest load date."""
    return kpis(transaction_snapshot(spark, source_root))


def revenue_by_model_latest_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue per exact model name on the latest load date."""
    return revenue_by_model(transaction_snapshot(spark, source_root))


def top_five_models_by_revenue(spark: SparkSession, source_root: str) -> DataFrame:
    """The five model names that earned most on the latest load date."""
    return top_by_revenue(revenue_by_model(transaction_snapshot(spark, source_root)))


def bottom_five_models_by_revenue(spark: SparkSession, source_root: str) -> DataFrame:
    """The five sold model names that earned least on the latest load date."""
    return bottom_by_revenue(revenue_by_model(transaction_snapshot(spark, source_root)))


def revenue_share_by_model(spark: SparkSession, source_root: str) -> DataFrame:
    """Each model name's percentage of the latest day's revenue."""
    return with_share(revenue_by_model(transaction_snapshot(spark, source_root)), "revenue")


def payment_method_distribution(spark: SparkSession, source_root: str) -> DataFrame:
    """Transactions and their percentage per payment method on the latest load date."""
    return distribution(transaction_snapshot(spark, source_root), "payment_method")


def transactions_by_model_latest_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Transactions per model name on the latest load date."""
    return transactions_by_model(transaction_snapshot(spark, source_root))


def top_ten_models_by_transaction_count(spark: SparkSession, source_root: str) -> DataFrame:
    """The ten model names with most transactions on the latest load date."""
    return top_by_count(transactions_by_model(transaction_snapshot(spark, source_root)))


def sales_page_refresh(spark: SparkSession, source_root: str) -> DataFrame:
    """The whole sales page from one read of the latest snapshot."""
    return sales_page(transaction_snapshot(spark, source_root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SNAPSHOT_CTE = f"""
WITH fact AS ({TRANSACTION_FACT_CUMULATIVE_SQL}),
snap AS (SELECT * FROM fact WHERE make_date(transaction_year, transaction_month, transaction_day) =
         (SELECT max(make_date(transaction_year, transaction_month, transaction_day)) FROM fact)),
rbm AS (SELECT model_name, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS n
        FROM snap GROUP BY model_name)
"""
LATEST_TRANSACTION_SNAPSHOT_SQL = SNAPSHOT_CTE + "SELECT * FROM snap"
SALES_KPIS_LATEST_DAY_SQL = SNAPSHOT_CTE + "SELECT CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS n FROM snap"
REVENUE_BY_MODEL_LATEST_DAY_SQL = SNAPSHOT_CTE + "SELECT model_name, revenue FROM rbm"
TOP_FIVE_MODELS_BY_REVENUE_SQL = SNAPSHOT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, model_name ASC NULLS FIRST) AS INT) AS rank,
       model_name, revenue FROM rbm ORDER BY rank LIMIT 5"""
BOTTOM_FIVE_MODELS_BY_REVENUE_SQL = SNAPSHOT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY revenue ASC NULLS FIRST, model_name ASC NULLS FIRST) AS INT) AS rank,
       model_name, revenue FROM rbm ORDER BY rank LIMIT 5"""
REVENUE_SHARE_BY_MODEL_SQL = SNAPSHOT_CTE + """
SELECT model_name, revenue,
       CASE WHEN t.total <> 0 THEN CAST(revenue AS DOUBLE) * 100 / CAST(t.total AS DOUBLE) END AS pct
FROM rbm, (SELECT sum(revenue) AS total FROM rbm) t"""
PAYMENT_METHOD_DISTRIBUTION_SQL = SNAPSHOT_CTE + """
SELECT payment_method, count(*) AS n, CAST(count(*) AS DOUBLE) * 100 / CAST((SELECT count(*) FROM snap) AS DOUBLE) AS pct
FROM snap GROUP BY payment_method"""
TRANSACTIONS_BY_MODEL_LATEST_DAY_SQL = SNAPSHOT_CTE + "SELECT model_name, n FROM rbm"
TOP_TEN_MODELS_BY_TRANSACTION_COUNT_SQL = SNAPSHOT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, model_name ASC NULLS FIRST) AS INT) AS rank, model_name, n
FROM rbm ORDER BY rank LIMIT 10"""
SALES_PAGE_REFRESH_SQL = SNAPSHOT_CTE + """,
pm AS (SELECT payment_method, count(*) AS n FROM snap GROUP BY payment_method),
tot AS (SELECT CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS n FROM snap)
SELECT 'revenue' AS section, CAST(NULL AS INT) AS rank, CAST(NULL AS VARCHAR) AS label,
       CAST(revenue AS DOUBLE) AS value FROM tot
UNION ALL SELECT 'count', NULL, NULL, CAST(n AS DOUBLE) FROM tot
UNION ALL SELECT * FROM (SELECT 'top_revenue', CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST,
       model_name ASC NULLS FIRST) AS INT) AS r, model_name, CAST(revenue AS DOUBLE) FROM rbm ORDER BY r LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'bottom_revenue', CAST(row_number() OVER (ORDER BY revenue ASC NULLS FIRST,
       model_name ASC NULLS FIRST) AS INT) AS r, model_name, CAST(revenue AS DOUBLE) FROM rbm ORDER BY r LIMIT 5)
UNION ALL SELECT 'share', NULL, model_name, CASE WHEN tot.revenue <> 0
       THEN CAST(rbm.revenue AS DOUBLE) * 100 / CAST(tot.revenue AS DOUBLE) END FROM rbm, tot
UNION ALL SELECT 'payment', NULL, payment_method, CAST(pm.n AS DOUBLE) * 100 / CAST(tot.n AS DOUBLE) FROM pm, tot
UNION ALL SELECT * FROM (SELECT 'top_count', CAST(row_number() OVER (ORDER BY n DESC,
       model_name ASC NULLS FIRST) AS INT) AS r, model_name, CAST(n AS DOUBLE) FROM rbm ORDER BY r LIMIT 10)"""
