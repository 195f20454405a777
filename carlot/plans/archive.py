"""An archive of both report pages for every load date, computed from the stored facts.

A page has the figures of ``sales.sales_page`` or ``reviews.review_page`` with
one date's fact rows as its snapshot. All dates are computed together: figures
are grouped by date, and rankings keep the first rows of each date before
they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.functions.dates import date_range, parse_run_date, parts_to_date
from carlot.functions.text import tokens
from carlot.operators.ranking import share, top_k_within
from carlot.plans.daily import Layout, backfill, read_fact
from carlot.plans.reviews import DUCK_WHITESPACE
from carlot.plans.warehouse import REVIEW_FACT_CUMULATIVE_SQL, SPAN_END, SPAN_START, TRANSACTION_FACT_CUMULATIVE_SQL
from carlot.sources.lake import replace_dates, scan_partitioned, write_partitions
from carlot.sources.tables import read_source
from carlot.workspace import new_work_dir, store

PAGE_SCHEMA = "page string, section string, rank int, label string, value double, load_date date"
DAY = "load_date"


def _figures(df: DataFrame, page: str, section: str, label: str | None, value: Column, ranked: bool = False) -> DataFrame:
    return df.select(F.lit(page).alias("page"), F.lit(section).alias("section"),
                     (F.col("rank") if ranked else F.lit(None)).cast("int").alias("rank"),
                     (F.col(label) if label else F.lit(None)).cast("string").alias("label"), value.cast("double").alias("value"), DAY)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def sales_pages(fact: DataFrame) -> DataFrame:
    """The sales page of every load date in a transaction fact."""
    rows = fact.select(parts_to_date("transaction_").alias(DAY), "model_name", "payment_method", "amount")
    agg = store(rows.groupingSets([[DAY, "model_name"], [DAY, "payment_method"]], DAY, "model_name", "payment_method").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")), "sales-figures")
    models, methods = agg.where("gid = 1"), agg.where("gid = 2")
    totals = models.groupBy(DAY).agg(F.sum("revenue").alias("total_revenue"), F.sum("n").alias("total_n"))
    name, revenue = F.col("model_name").asc_nulls_first(), F.col("revenue")
    return _union([
        _figures(totals, "sales", "revenue", None, F.col("total_revenue")),
        _figures(totals, "sales", "count", None, F.col("total_n")),
        _figures(top_k_within(models, DAY, [revenue.desc_nulls_last(), name], 5), "sales", "top_revenue", "model_name", revenue, True),
        _figures(top_k_within(models, DAY, [revenue.asc_nulls_first(), name], 5), "sales", "bottom_revenue", "model_name", revenue, True),
        _figures(models.join(totals, DAY), "sales", "share", "model_name", share(revenue, F.col("total_revenue"))),
        _figures(methods.join(totals, DAY), "sales", "payment", "payment_method", share(F.col("n"), F.col("total_n"))),
        _figures(top_k_within(models, DAY, [F.col("n").desc(), name], 10), "sales", "top_count", "model_name", F.col("n"), True),
    ])


def review_pages(fact: DataFrame) -> DataFrame:
    """The review page of every load date in a review fact."""
    rows = fact.select(parts_to_date("review_").alias(DAY), "rating", "model_name", "comment")
    agg = store(rows.groupingSets([[DAY, "rating"], [DAY, "model_name"]], DAY, "rating", "model_name").agg(
        F.avg("rating").alias("mean"), F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")), "review-figures")
    ratings, models = agg.where("gid = 1"), agg.where("gid = 2")
    words = rows.select(DAY, F.explode(tokens(F.col("comment"))).alias("word")).groupBy(DAY, "word").agg(F.count(F.lit(1)).alias("n"))
    # One row per rating and date.
    total = F.sum("n").over(Window.partitionBy(DAY))
    name, mean, n = F.col("model_name").asc_nulls_first(), F.col("mean"), F.col("n")
    return _union([
        _figures(ratings.withColumn("total", total), "reviews", "rating", "rating", share(n, F.col("total"))),
        _figures(top_k_within(models, DAY, [mean.desc_nulls_last(), n.desc(), name], 5), "reviews", "best", "model_name", mean, True),
        _figures(top_k_within(models, DAY, [mean.asc_nulls_first(), n.desc(), name], 5), "reviews", "worst", "model_name", mean, True),
        _figures(top_k_within(words, DAY, [n.desc(), F.col("word")], 50), "reviews", "words", "word", n, True),
    ])


def archive_pages(spark: SparkSession, layout: Layout, dates=None) -> None:
    """Compute the pages of ``dates`` (all, if not given) from the stored facts and replace those dates in the archive.

    A given date whose facts are empty ends up without pages; dates that are
    not given keep theirs.
    """
    sales, reviews = read_fact(spark, layout, "transaction_fact"), read_fact(spark, layout, "review_fact")
    if dates is not None:
        dates = [parse_run_date(d) for d in dates]
        sales, reviews = (fact.where(parts_to_date(prefix).isin(dates)) for fact, prefix in ((sales, "transaction_"), (reviews, "review_")))
    pages = store(sales_pages(sales).unionByName(review_pages(reviews)), "pages")
    if dates is None:
        write_partitions(pages.hint("rebalance", DAY), layout.pages, [DAY])
    else:
        replace_dates(pages, layout.pages, dates)


def read_pages(spark: SparkSession, layout: Layout) -> DataFrame:
    """The archive: one row per figure; filter by ``load_date`` and ``page`` to look a page up."""
    return scan_partitioned(spark, layout.pages, PAGE_SCHEMA).select(DAY, "page", "section", "rank", "label", "value")


# ---------------------------------------------------------------- queries

def report_page_archive(spark: SparkSession, source_root: str) -> DataFrame:
    """Both report pages of every load date, stored and read back."""
    layout = Layout(new_work_dir(spark, "warehouse"))
    tables = ("dealer_transactions", "reviews", "customers", "car_models")
    backfill(spark, {t: read_source(spark, source_root, t) for t in tables}, layout, date_range(SPAN_START, SPAN_END))
    archive_pages(spark, layout)
    return read_pages(spark, layout)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _ranked_sql(page: str, section: str, source: str, label: str, value: str, order: str, k: int) -> str:
    return f"""SELECT load_date, '{page}', '{section}', CAST(r AS INT), {label}, CAST({value} AS DOUBLE) FROM (
    SELECT *, row_number() OVER (PARTITION BY load_date ORDER BY {order}) AS r FROM {source}) WHERE r <= {k}"""


REPORT_PAGE_ARCHIVE_SQL = f"""
WITH tx AS (SELECT *, make_date(transaction_year, transaction_month, transaction_day) AS load_date FROM ({TRANSACTION_FACT_CUMULATIVE_SQL})),
rv AS (SELECT *, make_date(review_year, review_month, review_day) AS load_date FROM ({REVIEW_FACT_CUMULATIVE_SQL})),
sold AS (SELECT load_date, model_name, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS n FROM tx GROUP BY ALL),
paid AS (SELECT load_date, payment_method, count(*) AS n FROM tx GROUP BY ALL),
tot AS (SELECT load_date, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS n FROM tx GROUP BY ALL),
rated AS (SELECT load_date, model_name, avg(rating) AS mean, count(*) AS n FROM rv GROUP BY ALL),
words AS (SELECT load_date, word, count(*) AS n FROM (SELECT load_date, unnest(regexp_split_to_array(comment, {DUCK_WHITESPACE})) AS word
          FROM rv WHERE comment IS NOT NULL) GROUP BY ALL)
SELECT load_date, 'sales' AS page, 'revenue' AS section, CAST(NULL AS INT) AS rank, CAST(NULL AS VARCHAR) AS label, CAST(revenue AS DOUBLE) AS value FROM tot
UNION ALL SELECT load_date, 'sales', 'count', NULL, NULL, CAST(n AS DOUBLE) FROM tot
UNION ALL {_ranked_sql('sales', 'top_revenue', 'sold', 'model_name', 'revenue', 'revenue DESC NULLS LAST, model_name NULLS FIRST', 5)}
UNION ALL {_ranked_sql('sales', 'bottom_revenue', 'sold', 'model_name', 'revenue', 'revenue ASC NULLS FIRST, model_name NULLS FIRST', 5)}
UNION ALL SELECT load_date, 'sales', 'share', NULL, model_name, CASE WHEN tot.revenue <> 0
          THEN CAST(sold.revenue AS DOUBLE) * 100 / CAST(tot.revenue AS DOUBLE) END FROM sold JOIN tot USING (load_date)
UNION ALL SELECT load_date, 'sales', 'payment', NULL, payment_method, CAST(paid.n AS DOUBLE) * 100 / CAST(tot.n AS DOUBLE) FROM paid JOIN tot USING (load_date)
UNION ALL {_ranked_sql('sales', 'top_count', 'sold', 'model_name', 'n', 'n DESC, model_name NULLS FIRST', 10)}
UNION ALL SELECT load_date, 'reviews', 'rating', NULL, CAST(rating AS VARCHAR),
          CAST(count(*) AS DOUBLE) * 100 / CAST(sum(count(*)) OVER (PARTITION BY load_date) AS DOUBLE) FROM rv GROUP BY load_date, rating
UNION ALL {_ranked_sql('reviews', 'best', 'rated', 'model_name', 'mean', 'mean DESC NULLS LAST, n DESC, model_name NULLS FIRST', 5)}
UNION ALL {_ranked_sql('reviews', 'worst', 'rated', 'model_name', 'mean', 'mean ASC NULLS FIRST, n DESC, model_name NULLS FIRST', 5)}
UNION ALL {_ranked_sql('reviews', 'words', 'words', 'word', 'n', 'n DESC, word', 50)}"""
