"""Streaming jobs run over a source folder until everything available is processed.

Each query starts a stream on the given extract with a fresh checkpoint and
output folder under the shared checkpoint folder, runs it to the end of the
available input, and returns the table the stream produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlot.schemas import SOURCE_SCHEMAS, TRANSACTION_FACT_SCHEMA, lake_schema
from carlot.sources.lake import scan_partitioned
from carlot.sources.tables import read_source
from carlot.streaming import jobs
from carlot.workspace import new_work_dir


def _paths(spark: SparkSession, name: str) -> jobs.StreamPaths:
    root = new_work_dir(spark, name)
    return jobs.StreamPaths(output=f"{root}/output", checkpoint=f"{root}/checkpoint")


def _stream(spark: SparkSession, source_root: str, table: str) -> DataFrame:
    return jobs.read_stream(spark, f"{source_root.rstrip('/')}/{table}.parquet", SOURCE_SCHEMAS[table])


def stream_ingest_dealer_transactions(spark: SparkSession, source_root: str) -> DataFrame:
    """Transactions landed by a stream in a lake partitioned by commit date, once per id."""
    paths = _paths(spark, "stream-lake")
    jobs.stream_lake(_stream(spark, source_root, "dealer_transactions"), paths)
    return scan_partitioned(spark, paths.output, lake_schema("dealer_transactions"))


def stream_transaction_fact(spark: SparkSession, source_root: str) -> DataFrame:
    """Streamed transactions enriched with current customer and model names."""
    paths = _paths(spark, "stream-fact")
    jobs.stream_fact(_stream(spark, source_root, "dealer_transactions"),
                     read_source(spark, source_root, "customers"),
                     read_source(spark, source_root, "car_models"), paths)
    return scan_partitioned(spark, paths.output, TRANSACTION_FACT_SCHEMA)


def stream_revenue_by_model(spark: SparkSession, source_root: str) -> DataFrame:
    """Running transactions and revenue per model name, from checkpointed state."""
    paths = _paths(spark, "stream-revenue")
    totals = jobs.revenue_by_model_totals(_stream(spark, source_root, "dealer_transactions"),
                                          read_source(spark, source_root, "car_models"))
    jobs.stream_totals(totals, paths)
    return jobs.current_totals(spark, paths.output, ["model_name"], ["n", "revenue"],
                               "model_name string, n long, revenue decimal(22,2)")


def stream_review_word_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Running token counts over streamed review comments."""
    paths = _paths(spark, "stream-words")
    jobs.stream_totals(jobs.word_count_totals(_stream(spark, source_root, "reviews")), paths)
    return jobs.current_totals(spark, paths.output, ["word"], ["n"], "word string, n long")


def stream_daily_revenue_watermarked(spark: SparkSession, source_root: str) -> DataFrame:
    """Daily revenue windows closed by a one-day watermark, plus the windows open at the end."""
    paths = _paths(spark, "stream-windows")
    jobs.stream_daily_windows(_stream(spark, source_root, "dealer_transactions"), paths)
    emitted = scan_partitioned(spark, paths.output, "window_date date, n long, revenue decimal(22,2)")
    return jobs.close_open_windows(emitted, read_source(spark, source_root, "dealer_transactions"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAM_INGEST_DEALER_TRANSACTIONS_SQL = """
SELECT *, CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month,
       CAST(day(created_at) AS INT) AS day FROM (SELECT DISTINCT * FROM dealer_transactions)"""
STREAM_TRANSACTION_FACT_SQL = """
SELECT t.customer_id, c.customer_name, t.model_id, m.model_name, t.id AS transaction_id, t.amount,
       t.payment_method, CAST(year(t.created_at) AS INT) AS transaction_year,
       CAST(month(t.created_at) AS INT) AS transaction_month, CAST(day(t.created_at) AS INT) AS transaction_day
FROM (SELECT DISTINCT * FROM dealer_transactions) t
JOIN customers c ON t.customer_id = c.id JOIN car_models m ON t.model_id = m.id"""
STREAM_REVENUE_BY_MODEL_SQL = """
SELECT m.model_name, count(*) AS n, CAST(sum(t.amount) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT * FROM dealer_transactions) t JOIN car_models m ON t.model_id = m.id
GROUP BY m.model_name"""
STREAM_REVIEW_WORD_COUNTS_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(comment, '[ \\t\\n\\x0B\\f\\r]+')) AS word FROM reviews
  WHERE comment IS NOT NULL) GROUP BY word"""
