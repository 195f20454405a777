"""Erasing customers' personal data from a stored warehouse, while their transactions and reviews stay for the reports."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions.dates import date_range, parts_to_date
from carlot.plans.daily import FACTS, Layout, backfill, read_fact, read_lake
from carlot.plans.warehouse import SPAN_END, SPAN_START, REVIEW_FACT_CUMULATIVE_SQL, TRANSACTION_FACT_CUMULATIVE_SQL, lake_sql
from carlot.schemas import LAKE_PARTITION_COLUMNS
from carlot.sources.lake import write_partitions
from carlot.sources.tables import read_source
from carlot.workspace import new_work_dir

PERSONAL = ("customer_name", "address", "email", "phone_number")


def _is_complete(spark: SparkSession, path: str) -> bool:
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _publish(spark: SparkSession, path: str, partitions) -> None:
    """Replace the dates that a complete set of prepared rows covers, then empty that set."""
    # Readers of the table skip folders that begin with an underscore.
    prepared = f"{path}/_erasing"
    if _is_complete(spark, prepared):
        rows = spark.read.parquet(prepared)
        write_partitions(rows, path, partitions)
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(prepared)


def _blank(ids: DataFrame, read, path: str, key: str, columns, partitions, prefix: str = "") -> None:
    """Set ``columns`` to null where ``key`` is among ``ids``, rewriting only the load dates with such rows.

    The dates' new rows are complete in a folder of their own before the first
    old file goes, so a run that stops in between loses nothing.
    """
    spark = ids.sparkSession
    _publish(spark, path, partitions)
    rows, day = read(), parts_to_date(prefix)
    filled = functools.reduce(operator.or_, (F.col(c).isNotNull() for c in columns))
    # At most one row per load date.
    dates = [r[0] for r in rows.where(filled).join(ids, key, "left_semi").select(day).distinct().collect()]
    if dates:
        marked = rows.where(day.isin(dates)).join(ids.withColumn("listed", F.lit(True)), key, "left")
        kept = marked.withColumns({c: F.when(F.col("listed").isNull(), F.col(c)) for c in columns}).select(*rows.columns)
        kept.write.mode("overwrite").parquet(f"{path}/_erasing")
        _publish(spark, path, partitions)


def erase_customers(ids: DataFrame, layout: Layout) -> None:
    """Erase name, address, email and phone number of the customers in ``ids`` (one column ``id``) from the lake and both facts.

    The lake comes first, so facts that are rebuilt later stay erased. Unknown
    ids are ignored, repeating the job changes nothing, and a job that stopped
    midway is completed by running it again before other jobs write to the
    warehouse. Tables that earlier jobs left under ``spark.checkpoint.dir`` are
    not part of the warehouse; clear that folder as well.
    """
    spark = ids.sparkSession
    ids = ids.select("id").where("id IS NOT NULL").distinct()
    _blank(ids, lambda: read_lake(spark, layout, "customers"), layout.lake("customers"), "id", PERSONAL, LAKE_PARTITION_COLUMNS)
    for name, (spec, _, _) in FACTS.items():
        _blank(ids.withColumnRenamed("id", "customer_id"), lambda: read_fact(spark, layout, name), layout.fact(name),
               "customer_id", ["customer_name"], spec.partition_columns, spec.prefix)


def customer_rows(spark: SparkSession, layout: Layout) -> DataFrame:
    """What the lake of customers and both facts hold about customers, row by row."""
    found = read_lake(spark, layout, "customers").select(
        F.lit("customers").alias("table_name"), "id", F.col("id").alias("customer_id"), *PERSONAL, parts_to_date().alias("load_date"))
    for name, (spec, _, _) in FACTS.items():
        found = found.unionByName(read_fact(spark, layout, name).select(
            F.lit(name).alias("table_name"), F.col(spec.key_alias).alias("id"), "customer_id", "customer_name",
            parts_to_date(spec.prefix).alias("load_date")), allowMissingColumns=True)
    return found


def customer_erasure(spark: SparkSession, source_root: str) -> DataFrame:
    """The warehouse's rows about customers after those who joined in the first week of June asked to be erased."""
    layout = Layout(new_work_dir(spark, "warehouse"))
    sources = {t: read_source(spark, source_root, t) for t in ("dealer_transactions", "reviews", "customers", "car_models")}
    backfill(spark, sources, layout, date_range(SPAN_START, SPAN_END))
    joined = F.to_date("created_at")
    erase_customers(sources["customers"].where((joined >= "2024-06-01") & (joined < "2024-06-08")), layout)
    return customer_rows(spark, layout)


CUSTOMER_ERASURE_SQL = f"""
WITH erased AS (SELECT id FROM customers WHERE created_at >= DATE '2024-06-01' AND created_at < DATE '2024-06-08'),
found AS (
  SELECT 'customers' AS table_name, id, id AS customer_id, customer_name, address, email, phone_number, load_date FROM {lake_sql('customers')}
  UNION ALL SELECT 'transaction_fact', transaction_id, customer_id, customer_name, NULL, NULL, NULL,
                   make_date(transaction_year, transaction_month, transaction_day) FROM ({TRANSACTION_FACT_CUMULATIVE_SQL})
  UNION ALL SELECT 'review_fact', review_id, customer_id, customer_name, NULL, NULL, NULL,
                   make_date(review_year, review_month, review_day) FROM ({REVIEW_FACT_CUMULATIVE_SQL}))
SELECT table_name, id, customer_id, {", ".join(f"CASE WHEN customer_id NOT IN (FROM erased) THEN {c} END AS {c}" for c in PERSONAL)}, load_date
FROM found"""
