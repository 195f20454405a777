"""Structured Streaming versions of the ingest, the fact build and the running reports.

Progress lives in each query's checkpoint folder, so a stopped job resumes
where it left off. Sinks that append rows (the lake, the fact) are written by
``foreachBatch`` and skip ids already landed in the batch's own date
partitions, which makes a replayed batch after a crash harmless. Running
totals are kept in Spark's state store and written as a change log of
(key, value, batch) rows; the current value of a key is its latest row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.functions.dates import split_date
from carlot.functions.text import tokens
from carlot.operators.ingest import read_lake_or_none
from carlot.schemas import LAKE_PARTITION_COLUMNS


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path``; a single file is watched through a one-file glob."""
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamPaths:
    """Output table and checkpoint folder of one streaming job."""

    output: str
    checkpoint: str


def run_to_completion(writer) -> object:
    """Process everything available now, then stop; return the finished query."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- idempotent appends

def _append_new(batch: DataFrame, path: str, key: str, partition_cols) -> None:
    spark = batch.sparkSession
    cached = rows = batch.dropDuplicates([key]).persist()
    try:
        existing = read_lake_or_none(spark, path)
        if existing is not None:
            # A batch touches a handful of dates (at most one per calendar day):
            # they become a literal partition filter, so only those folders are read.
            days = [tuple(r) for r in rows.select(*partition_cols).distinct().collect()]
            if not days:
                return
            y, m, d = partition_cols
            touched = F.make_date(F.col(y), F.col(m), F.col(d)).isin(
                [F.make_date(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in days])
            landed = existing.where(touched).select(key, *partition_cols)
            rows = rows.join(landed, [key, *partition_cols], "left_anti")
        rows.write.partitionBy(*partition_cols).mode("append").parquet(path)
    finally:
        cached.unpersist()


def stream_lake(source: DataFrame, paths: StreamPaths, key: str = "id", ts: str = "created_at"):
    """Land a stream in a lake partitioned by the commit date, exactly once per key."""
    stamped = source.withColumns(dict(zip(LAKE_PARTITION_COLUMNS, split_date(F.to_date(ts)).values())))
    writer = (stamped.writeStream.option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda df, _: _append_new(df, paths.output, key, LAKE_PARTITION_COLUMNS)))
    return run_to_completion(writer)


# Keys of more than this part of a batch's rows are joined without moving the rows; there can be no more keys than its inverse.
COMMON_SHARE = 1 / 200


def _with_names(rows: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to ``names`` on ``key``; the names of very common keys go to every task.

    Otherwise all sales to the walk-in customer would meet in one task.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col(key).isNotNull())
    # At most 200 keys.
    common = [r[key] for r in counts.where(F.col("n") > rows.count() * COMMON_SHARE).select(key).collect()]
    if not common:
        return rows.join(names, key)
    is_common = F.col(key).isin(common)
    return rows.where(is_common).join(F.broadcast(names.where(is_common)), key).unionByName(rows.where(~is_common).join(names.where(~is_common), key))


def stream_fact(transactions: DataFrame, customers: DataFrame, car_models: DataFrame, paths: StreamPaths):
    """Enrich streamed transactions with names from the current dimensions; land each id once."""
    cust = customers.select(F.col("id").alias("customer_id"), "customer_name")
    models = car_models.select(F.col("id").alias("model_id"), "model_name")
    parts = ("transaction_year", "transaction_month", "transaction_day")

    def append(batch: DataFrame, _: int) -> None:
        enriched = _with_names(batch, cust, "customer_id").join(models, "model_id").select(
            "customer_id", "customer_name", "model_id", "model_name", F.col("id").alias("transaction_id"),
            "amount", "payment_method",
            *[c.alias(n) for n, c in split_date(F.to_date("created_at"), "transaction_").items()])
        _append_new(enriched, paths.output, "transaction_id", parts)

    writer = transactions.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(append)
    return run_to_completion(writer)


# ---------------------------------------------------------------- running totals

def _append_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(path)


def stream_totals(totals: DataFrame, paths: StreamPaths):
    """Run a streaming aggregation in update mode, appending changed rows to a change log."""
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda df, bid: _append_changes(df, bid, paths.output)))
    return run_to_completion(writer)


def current_totals(spark: SparkSession, change_log: str, keys: list[str], values: list[str],
                   schema: str) -> DataFrame:
    """Latest value of every key in a change log (a replayed batch writes identical rows)."""
    log = read_lake_or_none(spark, change_log)
    if log is None:
        return spark.createDataFrame([], schema)
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


def revenue_by_model_totals(transactions: DataFrame, car_models: DataFrame) -> DataFrame:
    """Streaming aggregation: distinct transactions and revenue per model name."""
    models = car_models.select(F.col("id").alias("model_id"), "model_name")
    distinct_tx = transactions.dropDuplicates(["id"])
    return distinct_tx.join(models, "model_id").groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"))


def word_count_totals(reviews: DataFrame) -> DataFrame:
    """Streaming aggregation: occurrences of each comment token."""
    return reviews.select(F.explode(tokens(F.col("comment"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- watermarked windows

def daily_windows(transactions: DataFrame, delay: str = "1 day") -> DataFrame:
    """Daily revenue windows on commit time; rows later than the watermark are dropped.

    Watermarks need a time-zone aware event time, so the commit time is cast;
    with the session time zone at UTC the windows are the calendar days of
    the stored values.
    """
    timed = transactions.withColumn("event_time", F.col("created_at").cast("timestamp"))
    on_time = timed.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["id"])
    return on_time.groupBy(F.window("event_time", "1 day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue")).select(
        F.to_date(F.col("window.start")).alias("window_date"), "n", "revenue")


def stream_daily_windows(transactions: DataFrame, paths: StreamPaths):
    """Emit each day's window once, after the watermark closes it."""
    writer = (daily_windows(transactions).writeStream.outputMode("append").format("parquet")
              .option("path", paths.output).option("checkpointLocation", paths.checkpoint))
    return run_to_completion(writer)


def close_open_windows(emitted: DataFrame, source: DataFrame) -> DataFrame:
    """At end of input, add the windows the watermark has not closed yet.

    Rows of a still-open window were never dropped as late, so those windows
    are the batch aggregate of the source rows of every day the stream has
    not emitted; closed windows come from the stream's own output.
    """
    emitted_days = emitted.select("window_date")
    tail = (source.distinct().withColumn("window_date", F.to_date("created_at"))
            .join(emitted_days, "window_date", "left_anti")
            .groupBy("window_date").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue")))
    return emitted.unionByName(tail)
