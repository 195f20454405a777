"""Approximate and model-based answers: sketches, a sampled estimate, a rating model and a forecast.

All of them run as Spark aggregations or Spark ML fits: sketches merge
per-partition summaries, so memory per task stays fixed however large the
history grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.functions.text import tokens
from carlot.operators.synth import unit
from carlot.plans.history import revenue_by_day
from carlot.plans.warehouse import Warehouse
from carlot.sources.tables import read_source
from carlot.workspace import materialize

SEED = 42
SAMPLE_FRACTION = 0.01
TEST_FROM = dt.datetime(2024, 6, 1)
FORECAST_DAYS = 14


# ---------------------------------------------------------------- sketches

def approx_distinct_customers_by_model(spark: SparkSession, source_root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per model name over the whole fact."""
    fact = Warehouse(spark, source_root).transaction_fact()
    return fact.groupBy("model_name").agg(F.approx_count_distinct("customer_id", 0.02).alias("approx_customers"))


def approx_amount_quantiles_by_payment_method(spark: SparkSession, source_root: str) -> DataFrame:
    """Median, 90th and 99th percentile amounts per payment method from mergeable quantile sketches."""
    fact = Warehouse(spark, source_root).transaction_fact()
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    per = fact.groupBy("payment_method").agg(F.count("amount").alias("n"), q.alias("q")).where("n > 0")
    return per.select("payment_method", "n", *[F.col("q")[i].cast("decimal(12,2)").alias(name)
                                               for i, name in enumerate(["p50", "p90", "p99"])])


def approx_top_review_words(spark: SparkSession, source_root: str, k: int = 50,
                            tracked: int = 10000) -> DataFrame:
    """The ``k`` most frequent comment tokens of the whole review fact, from a frequent-items sketch.

    Each task keeps at most ``tracked`` counters; per-partition sketches are
    merged, so memory does not grow with the vocabulary.
    """
    fact = Warehouse(spark, source_root).review_fact()
    words = fact.select(F.explode(tokens(F.col("comment"))).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    items = top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("word"),
                                                          F.col("t.count").cast("long").alias("approx_n"))
    ranked = items.orderBy(F.col("approx_n").desc(), F.col("word")).limit(k)
    return ranked.select(F.row_number().over(Window.orderBy(F.col("approx_n").desc(), F.col("word"))).alias("rank"),
                         "word", "approx_n")


# ---------------------------------------------------------------- sampling

def sampled_revenue_estimate(spark: SparkSession, source_root: str, p: float = SAMPLE_FRACTION) -> DataFrame:
    """Horvitz-Thompson estimate of total revenue from a seeded Bernoulli sample of ids.

    The draw is a hash of the id, so copies of an id are kept or dropped
    together and only the sample needs de-duplicating.
    """
    tx = read_source(spark, source_root, "dealer_transactions")
    kept = tx.where(F.col("amount").isNotNull() & (unit(SEED, "sample", F.col("id")) < p)) \
        .select("id", "amount").distinct()
    a = F.col("amount").cast("double")
    agg = kept.agg(F.count(F.lit(1)).alias("sample_rows"), F.sum(a).alias("s"), F.sum(a * a).alias("s2"))
    return agg.select("sample_rows", (F.coalesce("s", F.lit(0.0)) / p).alias("estimate"),
                      F.sqrt(F.coalesce("s2", F.lit(0.0)) * (1 - p) / (p * p)).alias("std_error"))


# ---------------------------------------------------------------- models

def rating_model(train: DataFrame) -> Pipeline:
    """Hashed term frequencies, IDF weights and a multinomial logistic regression on the comment."""
    tokenizer = RegexTokenizer(inputCol="text", outputCol="terms", pattern="[\\s\\p{Punct}]+", toLowercase=True)
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 16)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(labelCol="label", featuresCol="features", family="multinomial",
                            regParam=0.02, elasticNetParam=0.0, maxIter=30)
    return Pipeline(stages=[tokenizer, tf, idf, lr]).fit(train)


def _with_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", F.coalesce(F.col("comment"), F.lit("")))


def rating_prediction_from_comments(spark: SparkSession, source_root: str) -> DataFrame:
    """Predicted rating of every June review, from a model fitted on earlier reviews' comments.

    The prediction is the median of the predicted rating distribution, which
    minimises the expected absolute error.
    """
    reviews = read_source(spark, source_root, "reviews")
    cutoff = F.lit(TEST_FROM).cast("timestamp_ntz")
    train = _with_text(reviews.where((F.col("created_at") < cutoff) & F.col("rating").isNotNull())) \
        .withColumn("label", (F.col("rating") - 1).cast("double"))
    test = _with_text(reviews.where(F.col("created_at") >= cutoff))
    model = rating_model(train)
    probs = model.transform(test).withColumn("p", vector_to_array("probability"))
    cumulative = F.transform(F.sequence(F.lit(0), F.size("p") - 1),
                             lambda i: F.aggregate(F.slice("p", 1, i + 1), F.lit(0.0), lambda acc, x: acc + x))
    median = F.array_position(F.transform(cumulative, lambda c: c >= 0.5), True)
    return probs.select(F.col("id").alias("review_id"), median.cast("int").alias("predicted_rating"))


def daily_revenue_forecast(spark: SparkSession, source_root: str, days: int = FORECAST_DAYS) -> DataFrame:
    """Revenue forecast for the days after the last load date: weekday effects plus a linear trend.

    Fitted with Spark ML on the daily revenue history (one row per day); the
    band is the forecast plus or minus twice the residual standard deviation.
    """
    history = revenue_by_day(Warehouse(spark, source_root).transaction_fact()) \
        .select("load_date", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))
    history = materialize(history)  # one row per day, used by every fitting step
    start = history.agg(F.min("load_date")).first()[0]
    last = history.agg(F.max("load_date")).first()[0]
    if start is None:
        return spark.createDataFrame([], "forecast_date date, revenue_forecast double, lower double, upper double")

    def features(df):
        # All seven weekdays are columns, also those the history lacks.
        weekdays = {f"weekday_{k}": (F.dayofweek("load_date") == k).cast("double") for k in range(1, 8)}
        return df.withColumns({"t": F.datediff("load_date", F.lit(start)).cast("double"), **weekdays})

    assembler = VectorAssembler(inputCols=["t", *(f"weekday_{k}" for k in range(1, 8))], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.1)
    model = Pipeline(stages=[assembler, lr]).fit(features(history))
    fitted = model.transform(features(history))
    sd = fitted.agg(F.stddev(F.col("revenue") - F.col("prediction"))).first()[0] or 0.0
    future = spark.range(1, days + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("load_date"))
    out = model.transform(features(future))
    return out.select(F.col("load_date").alias("forecast_date"), F.col("prediction").alias("revenue_forecast"),
                      (F.col("prediction") - 2 * sd).alias("lower"), (F.col("prediction") + 2 * sd).alias("upper"))
