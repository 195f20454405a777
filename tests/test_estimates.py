"""Approximate answers stay inside their error bounds; the rating model beats a constant guess."""

import math

from pyspark.sql import functions as F

from carlot.functions.text import tokens
from carlot.plans import estimates as es
from carlot.plans.warehouse import Warehouse
from carlot.sources.tables import read_source
from conftest import data_dir

FOLDER = "sf0.01"


def test_distinct_customers_within_bounds(spark):
    folder = data_dir(FOLDER)
    got = {r.model_name: r.approx_customers for r in es.approx_distinct_customers_by_model(spark, folder).collect()}
    fact = Warehouse(spark, folder).transaction_fact()
    exact = {r.model_name: r.c for r in fact.groupBy("model_name").agg(F.countDistinct("customer_id").alias("c")).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(abs(got[k] - exact[k]) <= 0.25 * exact[k] and got[k] >= 1 for k in exact)


def test_quantiles_within_rank_error(spark):
    folder = data_dir(FOLDER)
    fact = Warehouse(spark, folder).transaction_fact()
    amounts = {}
    for r in fact.where("amount IS NOT NULL").select("payment_method", "amount").collect():
        amounts.setdefault(r.payment_method, []).append(r.amount)
    for r in es.approx_amount_quantiles_by_payment_method(spark, folder).collect():
        values = amounts[r.payment_method]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * len(values)
            assert sum(x <= v for x in values) >= (q - 0.01) * len(values)


def test_top_words_within_bounds(spark):
    folder = data_dir(FOLDER)
    got = es.approx_top_review_words(spark, folder).collect()
    fact = Warehouse(spark, folder).review_fact()
    counts = {r.word: r.n for r in fact.select(F.explode(tokens("comment")).alias("word"))
              .groupBy("word").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    c50 = ranked[49]
    returned = {r.word for r in got}
    assert len(got) == 50 and [r.rank for r in got] == list(range(1, 51))
    assert all(abs(r.approx_n - counts[r.word]) <= 0.001 * total for r in got)
    assert all(w in returned for w, c in counts.items() if c > c50 + 0.002 * total)
    assert all(counts[w] >= c50 - 0.002 * total for w in returned)


def test_sample_estimate_within_bounds(spark):
    folder = data_dir(FOLDER)
    r = es.sampled_revenue_estimate(spark, folder).first()
    tx = read_source(spark, folder, "dealer_transactions").where("amount IS NOT NULL").select("id", "amount").distinct()
    n, total = tx.count(), float(tx.agg(F.sum("amount")).first()[0])
    p = es.SAMPLE_FRACTION
    assert abs(r.estimate - total) <= 5 * r.std_error
    assert abs(r.sample_rows - p * n) <= 5 * math.sqrt(p * (1 - p) * n)


def test_rating_model_beats_most_frequent_rating(spark):
    folder = data_dir(FOLDER)
    reviews = read_source(spark, folder, "reviews")
    pred = es.rating_prediction_from_comments(spark, folder)
    test = reviews.where(F.col("created_at") >= F.lit(es.TEST_FROM).cast("timestamp_ntz"))
    assert pred.count() == test.count()
    assert pred.where("predicted_rating < 1 OR predicted_rating > 5 OR predicted_rating IS NULL").count() == 0
    train = reviews.where(F.col("created_at") < F.lit(es.TEST_FROM).cast("timestamp_ntz")).where("rating IS NOT NULL")
    mode = train.groupBy("rating").count().orderBy(F.desc("count"), F.desc("rating")).first()["rating"]
    joined = test.where("rating IS NOT NULL").join(pred, test["id"] == pred["review_id"])
    mae = joined.agg(F.avg(F.abs(F.col("rating") - F.col("predicted_rating")))).first()[0]
    base = joined.agg(F.avg(F.abs(F.col("rating") - F.lit(mode)))).first()[0]
    assert mae <= 0.9 * base, (mae, base)


def test_forecast_covers_next_two_weeks(spark):
    folder = data_dir("sf0.001")
    rows = es.daily_revenue_forecast(spark, folder).orderBy("forecast_date").collect()
    assert len(rows) == 14
    assert all(r.lower <= r.revenue_forecast <= r.upper for r in rows)
    assert (rows[-1].forecast_date - rows[0].forecast_date).days == 13
