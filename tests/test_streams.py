"""Streams give the batch answer, and a restart neither loses nor repeats rows."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carlot.plans import streams as st
from carlot.schemas import SOURCE_SCHEMAS
from carlot.sources.tables import read_source
from carlot.streaming import jobs
from conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("query,sql", [
    (st.stream_ingest_dealer_transactions, st.STREAM_INGEST_DEALER_TRANSACTIONS_SQL),
    (st.stream_transaction_fact, st.STREAM_TRANSACTION_FACT_SQL),
    (st.stream_revenue_by_model, st.STREAM_REVENUE_BY_MODEL_SQL),
    (st.stream_review_word_counts, st.STREAM_REVIEW_WORD_COUNTS_SQL),
], ids=["ingest", "fact", "revenue", "words"])
def test_matches_reference_sql(spark, query, sql):
    folder = data_dir("odd")
    assert_same_rows(query(spark, folder), sql, folder)


def _split(src_file, out_dir, parts):
    table = pq.read_table(src_file)
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(out_dir, exist_ok=True)
    files = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def test_restart_without_loss_or_duplicates(spark, tmp_path):
    src = os.path.join(data_dir("odd"), "dealer_transactions.parquet")
    staging, inbox = tmp_path / "staging", tmp_path / "inbox"
    files = _split(src, str(staging), 4)
    inbox.mkdir()
    paths = jobs.StreamPaths(str(tmp_path / "lake"), str(tmp_path / "cp"))
    schema = SOURCE_SCHEMAS["dealer_transactions"]
    for f in files[:2]:
        os.link(f, inbox / os.path.basename(f))
    jobs.stream_lake(jobs.read_stream(spark, str(inbox), schema, 1), paths)
    for f in files[2:]:
        os.link(f, inbox / os.path.basename(f))
    jobs.stream_lake(jobs.read_stream(spark, str(inbox), schema, 1), paths)
    lake = spark.read.parquet(paths.output)
    want = read_source(spark, data_dir("odd"), "dealer_transactions").distinct()
    assert lake.count() == want.count() == lake.select("id").distinct().count()


def test_totals_survive_restart(spark, tmp_path):
    src = os.path.join(data_dir("odd"), "reviews.parquet")
    staging, inbox = tmp_path / "staging", tmp_path / "inbox"
    files = _split(src, str(staging), 3)
    inbox.mkdir()
    paths = jobs.StreamPaths(str(tmp_path / "log"), str(tmp_path / "cp"))
    schema = SOURCE_SCHEMAS["reviews"]
    os.link(files[0], inbox / os.path.basename(files[0]))
    jobs.stream_totals(jobs.word_count_totals(jobs.read_stream(spark, str(inbox), schema, 1)), paths)
    for f in files[1:]:
        os.link(f, inbox / os.path.basename(f))
    jobs.stream_totals(jobs.word_count_totals(jobs.read_stream(spark, str(inbox), schema, 1)), paths)
    got = jobs.current_totals(spark, paths.output, ["word"], ["n"], "word string, n long")
    folder = data_dir("odd")
    assert_same_rows(got, st.STREAM_REVIEW_WORD_COUNTS_SQL, folder)


def test_watermarked_windows_bounds(spark):
    folder = data_dir("sf0.001")
    got = {r.window_date: (r.n, r.revenue) for r in st.stream_daily_revenue_watermarked(spark, folder).collect()}
    src = read_source(spark, folder, "dealer_transactions").distinct()
    total = {r.d: r.c for r in src.groupBy(F.to_date("created_at").alias("d")).agg(F.count("*").alias("c")).collect()}
    assert set(got) <= set(total)
    assert all(got[d][0] <= total[d] for d in got)
    assert sum(v[0] for v in got.values()) >= 0.95 * sum(total.values())


def test_watermark_across_batches_keeps_every_on_time_row(spark, tmp_path):
    import pandas as pd

    src = os.path.join(data_dir("sf0.01"), "dealer_transactions.parquet")
    table = pq.read_table(src).sort_by("id")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    step = (table.num_rows + 7) // 8
    for i in range(8):
        pq.write_table(table.slice(i * step, step), str(inbox / f"part-{i:03d}.parquet"))
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "cp"))
    stream = jobs.read_stream(spark, str(inbox), SOURCE_SCHEMAS["dealer_transactions"], 1)
    jobs.stream_daily_windows(stream, paths)
    emitted = spark.read.parquet(paths.output)
    source = spark.read.schema(SOURCE_SCHEMAS["dealer_transactions"]).parquet(str(inbox))
    got = {r.window_date: (r.n, r.revenue) for r in jobs.close_open_windows(emitted, source).collect()}

    # Brute force: a row is on time when it is at most a day older than every earlier id's commit.
    rows = table.to_pandas().drop_duplicates("id").sort_values("id")
    before = rows["created_at"].cummax().shift(1)
    rows["on_time"] = before.isna() | (rows["created_at"] >= before - pd.Timedelta(days=1))
    rows["day"] = rows["created_at"].dt.date
    per_day = rows.groupby("day").agg(total=("id", "size"), on_time=("on_time", "sum"))
    for day, r in per_day.iterrows():
        if r.on_time:
            assert day in got
        if day in got:
            assert r.on_time <= got[day][0] <= r.total
            if r.on_time == r.total:
                exact = rows.loc[rows["day"] == day, "amount"].dropna().sum()
                assert got[day][1] == exact


def test_a_very_common_customer_is_spread_over_tasks(spark):
    # Made-up sales, most of them to one customer.
    sales = spark.range(0, 8000, 1, 8).select("id", F.when(F.col("id") % 10 < 7, 1).when(F.col("id") % 10 == 7, None).otherwise(F.col("id")).alias("customer_id"))
    names = spark.range(0, 8000, 2).union(spark.range(1, 2)).select(F.col("id").alias("customer_id"), F.concat(F.lit("n"), "id").alias("customer_name"))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        joined = jobs._with_names(sales, names, "customer_id")
        tasks = joined.groupBy(F.spark_partition_id().alias("task")).count().collect()
        assert max(t["count"] for t in tasks) < 1000
        assert sorted(joined.select("id", "customer_id", "customer_name").collect()) == sorted(
            sales.join(names, "customer_id").select("id", "customer_id", "customer_name").collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
