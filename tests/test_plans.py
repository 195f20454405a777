"""The physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from carlot.functions.dates import date_range
from carlot.operators.ingest import replay_ingest, visible_rows
from carlot.operators.ranking import latest_snapshot
from carlot.plans import daily, reviews, sales
from carlot.plans.warehouse import Warehouse
from carlot.sources.tables import read_source
from conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_stored_snapshot_prunes_partitions(spark, tmp_path):
    layout = daily.Layout(str(tmp_path))
    daily.backfill(spark, daily.read_sources(spark, data_dir("sf0.001")), layout, date_range("2024-06-25", "2024-06-30"))
    snap = latest_snapshot(daily.read_fact(spark, layout, "transaction_fact"), "transaction_")
    text = plan_of(snap)
    filters = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "transaction_day" in filters[0] and "Subquery" in filters[0]
    assert {(r.transaction_year, r.transaction_month, r.transaction_day) for r in snap.collect()} <= {(2024, 6, 30)}


def test_latest_day_reads_only_its_own_commits(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    text = plan_of(next(wh.loads("dealer_transactions")))
    assert "GreaterThanOrEqual(created_at,2024-06-30T00:00" in text
    # The report's snapshot is that day's stored rows: no join or search for the date is left.
    snapshot = plan_of(sales.latest_transaction_snapshot(spark, data_dir("sf0.001")))
    assert "Join" not in snapshot and "Subquery" not in snapshot and "Exchange" not in snapshot


def test_top_k_does_not_sort_everything(spark):
    tx = Warehouse(spark, data_dir("sf0.001")).transaction_fact()
    top = sales.top_by_revenue(sales.revenue_by_model(tx))
    assert "TakeOrderedAndProject" in plan_of(top)


def test_reports_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    for df in (sales.sales_page_refresh(spark, folder), reviews.review_word_counts_by_rating(spark, folder)):
        text = plan_of(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_source_filters_reach_the_scan(spark):
    src = read_source(spark, data_dir("sf0.001"), "dealer_transactions")
    text = plan_of(visible_rows(src, "2024-03-01").select("id"))
    assert "PushedFilters: [IsNotNull(created_at), LessThan(created_at" in text
    assert "ReadSchema: struct<id:bigint,created_at:timestamp_ntz>" in text


def test_replay_broadcasts_only_the_day_plan(spark):
    src = read_source(spark, data_dir("sf0.001"), "reviews")
    text = plan_of(replay_ingest(src, date_range("2024-01-01", "2024-06-30")))
    assert "BroadcastHashJoin" in text
    assert text.count("Exchange hashpartitioning") <= 1
