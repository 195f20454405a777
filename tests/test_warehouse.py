"""Lakes and facts agree with the daily rule written directly in SQL."""

import pytest

from carlot.plans import warehouse as wh
from conftest import assert_same_rows, data_dir

CASES = [
    (wh.ingest_dealer_transactions, wh.INGEST_SQL["ingest_dealer_transactions"]),
    (wh.ingest_customers, wh.INGEST_SQL["ingest_customers"]),
    (wh.ingest_car_models, wh.INGEST_SQL["ingest_car_models"]),
    (wh.ingest_suppliers, wh.INGEST_SQL["ingest_suppliers"]),
    (wh.ingest_reviews, wh.INGEST_SQL["ingest_reviews"]),
    (wh.ingest_service_history, wh.INGEST_SQL["ingest_service_history"]),
    (wh.ingest_employees, wh.INGEST_SQL["ingest_employees"]),
    (wh.ingest_with_late_rows, wh.INGEST_WITH_LATE_ROWS_SQL),
    (wh.transaction_fact_cumulative, wh.TRANSACTION_FACT_CUMULATIVE_SQL),
    (wh.transaction_fact_same_day, wh.TRANSACTION_FACT_SAME_DAY_SQL),
    (wh.review_fact_cumulative, wh.REVIEW_FACT_CUMULATIVE_SQL),
    (wh.review_fact_same_day, wh.REVIEW_FACT_SAME_DAY_SQL),
    (wh.transaction_fact_from_complete_lake, wh.TRANSACTION_FACT_FROM_COMPLETE_LAKE_SQL),
    (wh.transaction_fact_rejects, wh.TRANSACTION_FACT_REJECTS_SQL),
    (wh.review_fact_rejects, wh.REVIEW_FACT_REJECTS_SQL),
    (wh.review_fact_preview, wh.REVIEW_FACT_PREVIEW_SQL),
    (wh.latest_load_preview, wh.LATEST_LOAD_PREVIEW_SQL),
    (wh.latest_load_counts, wh.LATEST_LOAD_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)


def test_fact_and_rejects_partition_the_lake(spark):
    folder = data_dir("odd")
    w = wh.Warehouse(spark, folder)
    lake = w.lake("dealer_transactions").count()
    kept = w.transaction_fact().count()
    rejected = wh.transaction_fact_rejects(spark, folder).count()
    assert kept + rejected == lake


def test_same_day_rows_are_cumulative_rows(spark):
    folder = data_dir("odd")
    same = wh.review_fact_same_day(spark, folder)
    cumulative = wh.review_fact_cumulative(spark, folder)
    assert same.exceptAll(cumulative).count() == 0
