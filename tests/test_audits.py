"""Audits agree with their reference SQL."""

import pytest

from carlot.plans import audits as au
from conftest import assert_same_rows, data_dir

CASES = [
    (au.source_duplicate_rows, au.SOURCE_DUPLICATE_ROWS_SQL),
    (au.validate_dealer_transactions, au.VALIDATE_DEALER_TRANSACTIONS_SQL),
    (au.duplicate_review_submissions, au.DUPLICATE_REVIEW_SUBMISSIONS_SQL),
    (au.customer_identity_clusters, au.CUSTOMER_IDENTITY_CLUSTERS_SQL),
    (au.supplier_name_duplicates, au.SUPPLIER_NAME_DUPLICATES_SQL),
    (au.model_name_catalog, au.MODEL_NAME_CATALOG_SQL),
    (au.service_cost_by_model, au.SERVICE_COST_BY_MODEL_SQL),
    (au.monthly_service_cost, au.MONTHLY_SERVICE_COST_SQL),
    (au.headcount_by_position, au.HEADCOUNT_BY_POSITION_SQL),
    (au.ingest_missed_late_rows, au.INGEST_MISSED_LATE_ROWS_SQL),
    (au.high_water_marks_by_day, au.HIGH_WATER_MARKS_BY_DAY_SQL),
    (au.ingest_catch_up_after_stop, au.INGEST_CATCH_UP_AFTER_STOP_SQL),
]


@pytest.mark.parametrize("scale", ["odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)


def test_components_follow_long_chains(spark):
    from carlot.operators.components import min_label_components
    # A made-up chain 0-1-2-...-39 where neighbours share one key, plus a lone node.
    links = [(i, f"k{i}") for i in range(40)] + [(i + 1, f"k{i}") for i in range(39)]
    nodes = spark.createDataFrame([(i,) for i in range(41)], "id long")
    got = dict(min_label_components(nodes, spark.createDataFrame(links, "id long, key string")).collect())
    assert all(got[i] == 0 for i in range(40)) and got[40] == 40


def test_repeated_submissions_compare_content_exactly(spark):
    from carlot.plans.audits import repeated_submissions
    # Made-up reviews: exact copies, a case difference, empty versus missing text, a null rating.
    rows = [(1, 5, 9, 4, "Good car"), (2, 5, 9, 4, "Good car"), (3, 5, 9, 4, "good car"),
            (4, 5, 9, None, ""), (5, 5, 9, None, ""), (6, 5, 9, None, None), (7, None, 9, 4, "Good car"),
            (8, 5, 9, None, None)]
    df = spark.createDataFrame(rows, "id long, customer_id long, model_id long, rating int, comment string")
    got = sorted(tuple(r) for r in repeated_submissions(df).collect())
    assert got == [(2, 1), (5, 4), (8, 6)]
