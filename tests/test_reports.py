"""Sales and review reports agree with their reference SQL."""

import pytest

from carlot.plans import reviews as rv
from carlot.plans import sales as sa
from conftest import assert_same_rows, data_dir

CASES = [
    (sa.latest_transaction_snapshot, sa.LATEST_TRANSACTION_SNAPSHOT_SQL),
    (sa.sales_kpis_latest_day, sa.SALES_KPIS_LATEST_DAY_SQL),
    (sa.revenue_by_model_latest_day, sa.REVENUE_BY_MODEL_LATEST_DAY_SQL),
    (sa.top_five_models_by_revenue, sa.TOP_FIVE_MODELS_BY_REVENUE_SQL),
    (sa.bottom_five_models_by_revenue, sa.BOTTOM_FIVE_MODELS_BY_REVENUE_SQL),
    (sa.revenue_share_by_model, sa.REVENUE_SHARE_BY_MODEL_SQL),
    (sa.payment_method_distribution, sa.PAYMENT_METHOD_DISTRIBUTION_SQL),
    (sa.transactions_by_model_latest_day, sa.TRANSACTIONS_BY_MODEL_LATEST_DAY_SQL),
    (sa.top_ten_models_by_transaction_count, sa.TOP_TEN_MODELS_BY_TRANSACTION_COUNT_SQL),
    (sa.sales_page_refresh, sa.SALES_PAGE_REFRESH_SQL),
    (rv.latest_review_snapshot, rv.LATEST_REVIEW_SNAPSHOT_SQL),
    (rv.rating_distribution, rv.RATING_DISTRIBUTION_SQL),
    (rv.rating_stats_by_model, rv.RATING_STATS_BY_MODEL_SQL),
    (rv.best_rated_models, rv.BEST_RATED_MODELS_SQL),
    (rv.worst_rated_models, rv.WORST_RATED_MODELS_SQL),
    (rv.review_tokens, rv.REVIEW_TOKENS_SQL),
    (rv.review_word_counts, rv.REVIEW_WORD_COUNTS_SQL),
    (rv.top_fifty_review_words, rv.TOP_FIFTY_REVIEW_WORDS_SQL),
    (rv.review_page_refresh, rv.REVIEW_PAGE_REFRESH_SQL),
    (rv.review_word_counts_by_rating, rv.REVIEW_WORD_COUNTS_BY_RATING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)
