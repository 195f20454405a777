"""Whole-history reports agree with their reference SQL."""

import pytest

from carlot.plans import history as hi
from conftest import assert_same_rows, data_dir

CASES = [
    (hi.daily_revenue_history, hi.DAILY_REVENUE_HISTORY_SQL),
    (hi.running_revenue_by_day, hi.RUNNING_REVENUE_BY_DAY_SQL),
    (hi.monthly_revenue_by_model, hi.MONTHLY_REVENUE_BY_MODEL_SQL),
    (hi.payment_mix_by_month, hi.PAYMENT_MIX_BY_MONTH_SQL),
    (hi.revenue_by_transaction_type, hi.REVENUE_BY_TRANSACTION_TYPE_SQL),
    (hi.customer_revenue_totals, hi.CUSTOMER_REVENUE_TOTALS_SQL),
    (hi.top_ten_customers_by_revenue, hi.TOP_TEN_CUSTOMERS_BY_REVENUE_SQL),
    (hi.model_rating_vs_revenue, hi.MODEL_RATING_VS_REVENUE_SQL),
    (hi.day_over_day_model_revenue, hi.DAY_OVER_DAY_MODEL_REVENUE_SQL),
    (hi.brand_revenue_rank, hi.BRAND_REVENUE_RANK_SQL),
    (hi.customer_monthly_cohorts, hi.CUSTOMER_MONTHLY_COHORTS_SQL),
]


@pytest.mark.parametrize("scale", ["odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)
