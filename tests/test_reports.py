"""Report jobs against the reference SQL, on the odd sample and the smallest scale."""

import pytest

from spokewise.operators import reference_sql as R
from spokewise.plans import jobs
from tests.helpers import assert_same_rows, data_dir, duck

NAMES = [
    "order_totals", "sales_by_product", "sales_by_category", "sales_by_brand", "line_amounts",
    "sales_fact_wide", "basket_size_by_month", "model_year_age_sales",
    "discount_by_brand_category", "top_products_per_store", "revenue_by_store_month",
    "sales_by_customer_state", "sales_by_seller_year", "seller_rank_in_store_month",
    "inactive_seller_sales", "revenue_rollup_state_store", "purchase_patterns", "rfm_scores",
    "cohort_retention", "customer_order_sessions", "first_purchase_category",
    "top_customers_by_spend", "customer_duplicates", "order_status_pivot_by_month",
    "open_order_backlog", "late_shipments", "delivery_span_by_store_month", "stock_by_store",
    "sell_through_by_store_product", "stock_shortfall", "store_month_calendar",
    "store_revenue_mom_growth", "category_yoy_growth", "store_running_revenue",
    "rolling_28d_store_revenue", "catalog_price_mismatch", "discount_outliers", "orphan_keys",
    "duplicate_keys", "product_tiers", "seller_store_mismatch", "order_open_duration",
    "store_category_mix", "repeat_customer_rate_by_store",
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, name):
    d = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d), getattr(R, name.upper()))
