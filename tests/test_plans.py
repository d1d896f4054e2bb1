"""Physical plans: pruned scans, pushed filters, no Python evaluation, no Cartesian products."""

import re

import pytest

from spokewise.plans import jobs
from spokewise.plans.inputs import Inputs
from tests.helpers import data_dir

PLAN_JOBS = ["order_totals", "sales_by_product", "sales_by_category", "sales_fact_wide",
             "revenue_by_store_month", "purchase_patterns", "rfm_scores", "cohort_retention",
             "customer_order_sessions", "top_products_per_store", "store_running_revenue",
             "rolling_28d_store_revenue", "stock_shortfall", "table_profile", "orphan_keys",
             "duplicate_keys", "product_pair_counts", "sales_by_category_month",
             "late_shipments", "discount_outliers"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans a {node}"


def test_order_lines_scan_only_needed_columns(spark):
    from spokewise.operators import marts
    src = Inputs(spark, data_dir("sf0.001"))
    df = marts.sales_by_location(src.clean("store_orders"), src.clean("order_items"),
                                 src.clean("stores"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(df)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    orders = [s for s in schemas if "shipped_date" in s][0]
    assert "landed_at" not in orders and "order_status" not in orders
    items = [s for s in schemas if "quantity" in s][0]
    assert "landed_at" not in items
    assert "GreaterThan(quantity,0)" in plan


def test_sales_lines_exchanges(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        from spokewise.operators.reports import order_totals
        plan = _plan(order_totals(Inputs(spark, data_dir("sf0.001")).lines))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Lines: one exchange for the distinct (after a map-side combine), one for the
    # join; orders: one.  The per-order aggregate reuses the join partitioning.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "SortMergeJoin" in plan


def test_current_orders_use_group_limit(spark):
    plan = _plan(Inputs(spark, data_dir("sf0.001")).current_orders)
    assert "WindowGroupLimit" in plan
