"""Cleaning jobs and gold marts against the reference SQL, on small and odd data."""

import pytest
from pyspark.sql import functions as F

from spokewise.operators import reference_sql as R
from spokewise.plans import jobs
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    ("clean_brands", R.CLEAN_BRANDS),
    ("clean_categories", R.CLEAN_CATEGORIES),
    ("clean_customers", R.CLEAN_CUSTOMERS),
    ("clean_orders", R.CLEAN_ORDERS),
    ("clean_order_items", R.CLEAN_ORDER_ITEMS),
    ("clean_products", R.CLEAN_PRODUCTS),
    ("clean_staffs", R.CLEAN_STAFFS),
    ("clean_stocks", R.CLEAN_STOCKS),
    ("clean_stores", R.CLEAN_STORES),
    ("sales_by_location", R.SALES_BY_LOCATION),
    ("sales_by_category_year", R.SALES_BY_CATEGORY_YEAR),
    ("sales_by_category_month", R.SALES_BY_CATEGORY_MONTH),
    ("mean_price_by_seller_month", R.MEAN_PRICE_BY_SELLER_MONTH),
    ("units_by_store_month", R.UNITS_BY_STORE_MONTH),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, lake_root, folder, name, sql):
    d = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d), sql)


def test_marts_are_ordered(spark, lake_root):
    d = data_dir("odd")
    loc = [r.TotalVendas for r in jobs.sales_by_location(spark, d).collect()]
    assert [v for v in loc if v is not None] == sorted([v for v in loc if v is not None], reverse=True)
    cat = [(r.year, r.Categoria) for r in jobs.sales_by_category_year(spark, d).collect()]
    key = [((y is not None, y), (c is not None, c)) for y, c in cat]
    assert key == sorted(key)
    units = [(r.total_venda_mes, r.Loja) for r in jobs.units_by_store_month(spark, d).collect()]
    assert units == sorted(units, key=lambda t: (-t[0], t[1]))
    months = [r.ano_mes_venda for r in jobs.mean_price_by_seller_month(spark, d).collect()]
    assert months == sorted(months, key=lambda m: (m is not None, m))


def test_stored_marts_keep_order(spark, lake_root):
    d = data_dir("sf0.001")
    want = [tuple(r) for r in jobs.units_by_store_month(spark, d).collect()]
    stored = spark.read.parquet(f"{lake_root}/gold/parquet/vendasMesLoja")
    assert [tuple(r) for r in stored.collect()] == want


def test_cleaning_law_kept_plus_rejected_is_input(spark):
    from spokewise.plans.inputs import Inputs
    src = Inputs(spark, data_dir("odd"))
    raw = src.raw("brands")
    kept = src.clean("brands").count()
    rejected = raw.filter(F.col("brand_id").isNull() | F.col("brand_name").isNull()).count()
    assert kept + rejected == raw.count()


@pytest.mark.parametrize("name", ["clean_orders", "clean_order_items", "clean_customers",
                                  "sales_by_category_year", "order_totals", "rfm_scores"])
def test_same_results_with_ansi_on_and_off(spark, lake_root, name):
    from tests.helpers import rows_of_spark
    d = data_dir("odd")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    on = rows_of_spark(getattr(jobs, name)(spark, d))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = rows_of_spark(getattr(jobs, name)(spark, d))
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert on == off


@pytest.mark.parametrize("name", ["table_profile", "dedupe_order_items", "order_open_duration",
                                  "clean_orders"])
def test_same_results_in_any_session_time_zone(spark, lake_root, name):
    from tests.helpers import rows_of_spark
    d = data_dir("odd")
    utc = rows_of_spark(getattr(jobs, name)(spark, d))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = rows_of_spark(getattr(jobs, name)(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
