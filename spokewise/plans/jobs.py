"""Jobs over one landing folder.

Every function here takes ``(spark, landing_dir)``, reads the landed tables of
that folder and returns the job's result as a DataFrame.  Jobs that store
tables write them under :meth:`spokewise.plans.lake.Lake.for_run` and return
what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.text import email_key, phone_digits
from spokewise.operators import (
    approx,
    baskets,
    cleaning,
    customers,
    dedupe,
    graphs,
    marts,
    models,
    orders,
    quality,
    reports,
    stock,
    timeseries,
)
from spokewise.operators import order_history as history
from spokewise.operators.lineage import cut
from spokewise.plans import refresh, sales_mart
from spokewise.plans.inputs import Inputs
from spokewise.plans.lake import Lake
from spokewise.sources import ingest, merge
from spokewise.sources.landing import read_as_landed
from spokewise.sources.storage import publish, read_table, write_table
from spokewise.streaming import jobs as streams
from spokewise.streaming.jobs import StreamPaths

LANDED_TABLES = ("brands", "categories", "customers", "store_orders", "order_items", "products",
                 "staffs", "stocks", "stores")

CLEAN_TABLES = {
    "brands": "brands", "categories": "categories", "customers": "customers",
    "store_orders": "orders", "order_items": "order_items", "products": "products",
    "staffs": "staffs", "stocks": "stocks", "stores": "stores",
}


def _store_clean(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    lake = Lake.for_run(spark, f"clean-{CLEAN_TABLES[table]}")
    clean = Inputs(spark, landing_dir).clean(table)
    path = lake.silver(CLEAN_TABLES[table])
    write_table(clean, path, fmt=lake.fmt)
    return read_table(spark, path, lake.fmt)


def clean_brands(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean brands, stored and read back."""
    return _store_clean(spark, landing_dir, "brands")


def clean_categories(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean categories, stored and read back."""
    return _store_clean(spark, landing_dir, "categories")


def clean_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean customers, stored and read back."""
    return _store_clean(spark, landing_dir, "customers")


def clean_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean orders, stored and read back."""
    return _store_clean(spark, landing_dir, "store_orders")


def clean_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean order lines, stored and read back."""
    return _store_clean(spark, landing_dir, "order_items")


def clean_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean products, stored and read back."""
    return _store_clean(spark, landing_dir, "products")


def clean_staffs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean staff, stored and read back."""
    return _store_clean(spark, landing_dir, "staffs")


def clean_stocks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean stock levels, stored and read back."""
    return _store_clean(spark, landing_dir, "stocks")


def clean_stores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean stores, stored and read back."""
    return _store_clean(spark, landing_dir, "stores")


def _mart_frame(name: str, src: Inputs) -> DataFrame:
    o, i = src.clean("store_orders"), src.clean("order_items")
    if name == "sales_by_location":
        return marts.sales_by_location(o, i, src.clean("stores"))
    if name == "sales_by_category_year":
        return marts.sales_by_category_year(o, i, src.clean("products"), src.clean("categories"))
    if name == "mean_price_by_seller_month":
        return marts.mean_price_by_seller_month(o, i, src.clean("staffs"))
    if name == "units_by_store_month":
        return marts.units_by_store_month(o, i, src.clean("stores"))
    raise KeyError(name)


def publish_mart(lake: Lake, name: str, df: DataFrame) -> DataFrame:
    """Write a mart as a transactional table and as a Parquet folder, in order."""
    stored = marts.STORED_NAMES[name]
    publish(df, [(lake.fmt, lake.gold(stored), True), ("parquet", lake.gold(stored, "parquet"), False)],
            keep_order=True)
    return df


def _mart(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    lake = Lake.for_run(spark, f"mart-{name}")
    publish_mart(lake, name, _mart_frame(name, Inputs(spark, landing_dir)))
    # The Parquet copy is one ordered file, so reading it back keeps the order.
    return read_table(spark, lake.gold(marts.STORED_NAMES[name], "parquet"), "parquet")


def sales_by_location(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales per store city and state, discount once per line, highest first; stored twice."""
    return _mart(spark, landing_dir, "sales_by_location")


def sales_by_category_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales per category and order year, discount on every unit; stored twice."""
    return _mart(spark, landing_dir, "sales_by_category_year")


def mean_price_by_seller_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean line list price per active seller and month; stored twice."""
    return _mart(spark, landing_dir, "mean_price_by_seller_month")


def units_by_store_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Units per store and month, most first; stored twice."""
    return _mart(spark, landing_dir, "units_by_store_month")


def sales_by_category_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales per category, year and month."""
    src = Inputs(spark, landing_dir)
    return marts.sales_by_category_month(src.clean("store_orders"), src.clean("order_items"),
                                         src.clean("products"), src.clean("categories"))


# Reports over de-duplicated sales lines ------------------------------------

def _lines(spark: SparkSession, landing_dir: str) -> tuple[Inputs, DataFrame]:
    src = Inputs(spark, landing_dir)
    return src, src.lines


def order_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Value, lines and units of each current order."""
    return reports.order_totals(_lines(spark, landing_dir)[1])


def sales_by_product(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Units, orders and revenue per product."""
    src, lines = _lines(spark, landing_dir)
    return reports.sales_by_product(lines, src.clean("products"))


def sales_by_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Units, orders and revenue per product category."""
    src, lines = _lines(spark, landing_dir)
    return reports.sales_by_category(lines, src.clean("products"), src.clean("categories"), src.line_tasks)


def sales_by_brand(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Units, orders and revenue per brand."""
    src, lines = _lines(spark, landing_dir)
    return reports.sales_by_brand(lines, src.clean("products"), src.clean("brands"), src.line_tasks)


def line_amounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each clean line's amount under the three discount readings."""
    return reports.line_amounts(Inputs(spark, landing_dir).clean("order_items"))


def sales_fact_wide(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each sales line with its order, store, seller, product, brand and category."""
    src, lines = _lines(spark, landing_dir)
    return reports.sales_fact_wide(lines, src.raw("stores"), src.raw("staffs"),
                                   src.raw("products"), src.raw("brands"), src.raw("categories"))


def basket_size_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, lines and units per month and per order."""
    return reports.basket_size_by_month(_lines(spark, landing_dir)[1])


def model_year_age_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales by model age at sale."""
    src, lines = _lines(spark, landing_dir)
    return reports.model_year_age_sales(lines, src.clean("products"))


def discount_by_brand_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Discount frequency and size per brand and category."""
    src, lines = _lines(spark, landing_dir)
    return reports.discount_by_brand_category(lines, src.clean("products"))


def top_products_per_store(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Five best-selling products by units per store."""
    return reports.top_products_per_store(_lines(spark, landing_dir)[1])


def revenue_by_store_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, units and revenue per store and month."""
    src, lines = _lines(spark, landing_dir)
    return reports.revenue_by_store_month(lines, src.raw("stores"))


def sales_by_customer_state(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers, orders, units and revenue per customer home state."""
    src, lines = _lines(spark, landing_dir)
    return reports.sales_by_customer_state(lines, src.raw("customers"))


def sales_by_seller_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, lines and revenue per seller and year."""
    src, lines = _lines(spark, landing_dir)
    return reports.sales_by_seller_year(lines, src.raw("staffs"))


def seller_rank_in_store_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Seller revenue rank within store and month."""
    return reports.seller_rank_in_store_month(_lines(spark, landing_dir)[1])


def inactive_seller_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales whose seller is missing, unknown or inactive, per store."""
    src, lines = _lines(spark, landing_dir)
    return reports.inactive_seller_sales(lines, src.raw("staffs"))


def revenue_rollup_state_store(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue by store, city, state and in total."""
    src, lines = _lines(spark, landing_dir)
    return reports.revenue_rollup_state_store(lines, src.clean("stores"))


# Customers -----------------------------------------------------------------

def purchase_patterns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, dates, mean gap and spend per customer."""
    return customers.purchase_patterns(_lines(spark, landing_dir)[1])


def rfm_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    return customers.rfm_scores(_lines(spark, landing_dir)[1])


def cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly cohort retention."""
    return customers.cohort_retention(_lines(spark, landing_dir)[1])


def customer_order_sessions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Buying episodes per customer."""
    return customers.customer_order_sessions(_lines(spark, landing_dir)[1])


def first_purchase_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Categories of each customer's first order."""
    src, lines = _lines(spark, landing_dir)
    return customers.first_purchase_category(lines, src.clean("products"))


def top_customers_by_spend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 100 customers with the highest spend."""
    src, lines = _lines(spark, landing_dir)
    return customers.top_customers_by_spend(lines, src.raw("customers"))


def customer_duplicates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer ids sharing an e-mail address."""
    return customers.customer_duplicates(Inputs(spark, landing_dir).raw("customers"))


def contact_normalization(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer contact data in comparable forms."""
    return customers.contact_normalization(Inputs(spark, landing_dir).raw("customers"))


# Orders --------------------------------------------------------------------

def mart_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Which landed order lines each mart counts, and where it loses the others."""
    src = Inputs(spark, landing_dir)
    clean = {t: src.clean(t) for t in ("stores", "staffs", "products", "categories")}
    return marts.mart_reconciliation(src.raw("order_items"), clean | {"orders": src.clean("store_orders")})


def stock_transfer_plan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Units to move from stores with spare stock to stores that lack it."""
    src, lines = _lines(spark, landing_dir)
    return stock.stock_transfer_plan(src.clean("stocks"), lines)


def stock_turnover(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Units sold per unit on hand, per store and category over three months."""
    src, lines = _lines(spark, landing_dir)
    return stock.stock_turnover(src.raw("stock_snapshots"), lines, src.clean("products"))


def customer_master(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One record per person, with all that the person bought."""
    src, lines = _lines(spark, landing_dir)
    persons = customer_identity_components(spark, landing_dir)
    return customers.customer_master(src.raw("customers"), persons, lines)


def frequent_purchase_sequences(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Product categories that a tenth of the customers buy one after another."""
    src, lines = _lines(spark, landing_dir)
    return baskets.frequent_purchase_sequences(lines, src.clean("products"))


def _current_versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    return orders.current_versions(Inputs(spark, landing_dir).raw("store_orders"))


def order_status_pivot_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders per status and month from the latest version of every order."""
    return orders.order_status_pivot_by_month(_current_versions(spark, landing_dir))


def open_order_backlog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Open, unshipped orders per store."""
    return orders.open_order_backlog(_current_versions(spark, landing_dir))


def late_shipments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of orders shipped after their required date, per store and month."""
    return orders.late_shipments(Inputs(spark, landing_dir).current_orders)


def delivery_span_by_store_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Days from order to shipment per store and month."""
    return orders.delivery_span_by_store_month(Inputs(spark, landing_dir).current_orders)


def stratified_order_sample(spark: SparkSession, landing_dir: str) -> DataFrame:
    """About 1% of current clean orders, drawn within each store."""
    return orders.stratified_order_sample(Inputs(spark, landing_dir).current_orders)


# Stock ---------------------------------------------------------------------

def stock_by_store(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Products, units and stock value per store."""
    src = Inputs(spark, landing_dir)
    return stock.stock_by_store(src.clean("stocks"), src.clean("products"))


def sell_through_by_store_product(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Units sold against units on hand."""
    src, lines = _lines(spark, landing_dir)
    return stock.sell_through_by_store_product(src.clean("stocks"), lines)


def stock_shortfall(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pairs with no usable stock."""
    src, lines = _lines(spark, landing_dir)
    return stock.stock_shortfall(src.clean("stocks"), lines)


# Time series ---------------------------------------------------------------

def store_month_calendar(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue for every store and month, zero-filled."""
    src, lines = _lines(spark, landing_dir)
    return timeseries.store_month_calendar(lines, src.clean("stores"))


def store_revenue_mom_growth(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Month-over-month revenue growth per store."""
    src, lines = _lines(spark, landing_dir)
    return timeseries.store_revenue_mom_growth(reports.revenue_by_store_month(lines, src.raw("stores")))


def category_yoy_growth(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Year-over-year revenue growth per category."""
    src, lines = _lines(spark, landing_dir)
    return timeseries.category_yoy_growth(lines, src.clean("products"), src.clean("categories"))


def store_running_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cumulative revenue per store by day."""
    return timeseries.store_running_revenue(_lines(spark, landing_dir)[1])


def rolling_28d_store_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue per store over 28-day windows."""
    return timeseries.rolling_28d_store_revenue(_lines(spark, landing_dir)[1])


def monthly_revenue_pivot_by_store(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue per month, one column per store."""
    return timeseries.monthly_revenue_pivot_by_store(_lines(spark, landing_dir)[1])


# Quality -------------------------------------------------------------------

def _landed_as_stored(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    return {t: read_as_landed(spark, landing_dir, t) for t in LANDED_TABLES}


def table_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile of every column of the nine landed tables."""
    return quality.table_profile(_landed_as_stored(spark, landing_dir))


def rejects_by_rule(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed rows rejected by each cleaning rule, per table."""
    src = Inputs(spark, landing_dir)
    out = None
    for t in LANDED_TABLES:
        spec = cleaning.SPECS[t]
        part = cleaning.rejects_by_rule(src.raw(t), spec)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Repeated keys and exact repeated rows per landed table."""
    tables = _landed_as_stored(spark, landing_dir)
    out = None
    for t in LANDED_TABLES:
        part = quality.duplicate_keys(t, tables[t], quality.KEYS[t])
        out = part if out is None else out.unionByName(part)
    return out


def orphan_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """References naming no row of the referred landed table."""
    return quality.orphan_keys(_landed_as_stored(spark, landing_dir))


def catalog_price_mismatch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines sold at a price other than the catalogue price."""
    src = Inputs(spark, landing_dir)
    return quality.catalog_price_mismatch(src.clean("order_items"), src.clean("products"))


def discount_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines with a discount far from the product's usual discount."""
    return quality.discount_outliers(Inputs(spark, landing_dir).clean("order_items"))


# Approximate ---------------------------------------------------------------

def approx_distinct_customers_by_store_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct customers per store and month."""
    return approx.approx_distinct_customers_by_store_month(_lines(spark, landing_dir)[1])


def approx_order_value_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate order value quantiles per store."""
    return approx.approx_order_value_quantiles(_lines(spark, landing_dir)[1])


def approx_top_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Products on at least 1% of sales lines."""
    return approx.approx_top_products(_lines(spark, landing_dir)[1])


# Bronze, silver upserts and the daily refresh -------------------------------

def bronze_ingest_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Append newly landed order rows to the bronze orders table; return the table."""
    lake = Lake.for_run(spark, "bronze-orders")
    target = lake.bronze("store_orders")
    ingest.ingest_increment(read_as_landed(spark, landing_dir, "store_orders"), target, fmt=lake.fmt)
    return read_table(spark, target, lake.fmt)


def bronze_ingest_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Append newly landed order lines to the bronze lines table; return the table."""
    lake = Lake.for_run(spark, "bronze-order-items")
    target = lake.bronze("order_items")
    ingest.ingest_increment(read_as_landed(spark, landing_dir, "order_items"), target, fmt=lake.fmt)
    return read_table(spark, target, lake.fmt)


DIMENSIONS = ("brands", "categories", "customers", "products", "staffs", "stocks", "stores")


def bronze_copy_dimensions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Replace the bronze copy of each of the seven smaller tables; rows per copy."""
    lake = Lake.for_run(spark, "bronze-dimensions")
    counts = [(t, ingest.copy_whole(read_as_landed(spark, landing_dir, t), lake.bronze(t), fmt=lake.fmt))
              for t in DIMENSIONS]
    return spark.createDataFrame(counts, "table_name string, rows long")


def merge_orders_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Upsert the landed orders into the silver table of current order versions."""
    lake = Lake.for_run(spark, "merge-orders")
    target = lake.silver("orders_current")
    parsed = cleaning.converted(Inputs(spark, landing_dir).raw("store_orders"),
                                cleaning.orders_spec())
    merge.merge_latest(target, parsed, key="order_id", fmt=lake.fmt)
    return merge.read_current(spark, target, lake.fmt)


def partitioned_orders_write(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean orders stored partitioned by order year and month, read back."""
    lake = Lake.for_run(spark, "orders-by-month")
    path = lake.silver("orders_by_month")
    clean = Inputs(spark, landing_dir).clean("store_orders")
    out = clean.withColumns({"order_year": F.year("order_date"),
                             "order_month": F.month("order_date")})
    write_table(out, path, fmt="parquet", partition_by=("order_year", "order_month"),
                merge_schema=False)
    return read_table(spark, path, "parquet", schema=out.schema)


def dedupe_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order lines landed more than once, collapsed; reused line numbers flagged."""
    return dedupe.dedupe_order_items(read_as_landed(spark, landing_dir, "order_items"))


def daily_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild the nine clean tables, then the four marts; rows stored per step."""
    return refresh.daily_refresh(spark, landing_dir, Lake.for_run(spark, "daily-refresh"))


def layered_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Copy the landed files to bronze, clean the copies, then build the marts; rows per table."""
    return refresh.layered_refresh(spark, landing_dir, Lake.for_run(spark, "layered-refresh"))


def incremental_sales_mart(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales per store, category and month, kept current by what landed since the last run.

    The first load works through the landed feeds in three runs, so that a stop costs one.
    """
    lake = Lake.for_run(spark, "incremental-sales-mart")
    mart = sales_mart.SalesMart(spark, lake.gold("sales_by_store_category_month"))
    src = Inputs(spark, landing_dir)
    feeds = src.raw("store_orders"), src.raw("order_items"), src.raw("products")
    first_load = mart.tables.last() is None
    for until in sales_mart.landing_slices(feeds[0], 3 if first_load else 1):
        mart.apply(*feeds, until=until)
    return mart.read()


def order_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge the landed orders into the stored history of all order versions; return it."""
    lake = Lake.for_run(spark, "order-history")
    target = lake.silver("order_history")
    landed = history.landings(Inputs(spark, landing_dir).raw("store_orders"))
    merge.merge_ranges(target, landed, "order_id", history.versions, lake.fmt)
    return history.history(merge.read_current(spark, target, lake.fmt))


# Streams over the landing folder --------------------------------------------

def _stream_paths(spark: SparkSession, name: str) -> StreamPaths:
    return StreamPaths.under(Lake.for_run(spark, name).root, name)


def _arriving(landing_dir: str, table: str) -> str:
    """Where a stream finds a landed table, be it one file or a folder of files.

    A file stream takes the path of a single file only as a pattern, here one with one choice.
    """
    return f"{landing_dir.rstrip('/')}/{{{table}.parquet}}"


def orders_stream_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream landed order files through the cleaning rules into the silver layer."""
    lake = Lake.for_run(spark, "orders-stream")
    paths = StreamPaths(lake.silver("orders_streamed"), lake.state("orders_streamed"))
    return streams.orders_stream_ingest(spark, _arriving(landing_dir, "store_orders"), paths)


def stream_order_dedup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the order feed, emitting each landing once."""
    return streams.stream_order_dedup(spark, _arriving(landing_dir, "store_orders"),
                                      _stream_paths(spark, "order-dedup"))


def stream_daily_orders_by_store(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Streaming on-time order counts and late rows per store and order day."""
    return streams.stream_daily_orders_by_store(
        spark, _arriving(landing_dir, "store_orders"), _stream_paths(spark, "daily-orders"))


def stream_daily_store_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Streaming revenue per store and landing day from arriving order lines."""
    # Stored once, so that no micro-batch has to rank the orders again.
    current = cut(Inputs(spark, landing_dir).current_orders.select("order_id", "store_id"))
    return streams.stream_daily_store_revenue(
        spark, _arriving(landing_dir, "order_items"), current, _stream_paths(spark, "daily-revenue"))


def stream_customer_running_spend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Streaming running spend per customer from arriving order lines."""
    current = cut(Inputs(spark, landing_dir).current_orders.select("order_id", "customer_id"))
    return streams.stream_customer_running_spend(
        spark, _arriving(landing_dir, "order_items"), current, _stream_paths(spark, "running-spend"))


def stream_sales_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Join the order and order-line feeds as both land."""
    return streams.stream_sales_lines(spark, _arriving(landing_dir, "order_items"), _stream_paths(spark, "sales-lines"),
                                      orders_folder=_arriving(landing_dir, "store_orders"))


def landing_lateness_by_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Streaming monitor of rows, late rows and bad order dates per landing day."""
    return streams.landing_lateness_by_day(spark, _arriving(landing_dir, "store_orders"),
                                           _stream_paths(spark, "lateness"))


# Graphs and baskets -----------------------------------------------------------

def staff_hierarchy(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Management chain of every staff member, with broken and circular chains flagged."""
    return graphs.management_chains(Inputs(spark, landing_dir).raw("staffs"))


def manager_team_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue of each manager's whole team."""
    src, lines = _lines(spark, landing_dir)
    staff = src.raw("staffs")
    return graphs.manager_team_sales(staff, lines, graphs.management_chains(staff))


def customer_identity_components(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer ids linked through shared e-mail or phone, transitively."""
    c = Inputs(spark, landing_dir).raw("customers").filter(F.col("customer_id").isNotNull())
    c = c.dropDuplicates(["customer_id"]).select(
        "customer_id", email_key("email").alias("_email"), phone_digits("phone", 7).alias("_phone"))
    edges = graphs.star_edges(c, "customer_id", "_email").unionByName(
        graphs.star_edges(c, "customer_id", "_phone"))
    comp = graphs.connected_components(edges).withColumnRenamed("node", "customer_id")
    out = c.select("customer_id").join(comp, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("component_id"))
    sizes = out.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return out.join(sizes, "component_id").select("customer_id", "component_id", "component_size")


def product_pair_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Product pairs bought together in at least 20 orders."""
    return baskets.product_pair_counts(_lines(spark, landing_dir)[1])


def association_rules(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Product association rules with support, confidence and lift."""
    return baskets.association_rules(_lines(spark, landing_dir)[1])


def frequent_itemsets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Product sets in at least 0.2% of orders."""
    return baskets.frequent_itemsets(_lines(spark, landing_dir)[1])


def product_copurchase_rank(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rank of each product in the co-purchase network."""
    return baskets.product_copurchase_rank(_lines(spark, landing_dir)[1])


# Models -----------------------------------------------------------------------

def customer_segments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Five behaviour segments by recency, frequency and spend."""
    return models.customer_segments(_lines(spark, landing_dir)[1])


def monthly_demand_forecast(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Units forecast per store and category for the next three months."""
    src, lines = _lines(spark, landing_dir)
    return models.monthly_demand_forecast(lines, src.clean("products"))


def churn_risk_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each customer's risk of placing no further order."""
    src, lines = _lines(spark, landing_dir)
    return models.churn_risk_model(lines, src.raw("customers"))


def product_recommendations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ten products per customer they have not bought yet."""
    src, lines = _lines(spark, landing_dir)
    return models.product_recommendations(lines, src.clean("products"))


def product_tiers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean products with their catalogue price band."""
    return reports.product_tiers(Inputs(spark, landing_dir).clean("products"))


def seller_store_mismatch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales made by sellers whose home store is another store."""
    src, lines = _lines(spark, landing_dir)
    return reports.seller_store_mismatch(lines, src.raw("staffs"))


def order_open_duration(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hours from an order's first open landing to its completion, per store and month."""
    parsed = cleaning.converted(Inputs(spark, landing_dir).raw("store_orders"),
                                cleaning.orders_spec())
    return orders.order_open_duration(parsed)


def store_category_mix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each category's share of every store's revenue."""
    src, lines = _lines(spark, landing_dir)
    return reports.store_category_mix(lines, src.clean("products"), src.clean("categories"))


def repeat_customer_rate_by_store(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of each store's customers who ordered there more than once."""
    return customers.repeat_customer_rate_by_store(_lines(spark, landing_dir)[1])
