"""Tasks stay small on tables that outgrow the session's shuffle partitions."""

import pytest
from pyspark.sql import functions as F

from spokewise.operators import baskets, dedupe, marts, models, reports
from spokewise.operators.sales import ORDER_COLUMNS, order_lines, sales_lines


@pytest.fixture()
def few_partitions(spark, monkeypatch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(dedupe, "TASK_ROWS", 100, raising=False)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture()
def tables(spark):
    """500 orders of four lines each, every line landed twice."""
    orders = spark.range(500).select(F.col("id").alias("order_id"), *[F.lit(1).alias(c) for c in ORDER_COLUMNS],
                                     F.lit(1).alias("landed_at"))
    items = spark.range(4000).select(
        (F.col("id") % 500).alias("order_id"), F.floor(F.col("id") % 2000 / 500).alias("item_id"),
        F.lit(7).alias("product_id"), F.lit(1).alias("quantity"), F.lit(5).cast("decimal(12,2)").alias("list_price"),
        F.lit(0).cast("decimal(12,2)").alias("discount"), F.lit(1).alias("landed_at"))
    return orders, items


@pytest.mark.parametrize("lines_of, rows", [
    (sales_lines, 2000), (order_lines, 4000), (lambda orders, items: dedupe.dedupe_order_items(items), 2000)])
def test_rows_of_a_task_are_bounded(few_partitions, tables, lines_of, rows):
    sizes = [r["count"] for r in lines_of(*tables).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == rows
    assert max(sizes) < 300


def test_marts_look_up_sums_not_lines(spark, monkeypatch):
    """Four orders of one store, seller, month and product with 400 lines."""
    orders = spark.range(4).select(
        F.col("id").alias("order_id"), *[F.lit(1).alias(c) for c in ORDER_COLUMNS if c != "order_date"],
        F.lit("2017-03-01").cast("date").alias("order_date"))
    items = spark.range(400).select(
        (F.col("id") % 4).alias("order_id"), F.col("id").alias("item_id"), F.lit(7).alias("product_id"),
        F.lit(2).alias("quantity"), F.lit(5).cast("decimal(12,2)").alias("list_price"),
        F.lit(1).cast("decimal(12,2)").alias("discount"), F.lit(1).alias("landed_at"))
    looked_up = []
    for name in ("with_store", "with_staff", "with_product"):
        def spy(sums, *args, join=getattr(marts, name)):
            looked_up.append(sums.count())
            return join(sums, *args)
        monkeypatch.setattr(marts, name, spy)
    stores = spark.sql("SELECT 1 AS store_id, 'Shop' AS store_name, 'Town' AS city, 'XY' AS state")
    staffs = spark.sql("SELECT 1 AS staff_id, 'Ann' AS first_name")
    products = spark.sql("SELECT 7 AS products_id, 3 AS category_id")
    categories = spark.sql("SELECT 3 AS category_id, 'Bikes' AS category_name")
    assert marts.sales_by_location(orders, items, stores).first()["TotalVendas"] == 400 * 9
    assert marts.sales_by_category_year(orders, items, products, categories).first()["total_sales"] == 400 * 8
    assert marts.mean_price_by_seller_month(orders, items, staffs).first()["valor_media_venda"] == 5
    assert marts.units_by_store_month(orders, items, stores).first()["total_venda_mes"] == 800
    assert looked_up == [1, 1, 1, 1]


def test_reports_per_brand_and_category_keep_tasks_small(few_partitions, spark, tables, monkeypatch):
    """All lines are of one product, so a join by product alone would put them in one task."""
    monkeypatch.setattr(reports, "SMALL_CATALOGUE", 0)
    lines = sales_lines(*tables).withColumn("amount", F.lit(1).cast("decimal(12,2)"))
    brands = spark.sql("SELECT 7 AS product_id, 2 AS brand_id, 'Velo' AS brand_name")
    named = reports.with_catalogue(lines, brands, 40)
    sizes = [r["count"] for r in named.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 300
    products = brands.withColumnsRenamed({"product_id": "products_id"})
    names = spark.sql("SELECT 2 AS brand_id, 'Velo' AS brand_name")
    few, many = (reports.sales_by_brand(lines, products, names, tasks).collect() for tasks in (0, 40))
    assert few == many and few[0]["orders"] == 500


def _orders_of_four(spark, customers):
    """500 orders of the products 0 to 3, as sales lines."""
    return spark.range(2000).select(F.floor(F.col("id") / 4).alias("order_id"), (F.col("id") % 4).alias("product_id"),
                                    F.floor(F.col("id") / 4 % customers).alias("customer_id"))


def test_pairs_are_counted_in_small_tasks(few_partitions, spark):
    lines = _orders_of_four(spark, 500)
    pairs = baskets.product_pair_counts(lines)
    assert {(r["product_a"], r["product_b"], r["orders"]) for r in pairs.collect()} == {
        (a, b, 500) for a in range(4) for b in range(a + 1, 4)}
    assert pairs.rdd.getNumPartitions() >= 3000 / 100
    rules = baskets.association_rules(lines).collect()
    assert len(rules) == 12 and {(r["support"], r["confidence"], r["lift"]) for r in rules} == {(1.0, 1.0, 1.0)}


def test_recommendations_keep_tasks_small(few_partitions, spark):
    """Every customer bought products 0 to 3; one more order holds 4 and 5."""
    lines = _orders_of_four(spark, 500).union(spark.sql("SELECT 999L, explode(array(4L, 5L)), 999L"))
    found = models.popular_unbought(lines, 2)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 501 * 2 and max(sizes) < 300
    assert {r["product_id"] for r in found.filter("customer_id < 500").collect()} == {4, 5}
    assert {r["product_id"] for r in found.filter("customer_id = 999").collect()} == {0, 1}
