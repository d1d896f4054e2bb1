"""The four gold sales marts.

Their columns, names and formulas are the published definitions the sales
reports rely on, including two different revenue readings: sales per location
take the discount once per line, sales per category take it on every unit.
Each mart is ordered and small (its rows are bounded by the store, seller and
category dimensions times the months), so sorting it is cheap.

Lines are summed per store, seller or product before that is looked up, so the lookup
moves sums and not lines, however large the dimension is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.dates import year_of
from spokewise.functions.money import PER_LINE, PER_UNIT, line_amount
from spokewise.operators.cleaning import SPECS, converted, kept_condition
from spokewise.operators.sales import (
    mean_price_by,
    order_lines,
    revenue_by,
    units_by,
    with_category,
    with_product,
    with_staff,
    with_store,
)
from spokewise.sources.storage import query

# Stored names of the marts.
STORED_NAMES = {
    "sales_by_location": "totalVendasLoja",
    "sales_by_category_year": "vendaMesAnoCategoria",
    "mean_price_by_seller_month": "vendasMesVendedor",
    "units_by_store_month": "vendasMesLoja",
}


def label(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Select, order and rename report columns: ``{column: label}`` in output order."""
    return df.select(*[F.col(c).alias(n) for c, n in names.items()])


def sales_by_location(orders: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Sum of ``quantity * list_price - discount`` per store city and state, highest first."""
    amount = line_amount("quantity", "list_price", "discount", PER_LINE)
    sums = order_lines(orders, items).groupBy("store_id").agg(F.sum(amount).alias("amount"))
    agg = revenue_by(with_store(sums, stores, "city", "state"), ["city", "state"], F.col("amount"), "TotalVendas")
    return label(agg.orderBy(F.col("TotalVendas").desc_nulls_last()),
                 {"city": "Cidade", "state": "Estado", "TotalVendas": "TotalVendas"})


def _category_sums(orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame,
                   **periods: F.Column) -> DataFrame:
    """``category_name``, the ``periods`` and ``amount``: the sums of the products of each category."""
    # The small hop (product to category) first, then one join with the sums.
    product_category = with_category(
        products.select("products_id", "category_id"), categories, "category_name")
    amount = line_amount("quantity", "list_price", "discount", PER_UNIT)
    sums = order_lines(orders, items).groupBy("product_id", *[c.alias(n) for n, c in periods.items()]).agg(
        F.sum(amount).alias("amount"))
    return with_product(sums, product_category, "category_name")


def sales_by_category_year(orders: DataFrame, items: DataFrame, products: DataFrame,
                           categories: DataFrame) -> DataFrame:
    """Sum of ``quantity * (list_price - discount)`` per category name and order year."""
    sums = _category_sums(orders, items, products, categories, year=year_of("order_date"))
    agg = revenue_by(sums, ["category_name", "year"], F.col("amount"), "total_sales")
    ordered = agg.orderBy(F.col("year").asc_nulls_first(), F.col("category_name").asc_nulls_first())
    return label(ordered, {"category_name": "Categoria", "year": "year",
                           "total_sales": "total_sales"})


def sales_by_category_month(orders: DataFrame, items: DataFrame, products: DataFrame,
                            categories: DataFrame) -> DataFrame:
    """The category mart at year and month grain."""
    sums = _category_sums(orders, items, products, categories, year=F.year("order_date"), month=F.month("order_date"))
    # The frame is an argument of the statement, so no view stays in the session.
    return orders.sparkSession.sql("""
        SELECT category_name AS Categoria, year, month, CAST(sum(amount) AS DOUBLE) AS total_sales
        FROM {sums} GROUP BY ALL ORDER BY year, month, Categoria""", sums=sums)


def mean_price_by_seller_month(orders: DataFrame, items: DataFrame, staffs: DataFrame) -> DataFrame:
    """Mean line list price per active seller and accounting month, by month."""
    sums = order_lines(orders, items).groupBy("order_compet", "staff_id").agg(
        F.sum("list_price").alias("prices"), F.count("item_id").alias("lines"))
    mean = mean_price_by(with_staff(sums, staffs, "first_name"), ["order_compet", "staff_id", "first_name"])
    return label(mean.orderBy(F.col("order_compet").asc_nulls_first()),
                 {"mean_price": "valor_media_venda", "order_compet": "ano_mes_venda",
                  "staff_id": "vendedor_codigo", "first_name": "Vendedor"})


def units_by_store_month(orders: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Units sold per store and accounting month, most units first, then store name."""
    sums = units_by(order_lines(orders, items), ["order_compet", "store_id"], "quantity")
    units = units_by(with_store(sums, stores, "store_name"), ["order_compet", "store_id", "store_name"])
    return label(units.orderBy(F.col("units").desc_nulls_last(), F.col("store_name").asc_nulls_first()),
                 {"units": "total_venda_mes", "order_compet": "ano_mes_venda",
                  "store_id": "loja_codigo", "store_name": "Loja"})


# How often a line meets clean rows at each join, and the first step of each mart that loses
# it.  Rows are counted per key before the joins, so no line is multiplied.
RECONCILE = """
WITH per_order AS (
  SELECT order_id, count(*) AS orders, sum(coalesce(s.n, 0)) AS stores, sum(coalesce(f.n, 0)) AS sellers
    FROM orders
    LEFT JOIN (SELECT store_id, count(*) AS n FROM stores GROUP BY store_id) s USING (store_id)
    LEFT JOIN (SELECT staff_id, count(*) AS n FROM staffs GROUP BY staff_id) f USING (staff_id)
   GROUP BY order_id),
per_product AS (
  SELECT products_id AS product_id, count(*) AS products, sum(coalesce(c.n, 0)) AS categories
    FROM products
    LEFT JOIN (SELECT category_id, count(*) AS n FROM categories GROUP BY category_id) c USING (category_id)
   GROUP BY products_id),
lines AS (
  SELECT order_id, product_id, kept, discount IS NOT NULL AS discounted, count(*) AS lines
    FROM items GROUP BY ALL),
traced AS (
  SELECT lines, explode(array(
    named_struct('mart', 'sales_by_location', 'times', stores, 'outcome', CASE
      WHEN NOT kept THEN 'rejected' WHEN orders IS NULL THEN 'no order' WHEN stores = 0 THEN 'no store'
      WHEN NOT discounted THEN 'no discount' ELSE 'counted' END),
    named_struct('mart', 'sales_by_category_year', 'times', orders * categories, 'outcome', CASE
      WHEN NOT kept THEN 'rejected' WHEN orders IS NULL THEN 'no order' WHEN products IS NULL THEN 'no product'
      WHEN categories = 0 THEN 'no category' WHEN NOT discounted THEN 'no discount' ELSE 'counted' END),
    named_struct('mart', 'mean_price_by_seller_month', 'times', sellers, 'outcome', CASE
      WHEN NOT kept THEN 'rejected' WHEN orders IS NULL THEN 'no order' WHEN sellers = 0 THEN 'no seller'
      ELSE 'counted' END),
    named_struct('mart', 'units_by_store_month', 'times', stores, 'outcome', CASE
      WHEN NOT kept THEN 'rejected' WHEN orders IS NULL THEN 'no order' WHEN stores = 0 THEN 'no store'
      ELSE 'counted' END))) AS t
    FROM lines LEFT JOIN per_order USING (order_id) LEFT JOIN per_product USING (product_id))
SELECT t.mart, t.outcome, sum(lines) AS lines, sum(if(t.outcome = 'counted', lines * t.times, 0)) AS mart_lines
  FROM traced GROUP BY ALL
"""


def mart_reconciliation(raw_items: DataFrame, clean: dict[str, DataFrame]) -> DataFrame:
    """For each mart, how many landed order lines it counts and where it loses the others.

    ``clean`` holds the clean ``orders``, ``stores``, ``staffs``, ``products`` and
    ``categories``.  ``mart_lines`` is how often the lines enter the mart's figures: once
    for every combination of matching clean rows.
    """
    spec = SPECS["order_items"]
    kept = F.coalesce(kept_condition(spec), F.lit(False))
    items = converted(raw_items, spec).select("order_id", "product_id", "discount", kept.alias("kept"))
    return query(raw_items.sparkSession, RECONCILE, {"items": items, **clean})
