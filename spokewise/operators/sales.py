"""Sales lines: order lines joined to their orders.

Two views of the same join exist:

* :func:`order_lines` joins every clean line to every clean order row with its
  order_id, repeats included.  The four gold marts use it, so a row repeated in
  any input counts once per copy.
* :func:`sales_lines` first collapses exact repeats of a line and keeps only the
  current version of each order (the clean row landed last).  The reports use it.

Both joins are on ``order_id``.  De-duplication runs before the join: copies of a
line collapse in several tasks first, so a large group of them never lands in one, and
then meet in the join's partitioning.  The per-order aggregates downstream reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.money import PER_UNIT, line_amount
from spokewise.operators.dedupe import dealt, distinct_rows, tasks_for

ORDER_COLUMNS = ("customer_id", "order_status", "order_date", "required_date", "shipped_date",
                 "store_id", "staff_id", "delivery_span", "order_compet")


def latest_per_key(df: DataFrame, keys: list[str] | str, order_col: str = "landed_at") -> DataFrame:
    """The row with the latest ``order_col`` per key (rows tied on both are identical).

    Spark plans this as a shuffle on the key, a group limit before and after it,
    and no global sort.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def current_orders(clean_orders: DataFrame) -> DataFrame:
    """Current version of each clean order: its row landed last."""
    return latest_per_key(clean_orders, "order_id")


def order_lines(clean_orders: DataFrame, clean_items: DataFrame) -> DataFrame:
    """Every clean line with every clean order row of its order_id (inner join)."""
    items, orders = clean_items.drop("landed_at"), clean_orders.select("order_id", *ORDER_COLUMNS)
    if tasks := tasks_for(items):
        items, orders = dealt(items, tasks, "order_id"), dealt(orders, tasks, "order_id")
    return items.join(orders, "order_id", "inner")


def sales_lines(clean_orders: DataFrame, clean_items: DataFrame, mode: str = PER_UNIT,
                tasks: int | None = None) -> DataFrame:
    """Distinct clean lines with their current order, plus the exact line ``amount``.

    ``amount`` is ``quantity * (list_price - discount)`` by default (see
    :mod:`spokewise.functions.money` for the other readings); it is null when the
    discount is null.  Lines whose order has no clean row drop out.  ``tasks`` saves the
    count of the lines where :func:`tasks_for` has already counted them.
    """
    tasks = tasks_for(clean_items) if tasks is None else tasks
    items = distinct_rows(clean_items, tasks, "order_id")
    orders = current_orders(dealt(clean_orders, tasks, "order_id")).select("order_id", *ORDER_COLUMNS)
    lines = items.join(orders, "order_id", "inner")
    return lines.withColumn("amount", line_amount("quantity", "list_price", "discount", mode))


def money_sum(c: str = "amount") -> F.Column:
    """Exact sum of a money column (nulls skipped, all-null gives null) as a double."""
    return F.sum(c).cast("double")


# Lookups of the marts, for lines or sums of them.  Each projects the dimension first, so no
# column name is duplicated, and keeps the order's store and the line's price.

def with_store(lines: DataFrame, stores: DataFrame, *cols: str) -> DataFrame:
    """Lines with their order's store (inner join on ``store_id``)."""
    return lines.join(stores.select("store_id", *cols), "store_id", "inner")


def with_staff(lines: DataFrame, staffs: DataFrame, *cols: str) -> DataFrame:
    """Lines with their order's seller (inner join on ``staff_id``)."""
    return lines.join(staffs.select("staff_id", *cols), "staff_id", "inner")


def with_product(lines: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    """Lines with their product; the catalogue's ``products_id`` matches ``product_id``."""
    return lines.join(products.select(F.col("products_id").alias("product_id"), *cols),
                      "product_id", "inner")


def with_category(lines: DataFrame, categories: DataFrame, *cols: str) -> DataFrame:
    """Lines (already carrying ``category_id``) with their category."""
    return lines.join(categories.select("category_id", *cols), "category_id", "inner")


# Aggregations of the marts.

def revenue_by(lines: DataFrame, keys, amount: F.Column, name: str = "revenue") -> DataFrame:
    """Exact sum of ``amount`` per ``keys`` (columns or expressions) as a double.

    Null amounts are skipped; a group whose amounts are all null gets null.
    """
    return lines.groupBy(*keys).agg(F.sum(amount).cast("double").alias(name))


def units_by(lines: DataFrame, keys, name: str = "units") -> DataFrame:
    """Sum of quantity per ``keys``."""
    return lines.groupBy(*keys).agg(F.sum("quantity").cast("long").alias(name))


def mean_price_by(sums: DataFrame, keys, name: str = "mean_price") -> DataFrame:
    """Sum of ``prices`` (line list prices) over that of ``lines`` (non-null item ids), per ``keys``."""
    return sums.groupBy(*keys).agg((F.sum("prices").cast("double") / F.sum("lines")).alias(name))
