"""Declared schemas of the landed tables.

Landed files are bound to these schemas by position, as the shop system's
export does: the n-th stored column becomes the n-th declared column. That is
why the product key is called ``products_id`` after binding even though the
landed column is ``product_id``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BRANDS = _schema(("brand_id", _L), ("brand_name", _S))

CATEGORIES = _schema(("category_id", _L), ("category_name", _S))

CUSTOMERS = _schema(
    ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("phone", _S),
    ("email", _S), ("street", _S), ("city", _S), ("state", _S), ("zip_code", _S),
)

ORDERS = _schema(
    ("order_id", _L), ("customer_id", _L), ("order_status", _I), ("order_date", _S),
    ("required_date", _S), ("shipped_date", _S), ("store_id", _L), ("staff_id", _L),
    ("landed_at", _TS),
)

ORDER_ITEMS = _schema(
    ("order_id", _L), ("item_id", _I), ("product_id", _L), ("quantity", _I),
    ("list_price", _D), ("discount", _D), ("landed_at", _TS),
)

PRODUCTS = _schema(
    ("products_id", _L), ("product_name", _S), ("brand_id", _L), ("category_id", _L),
    ("model_year", _I), ("list_price", _D),
)

STAFFS = _schema(
    ("staff_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("phone", _S),
    ("active", _I), ("store_id", _L), ("manager_id", _L),
)

STOCKS = _schema(("store_id", _L), ("product_id", _L), ("quantity", _I))

STOCK_SNAPSHOTS = _schema(("store_id", _L), ("product_id", _L), ("snapshot_date", _S), ("quantity", _I),
                          ("landed_at", _TS))

STORES = _schema(
    ("store_id", _L), ("store_name", _S), ("phone", _S), ("email", _S), ("street", _S),
    ("city", _S), ("state", _S), ("zip_code", _S),
)

# Landed table name -> declared schema of the nine tables with a clean version.
# ``store_orders`` is the landed name of the orders table.
LANDED = {
    "brands": BRANDS,
    "categories": CATEGORIES,
    "customers": CUSTOMERS,
    "store_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "staffs": STAFFS,
    "stocks": STOCKS,
    "stores": STORES,
}

# The store-wide stock counts are landed too, but have no clean table.
ALL_LANDED = LANDED | {"stock_snapshots": STOCK_SNAPSHOTS}

# Money is held exactly, in cents.
MONEY = T.DecimalType(12, 2)
