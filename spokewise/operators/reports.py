"""Reports over de-duplicated sales lines.

Input ``lines`` is :func:`spokewise.operators.sales.sales_lines`: one row per
distinct clean line with its current order and exact ``amount``.  Revenue
sums skip null amounts and are null only when every amount is null; money is
summed exactly and returned as a double.

Dimension lookups use small, de-duplicated projections of the dimension
tables, so Spark can broadcast them when their measured size allows and falls
back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.money import PER_LINE, PER_UNIT, RATE, line_amount
from spokewise.functions.text import blank_to_null, strip_spaces
from spokewise.operators.dedupe import SHARES, dealt
from spokewise.operators.sales import money_sum


def dim(df: DataFrame, key: str, *cols, alias: str | None = None) -> DataFrame:
    """One row per non-null ``key`` with ``cols``, for tables whose rows equal in the key
    are identical.

    A distinct over the projected columns (rather than a de-duplication by key)
    leaves the result unpartitioned by the key, so a join against it shuffles
    both sides on the key and adaptive execution can split a hot key of the
    larger side.
    """
    k = F.col(key).alias(alias) if alias else F.col(key)
    return df.filter(F.col(key).isNotNull()).select(k, *cols).distinct()


def product_dim(products: DataFrame, *cols) -> DataFrame:
    """Clean products keyed by ``product_id``, one row each."""
    return dim(products, "products_id", *cols, alias="product_id")


def order_rollup(lines: DataFrame) -> DataFrame:
    """One row per order with sales lines; ``order_total`` stays an exact decimal."""
    return (lines.groupBy("order_id", "customer_id", "store_id", "order_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
                 F.sum("amount").alias("order_total")))


def order_totals(lines: DataFrame) -> DataFrame:
    """Value, line count and units of each order."""
    return (order_rollup(lines)
            .select("order_id", "customer_id", "store_id", "order_date", "lines", "units",
                    F.col("order_total").cast("double").alias("order_total")))


def _units_orders_revenue(df: DataFrame, *keys: str) -> DataFrame:
    # Sums per order first: lines that are still partitioned by order need no shuffle for it.
    orders = df.groupBy("order_id", *keys).agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    return orders.groupBy(*keys).agg(
        F.sum("quantity").cast("long").alias("units"),
        F.count("order_id").alias("orders"),
        money_sum().alias("revenue"))


#: A catalogue of up to so many products is sent to every executor whole.
SMALL_CATALOGUE = 100_000


def with_catalogue(lines: DataFrame, products: DataFrame, tasks: int, how: str = "left") -> DataFrame:
    """Lines joined to ``products`` by ``product_id``, in ``tasks`` of bounded size.

    Lines of one product are shared by several tasks, and a large catalogue has a row for each.
    """
    if not tasks:
        return lines.join(products, "product_id", how)
    if products.count() <= SMALL_CATALOGUE:
        return lines.join(F.broadcast(products), "product_id", how)
    lines = lines.withColumn("_share", F.pmod(F.xxhash64("order_id"), F.lit(SHARES)))
    shares = products.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)).cast("array<bigint>")))
    keys = ("product_id", "_share")
    return dealt(dealt(lines, tasks, *keys).join(dealt(shares, tasks, *keys), list(keys), how).drop("_share"),
                 tasks, "order_id")


def sales_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, orders and revenue per product, with its clean product name."""
    agg = _units_orders_revenue(lines, "product_id")
    return (agg.join(product_dim(products, "product_name"), "product_id", "left")
            .select("product_id", "product_name", "units", "orders", "revenue"))


def product_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """product_id -> (category_id, category_name) for products whose category row exists."""
    cats = dim(categories, "category_id", "category_name")
    return product_dim(products, "category_id").join(cats, "category_id", "inner")


def sales_by_category(lines: DataFrame, products: DataFrame, categories: DataFrame,
                      tasks: int = 0) -> DataFrame:
    """Units, orders and revenue per category; unmatched lines form the null row."""
    with_cat = with_catalogue(lines, product_category(products, categories), tasks)
    return (_units_orders_revenue(with_cat, "category_id", "category_name")
            .select("category_id", "category_name", "units", "orders", "revenue"))


def sales_by_brand(lines: DataFrame, products: DataFrame, brands: DataFrame, tasks: int = 0) -> DataFrame:
    """Units, orders and revenue per brand; unmatched lines form the null row."""
    b = dim(brands, "brand_id", "brand_name")
    pb = product_dim(products, "brand_id").join(b, "brand_id", "inner")
    with_brand = with_catalogue(lines, pb, tasks)
    return (_units_orders_revenue(with_brand, "brand_id", "brand_name")
            .select("brand_id", "brand_name", "units", "orders", "revenue"))


def line_amounts(clean_items: DataFrame) -> DataFrame:
    """Each clean line's amount under the three discount readings."""
    args = ("quantity", "list_price", "discount")
    return clean_items.select(
        "order_id", "item_id", "product_id", "quantity", "list_price", "discount",
        line_amount(*args, mode=PER_LINE).cast("double").alias("amount_per_line"),
        line_amount(*args, mode=PER_UNIT).cast("double").alias("amount_per_unit"),
        line_amount(*args, mode=RATE).cast("double").alias("amount_rate"))


def sales_fact_wide(lines: DataFrame, stores: DataFrame, staffs: DataFrame, products: DataFrame,
                    brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Each sales line with its order, store, seller, product, brand and category attributes.

    The dimension inputs are the landed tables bound to their schemas.
    """
    st = dim(stores, "store_id", F.col("city").alias("store_city"), F.col("state").alias("store_state"))
    sf = dim(staffs, "staff_id", F.col("first_name").alias("seller_name"))
    pr = product_dim(products, "product_name", "brand_id", "category_id")
    br = dim(brands, "brand_id", "brand_name")
    ca = dim(categories, "category_id", "category_name")
    pr = pr.join(br, "brand_id", "left").join(ca, "category_id", "left")
    out = (lines.join(st, "store_id", "left").join(sf, "staff_id", "left")
           .join(pr, "product_id", "left"))
    return out.select(
        "order_id", "item_id", "product_id", "customer_id", "store_id", "staff_id", "order_date",
        F.col("order_compet").alias("month"), "quantity", "list_price", "discount",
        F.col("amount").cast("double").alias("amount"), "store_city", "store_state", "seller_name",
        "product_name", "brand_id", "brand_name", "category_id", "category_name")


def basket_size_by_month(lines: DataFrame) -> DataFrame:
    """Orders, lines and units per accounting month, and their per-order averages."""
    agg = lines.groupBy(F.col("order_compet").alias("month")).agg(
        F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"))
    return agg.select("month", "orders", "lines", "units",
                      (F.col("lines") / F.col("orders")).alias("lines_per_order"),
                      (F.col("units") / F.col("orders")).alias("units_per_order"))


def model_year_age_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and revenue by model age at sale (order year minus model year)."""
    with_year = lines.join(product_dim(products, "model_year"), "product_id", "left")
    age = (F.year("order_date") - F.col("model_year")).cast("int").alias("age_years")
    return with_year.groupBy(age).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
        money_sum().alias("revenue"))


def discount_by_brand_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """How much and how often discounts are given per brand and category."""
    with_ids = lines.join(product_dim(products, "brand_id", "category_id"), "product_id", "left")
    agg = with_ids.groupBy("brand_id", "category_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("discount") > 0).alias("discounted"),
        F.avg(F.col("discount").cast("double")).alias("mean_discount"),
        F.avg("discount_percentage").alias("mean_discount_pct"),
        money_sum().alias("revenue"))
    return agg.select("brand_id", "category_id", "lines", "discounted",
                      (F.col("discounted") / F.col("lines")).alias("discounted_share"),
                      "mean_discount", "mean_discount_pct", "revenue")


def top_products_per_store(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by units in each store, ties by product id."""
    per = lines.groupBy("store_id", "product_id").agg(
        F.sum("quantity").cast("long").alias("units"), money_sum().alias("revenue"))
    w = Window.partitionBy("store_id").orderBy(F.col("units").desc(), F.col("product_id").asc())
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("store_id", "rank", "product_id", "units", "revenue"))


def revenue_by_store_month(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders, units and revenue per store and accounting month, with the store name."""
    agg = lines.groupBy("store_id", F.col("order_compet").alias("month")).agg(
        F.countDistinct("order_id").alias("orders"), F.sum("quantity").cast("long").alias("units"),
        money_sum().alias("revenue"))
    names = dim(stores, "store_id", "store_name")
    return (agg.join(names, "store_id", "left")
            .select("store_id", "store_name", "month", "orders", "units", "revenue"))


def sales_by_customer_state(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders, units and revenue per customer home state (trimmed, upper-cased)."""
    cs = dim(customers, "customer_id", blank_to_null(F.upper(strip_spaces("state"))).alias("state"))
    with_state = lines.join(cs, "customer_id", "left")
    return with_state.groupBy("state").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("long").alias("units"), money_sum().alias("revenue"))


def sales_by_seller_year(lines: DataFrame, staffs: DataFrame) -> DataFrame:
    """Orders, lines and revenue per seller and order year, inactive sellers included."""
    agg = (lines.filter(F.col("staff_id").isNotNull())
           .groupBy("staff_id", F.year("order_date").alias("year"))
           .agg(F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
                money_sum().alias("revenue")))
    sf = dim(staffs, "staff_id", "first_name", "active")
    return (agg.join(sf, "staff_id", "left")
            .select("staff_id", "year", "first_name", "active", "orders", "lines", "revenue"))


def seller_rank_in_store_month(lines: DataFrame) -> DataFrame:
    """Rank of each seller within their store and month by revenue; ties share a rank."""
    per = (lines.filter(F.col("staff_id").isNotNull() & F.col("order_compet").isNotNull())
           .groupBy("store_id", F.col("order_compet").alias("month"), "staff_id")
           .agg(money_sum().alias("revenue"))
           .filter(F.col("revenue").isNotNull()))
    part = Window.partitionBy("store_id", "month")
    return per.select("store_id", "month", "staff_id", "revenue",
                      F.rank().over(part.orderBy(F.col("revenue").desc())).alias("rank"),
                      F.count(F.lit(1)).over(part).alias("sellers"))


def inactive_seller_sales(lines: DataFrame, staffs: DataFrame) -> DataFrame:
    """Sales missing from the seller mart: seller null, unknown or inactive, per store."""
    sf = dim(staffs, "staff_id", F.col("active").alias("_active"), F.lit(True).alias("_known"))
    j = lines.join(sf, "staff_id", "left")
    reason = (F.when(F.col("staff_id").isNull(), "none")
              .when(F.col("_known").isNull(), "unknown")
              .when(F.coalesce(F.col("_active") != 1, F.lit(True)), "inactive"))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .groupBy("store_id", "reason")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"),
                 money_sum().alias("revenue")))


def revenue_rollup_state_store(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Lines and revenue per store, city, state and in total, in one result."""
    st = dim(stores, "store_id", "city", "state")
    j = lines.join(st, "store_id", "inner")
    g = j.rollup("state", "city", "store_id").agg(
        F.count(F.lit(1)).alias("lines"), money_sum().alias("revenue"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 1, "city")
             .when(F.col("_gid") == 3, "state").otherwise("total"))
    return g.select(level.alias("level"), "state", "city", "store_id", "lines", "revenue")


# Price bands used for custom product tiers: ascending lower bounds of the
# higher bands, and the band names from cheapest to dearest.
TIER_BOUNDS = (500, 1500, 5000)
TIER_NAMES = ("entry", "mid", "premium", "flagship")


def product_tiers(products: DataFrame, bounds=TIER_BOUNDS, names=TIER_NAMES) -> DataFrame:
    """Each clean product with its price band; a bound belongs to the higher band."""
    if len(names) != len(bounds) + 1 or list(bounds) != sorted(bounds):
        raise ValueError("need ascending bounds and one more name than bounds")
    price = F.col("list_price")
    tier = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        tier = F.when(price < F.lit(bound), F.lit(name)).otherwise(tier)
    return dim(products, "products_id", "product_name", "list_price").select(
        "products_id", "product_name", "list_price", tier.alias("tier"))


def seller_store_mismatch(lines: DataFrame, staffs: DataFrame) -> DataFrame:
    """Sales whose seller's home store is not the order's store, per store and month.

    ``home_stores`` counts the distinct home stores of those sellers.
    """
    sf = dim(staffs, "staff_id", F.col("store_id").alias("_home"))
    j = lines.join(sf, "staff_id", "inner").filter(
        F.col("_home").isNotNull() & (F.col("_home") != F.col("store_id")))
    return j.groupBy("store_id", F.col("order_compet").alias("month")).agg(
        F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.countDistinct("staff_id").alias("sellers"),
        F.countDistinct("_home").alias("home_stores"), money_sum().alias("revenue"))


def store_category_mix(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each category's lines, revenue and share of the store's revenue, per store.

    Lines whose product or category is unknown form the null category.  The
    share is the category's revenue over the store's non-null revenue, null
    when the store has none.
    """
    with_cat = lines.join(product_category(products, categories).select(
        "product_id", "category_id"), "product_id", "left")
    per = with_cat.groupBy("store_id", "category_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("_rev"))
    store = per.groupBy("store_id").agg(F.sum("_rev").alias("_store_rev"))
    return per.join(store, "store_id").select(
        "store_id", "category_id", "lines", F.col("_rev").cast("double").alias("revenue"),
        F.when(F.col("_store_rev") != 0,
               F.col("_rev").cast("double") / F.col("_store_rev").cast("double"))
        .alias("revenue_share"))
