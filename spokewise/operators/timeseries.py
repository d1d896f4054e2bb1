"""Revenue over time per store and category.

Series are first reduced to one row per store and day or month; windows and
self-joins then run over those small series, never over raw lines.  The
previous period is found by joining on the period key minus one, so a gap
period is never mistaken for the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.lineage import cut
from spokewise.operators.reports import product_category
from spokewise.operators.sales import money_sum


def _month_index(month_text: str) -> F.Column:
    """``yyyy/MM`` as a running month number."""
    return (F.substring(month_text, 1, 4).cast("int") * 12
            + F.substring(month_text, 6, 2).cast("int") - 1)


def _month_text(idx: F.Column) -> F.Column:
    return F.format_string("%04d/%02d", F.floor(idx / 12).cast("int"),
                           (F.pmod(idx, F.lit(12)) + 1).cast("int"))


def _growth(cur: str, prev: str) -> F.Column:
    return F.when(F.col(prev) != 0, F.col(cur) / F.col(prev) - 1)


def _store_months(lines: DataFrame) -> DataFrame:
    return lines.groupBy("store_id", F.col("order_compet").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue"))


def store_month_calendar(lines: DataFrame, clean_stores: DataFrame) -> DataFrame:
    """Lines and revenue for every clean store and every month of the sales period."""
    per = cut(_store_months(lines.filter(F.col("order_compet").isNotNull())))
    bounds = per.agg(F.min(_month_index("month")), F.max(_month_index("month"))).first()
    stores = clean_stores.select("store_id").distinct()
    if bounds[0] is None:
        return stores.select("store_id", F.lit(None).cast("string").alias("month"),
                             F.lit(0).cast("long").alias("lines"),
                             F.lit(0.0).alias("revenue")).filter(F.lit(False))
    grid = stores.select("store_id", F.explode(F.sequence(F.lit(bounds[0]), F.lit(bounds[1])))
                         .alias("_m")).select("store_id", _month_text(F.col("_m")).alias("month"))
    j = grid.join(per, ["store_id", "month"], "left")
    return j.select(
        "store_id", "month", F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
        F.when(F.col("lines").isNull(), F.lit(0.0))
        .otherwise(F.col("revenue").cast("double")).alias("revenue"))


def store_revenue_mom_growth(revenue_by_store_month: DataFrame) -> DataFrame:
    """Revenue, previous calendar month's revenue and growth per store and month."""
    r = (revenue_by_store_month.filter(F.col("month").isNotNull())
         .select("store_id", "month", "revenue", _month_index("month").alias("_m")))
    prev = r.select("store_id", (F.col("_m") + 1).alias("_m"), F.col("revenue").alias("prev_revenue"))
    return (r.join(prev, ["store_id", "_m"], "left")
            .select("store_id", "month", "revenue", "prev_revenue",
                    _growth("revenue", "prev_revenue").alias("growth")))


def category_yoy_growth(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue per category and year, the year before, and the growth between them."""
    with_cat = lines.join(product_category(products, categories).select("product_id", "category_id"),
                          "product_id", "left")
    per = (with_cat.filter(F.col("order_date").isNotNull())
           .groupBy("category_id", F.year("order_date").alias("year"))
           .agg(money_sum().alias("revenue")))
    prev = per.select(F.col("category_id").alias("_c"), (F.col("year") + 1).alias("_y"),
                      F.col("revenue").alias("prev_revenue"))
    j = per.join(prev, F.col("category_id").eqNullSafe(F.col("_c")) & (F.col("year") == F.col("_y")),
                 "left")
    return j.select("category_id", F.col("year").cast("int"), "revenue", "prev_revenue",
                    _growth("revenue", "prev_revenue").alias("growth"))


def _store_days(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("order_date").isNotNull())
            .groupBy("store_id", "order_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue")))


def store_running_revenue(lines: DataFrame) -> DataFrame:
    """Day revenue and cumulative revenue per store by order day."""
    d = _store_days(lines)
    w = Window.partitionBy("store_id").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, 0)
    return d.select("store_id", "order_date", F.col("revenue").cast("double").alias("day_revenue"),
                    F.sum("revenue").over(w).cast("double").alias("running_revenue"))


def rolling_28d_store_revenue(lines: DataFrame, days: int = 28) -> DataFrame:
    """Lines and revenue per store over the ``days`` calendar days ending on each sales day."""
    d = _store_days(lines).withColumn("_day", F.unix_date("order_date"))
    w = Window.partitionBy("store_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return d.select("store_id", "order_date",
                    F.sum("lines").over(w).cast("long").alias("lines_28d"),
                    F.sum("revenue").over(w).cast("double").alias("revenue_28d"))


def monthly_revenue_pivot_by_store(lines: DataFrame) -> DataFrame:
    """Revenue per accounting month laid out wide: one ``store_<id>`` column per store.

    The list of stores and the columns come from the same stored rows, one per store and
    month.
    """
    per = cut(_store_months(lines))
    stores = sorted(r[0] for r in per.select("store_id").distinct().collect() if r[0] is not None)
    wide = per.groupBy("month").pivot("store_id", stores).agg(F.sum("revenue").cast("double"))
    return wide.select("month", *[F.col(f"`{s}`").alias(f"store_{s}") for s in stores])
