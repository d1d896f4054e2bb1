"""Order-level reports: current versions, status, backlog, lateness and samples.

An order can land several times (an open version, then the completed one).
``current_versions`` keeps each order's latest landed row with dates parsed
but drops nothing else; ``current_clean_orders`` is the latest clean row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.cleaning import converted, orders_spec
from spokewise.operators.sales import latest_per_key


def current_versions(raw_orders: DataFrame) -> DataFrame:
    """Latest landed row per non-null order_id, parsed and derived as in cleaning."""
    latest = latest_per_key(raw_orders.filter(F.col("order_id").isNotNull()), "order_id")
    return converted(latest, orders_spec())


def order_status_pivot_by_month(current: DataFrame) -> DataFrame:
    """Orders per status and accounting month, one column per status."""
    s = F.col("order_status")
    return current.groupBy(F.col("order_compet").alias("month")).agg(
        F.count_if(s == 1).alias("pending"), F.count_if(s == 2).alias("processing"),
        F.count_if(s == 3).alias("rejected"), F.count_if(s == 4).alias("completed"),
        F.count_if(s.isNull() | ~s.isin(1, 2, 3, 4)).alias("other"))


def open_order_backlog(current: DataFrame) -> DataFrame:
    """Pending or processing orders not yet shipped, per store, with the oldest order date."""
    s = F.col("order_status")
    open_ = current.filter(s.isin(1, 2) & F.col("shipped_date").isNull())
    return open_.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("open_orders"), F.count_if(s == 1).alias("pending"),
        F.count_if(s == 2).alias("processing"), F.min("order_date").alias("oldest_order_date"))


def late_shipments(current_clean: DataFrame) -> DataFrame:
    """Share of shipped orders that left after their required date, per store and month."""
    o = current_clean.filter(F.col("required_date").isNotNull())
    late = F.col("shipped_date") > F.col("required_date")
    agg = o.groupBy("store_id", F.col("order_compet").alias("month")).agg(
        F.count(F.lit(1)).alias("shipped"), F.count_if(late).alias("late"),
        F.avg(F.when(late, F.datediff("shipped_date", "required_date"))).alias("mean_days_late"))
    return agg.select("store_id", "month", "shipped", "late",
                      (F.col("late") / F.col("shipped")).alias("late_share"),
                      F.col("mean_days_late").cast("double"))


def delivery_span_by_store_month(current_clean: DataFrame) -> DataFrame:
    """Days from order to shipment per store and month: mean, extremes, negatives."""
    d = F.col("delivery_span")
    return current_clean.groupBy("store_id", F.col("order_compet").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count(d).alias("dated"),
        F.avg(d).cast("double").alias("mean_span"), F.min(d).alias("min_span"),
        F.max(d).alias("max_span"), F.count_if(d < 0).alias("negative"))


def stratified_order_sample(current_clean: DataFrame, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """Keep each order independently with probability ``fraction``, within every store.

    The draw is a hash of the seed and the order id, so it is the same on every
    run and for every partitioning of the input.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("store_id"), F.col("order_id")),
               F.lit(1 << 53)) / float(1 << 53)
    return current_clean.filter(u < F.lit(fraction))


def order_open_duration(parsed_orders: DataFrame) -> DataFrame:
    """Hours orders stayed open: from their first open landing to their first completed one.

    ``parsed_orders`` are all landed order rows with dates parsed (versions
    kept).  Per store and month of the completed version: orders that had an
    open version, and the mean and longest time until completion.
    """
    o = parsed_orders.filter(F.col("order_id").isNotNull())
    opened = (o.filter(F.col("order_status").isin(1, 2) & F.col("shipped_date").isNull())
              .groupBy("order_id").agg(F.min("landed_at").alias("_opened")))
    done = (o.filter(F.col("order_status") == 4)
            .groupBy("order_id").agg(F.min(F.struct("landed_at", "store_id", "order_compet"))
                                     .alias("_c"))
            .select("order_id", F.col("_c.landed_at").alias("_completed"),
                    F.col("_c.store_id").alias("store_id"),
                    F.col("_c.order_compet").alias("month")))
    hours = ((F.unix_micros("_completed") - F.unix_micros("_opened")) / 3.6e9)
    j = opened.join(done, "order_id").filter(F.col("_completed") > F.col("_opened"))
    return j.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(hours).alias("mean_hours_open"),
        F.max(hours).alias("max_hours_open"))
