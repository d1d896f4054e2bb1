"""Approximate aggregates and sampling.

Sketches (HyperLogLog for distinct counts, Greenwald-Khanna for quantiles)
are built per partition and merged, so they stay bounded and skew-proof.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.lineage import cut
from spokewise.operators.reports import order_totals


def approx_distinct_customers_by_store_month(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buying customers per store and month.

    A DataSketches HLL sketch with 2^``lg_k`` registers: it keeps exact hashed
    coupons while a group is small and about 0.8% relative error once large
    (lg_k = 14), so every estimate stays well within 5%.
    """
    return lines.groupBy("store_id", F.col("order_compet").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))
        .cast("double").alias("customers_approx"))


def approx_order_value_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Order count and approximate 50th, 90th and 99th percentile of order value per store."""
    t = order_totals(lines).filter(F.col("order_total").isNotNull())
    q = t.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("store_id", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all sales lines, with their line counts.

    Counting per product is a partial aggregate, as cheap as a sketch, so the
    counts reported are exact.
    """
    per = cut(lines.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("lines_approx")))
    total = per.agg(F.sum("lines_approx")).first()[0] or 0.0
    return (per.filter(F.col("lines_approx") >= F.lit(min_share * total))
            .select("product_id", "lines_approx",
                    (F.col("lines_approx") / F.lit(total)).alias("share_approx")))
