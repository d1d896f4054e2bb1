"""Market-basket analysis over de-duplicated sales lines.

A basket is the set of distinct products of one order.  Pair counting prunes
products bought in fewer than ``min_orders`` baskets before pairing (a pair
cannot be more frequent than either product), then pairs the survivors with
a self-join on the order.  The baskets are stored once, and their pairs are counted in
tasks of bounded size.

Purchase sequences look at the categories that customers buy one after another.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.dedupe import counted_rows, dealt, tasks_for, tasks_for_count
from spokewise.operators.graphs import basket_rank
from spokewise.operators.lineage import cut
from spokewise.operators.reports import product_dim, with_catalogue


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of the sales lines."""
    return lines.select("order_id", "product_id").distinct()


def _sizes(b: DataFrame) -> tuple[int, int]:
    """The number of baskets and of pairs in them."""
    n = F.col("n")
    sizes = dealt(b.select("order_id"), tasks_for(b), "order_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    found = sizes.agg(F.count(F.lit(1)), F.sum((n * (n - 1) / 2).cast("long"))).first()
    return found[0], found[1] or 0


def _pairs(b: DataFrame, min_orders: int, n_pairs: int) -> DataFrame:
    counts = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    frequent = counts.filter(F.col("_n") >= min_orders).select("product_id")
    bf = with_catalogue(b, frequent, tasks_for(b), "left_semi")
    x = bf.select("order_id", F.col("product_id").alias("product_a"))
    y = bf.select("order_id", F.col("product_id").alias("product_b"))
    pairs = x.join(y, "order_id").filter(F.col("product_a") < F.col("product_b"))
    return (counted_rows(pairs, tasks_for_count(b.sparkSession, n_pairs), "orders", "product_a", "product_b")
            .filter(F.col("orders") >= min_orders))


def product_pair_counts(lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders."""
    b = cut(baskets(lines))
    return _pairs(b, min_orders, _sizes(b)[1])


def association_rules(lines: DataFrame, min_orders: int = 20,
                      min_confidence: float = 0.1) -> DataFrame:
    """Rules a -> b with support, confidence and lift, from pairs in ``min_orders``+ baskets."""
    b = cut(baskets(lines))
    n, n_pairs = _sizes(b)
    counts = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    p = _pairs(b, min_orders, n_pairs)
    both = (p.select(F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"),
                     "orders")
            .unionByName(p.select(F.col("product_b").alias("antecedent"),
                                  F.col("product_a").alias("consequent"), "orders")))
    ca = counts.select(F.col("product_id").alias("antecedent"), F.col("_n").alias("_na"))
    cb = counts.select(F.col("product_id").alias("consequent"), F.col("_n").alias("_nb"))
    r = both.join(ca, "antecedent").join(cb, "consequent")
    conf = F.col("orders") / F.col("_na")
    return (r.select("antecedent", "consequent", F.col("orders").alias("pair_orders"),
                     (F.col("orders") / F.lit(float(n))).alias("support"),
                     conf.alias("confidence"),
                     (conf / (F.col("_nb") / F.lit(float(n)))).alias("lift"))
            .filter(F.col("confidence") >= min_confidence))


def frequent_itemsets(lines: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Every product set held by at least ``min_support`` of the baskets (FP-growth)."""
    b = baskets(lines).groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(b)
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.size("items").cast("int").alias("size"),
                                     F.col("freq").alias("orders"))


def product_copurchase_rank(lines: DataFrame) -> DataFrame:
    """Stationary rank of the damped random walk on the co-purchase graph."""
    return basket_rank(baskets(lines))


def frequent_purchase_sequences(lines: DataFrame, products: DataFrame, min_support: str = "0.1") -> DataFrame:
    """Sequences of category sets that at least ``min_support`` of the customers bought on different days.

    A customer's history has one set of categories per order date, so its length is
    bounded by the days and categories on sale.  Patterns may have any length, and other
    purchases may lie between their sets.  ``min_support`` is text or a fraction: a share
    such as 0.1 has no exact binary form.
    """
    dated = lines.filter("order_date IS NOT NULL AND customer_id IS NOT NULL").join(
        product_dim(products, "category_id").filter("category_id IS NOT NULL"), "product_id")
    days = dated.groupBy("customer_id", "order_date").agg(F.collect_set("category_id").alias("bought"))
    histories = cut(days.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("order_date", "bought"))).alias("days")).select(F.col("days.bought").alias("sequence")))
    n, support = histories.count(), Fraction(min_support)
    least = -(-n * support.numerator // support.denominator)
    # The miner rounds its bound up from a double, so it gets one half a customer lower.
    found = PrefixSpan(minSupport=max(least - 0.5, 0.0) / max(n, 1), maxPatternLength=2**31 - 1,
                       maxLocalProjDBSize=32_000_000).findFrequentSequentialPatterns(histories)
    return found.filter(F.col("freq") >= least).select(
        F.transform("sequence", lambda bought: F.sort_array(bought)).alias("pattern"), F.col("freq").alias("customers"),
        (F.col("freq") / n).alias("support"))
