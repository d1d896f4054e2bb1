"""Learned models over customer and sales history: segments, demand, churn, recommendations.

Training runs on Spark ML estimators; the small model state (a handful of
centroids or coefficients) is the only thing that reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.customers import rfm_scores
from spokewise.operators.dedupe import dealt, distinct_rows, tasks_for, tasks_for_count
from spokewise.operators.lineage import cut as _cut
from spokewise.operators.ranking import global_row_number
from spokewise.operators.reports import dim, order_rollup, product_dim

# Customer segments ------------------------------------------------------------

SEGMENT_FEATURES = ("f_monetary", "f_frequency", "f_recency")


def segment_features(lines: DataFrame) -> DataFrame:
    """Standardised log spend, log order count and recency of scoreable customers."""
    r = rfm_scores(lines).filter(F.col("recency_days").isNotNull() & F.col("frequency").isNotNull()
                                 & (F.col("monetary") >= 0))
    raw = r.select("customer_id", F.log1p("monetary").alias("m"),
                   F.log1p(F.col("frequency").cast("double")).alias("f"),
                   F.col("recency_days").cast("double").alias("r"))
    s = raw.agg(*[F.avg(c).alias(f"mu_{c}") for c in "mfr"],
                *[F.stddev_pop(c).alias(f"sd_{c}") for c in "mfr"]).first()
    def z(c):
        sd = s[f"sd_{c}"] or 1.0
        return (F.col(c) - F.lit(s[f"mu_{c}"])) / F.lit(sd)
    return raw.select("customer_id", z("m").alias("f_monetary"), z("f").alias("f_frequency"),
                      z("r").alias("f_recency"))


def _nearest(centres: list[list[float]]) -> F.Column:
    """The nearest centre, of those as near to within rounding the first."""
    dist = [sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(SEGMENT_FEATURES, ctr))
            for ctr in centres]
    best = F.lit(0)
    best_d = dist[0]
    for i in range(1, len(dist)):
        nearer = dist[i] < best_d - 1e-10
        best, best_d = F.when(nearer, F.lit(i)).otherwise(best), F.when(nearer, dist[i]).otherwise(best_d)
    return best


def customer_segments(lines: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Five behaviour segments: k-means on standardised features, refined to a fixed point.

    Spark ML's k-means gives the start; Lloyd rounds then move each customer to
    the nearest segment mean until no mean moves, so every customer ends up
    no farther from its own segment's mean than from any other.  A round reads the
    features once and keeps nothing but the means.
    """
    feats = _cut(segment_features(lines))
    vec = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="_v").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="_v", predictionCol="segment",
                   maxIter=30).fit(vec)
    centres = [[float(v) for v in centre] for centre in model.clusterCenters()]
    while True:
        means = feats.groupBy(_nearest(centres).alias("segment")).agg(
            *[F.avg(c).alias(c) for c in SEGMENT_FEATURES]).orderBy("segment").collect()
        if len(means) < k:
            raise RuntimeError("a segment became empty; try another seed")
        before, centres = centres, [[row[c] for c in SEGMENT_FEATURES] for row in means]
        # One customer moves a mean by far more than rounding does.
        if all(abs(x - y) < 1e-12 for old, new in zip(before, centres) for x, y in zip(old, new)):
            return feats.select("customer_id", _nearest(centres).alias("segment"))


# Demand forecast ----------------------------------------------------------------

def _month_idx(d: F.Column) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def monthly_units(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units per store, category and month index, zero-filled from each series' first month."""
    with_cat = lines.filter(F.col("order_date").isNotNull()).join(
        product_dim(products, "category_id"), "product_id", "left")
    per = with_cat.groupBy("store_id", "category_id", _month_idx(F.col("order_date")).alias("m")) \
        .agg(F.sum("quantity").cast("double").alias("units"))
    last = per.agg(F.max("m")).first()[0]
    starts = per.groupBy("store_id", "category_id").agg(F.min("m").alias("_first"))
    grid = starts.select("store_id", "category_id",
                         F.explode(F.sequence("_first", F.lit(last))).alias("m"))
    keys = ["store_id", "category_id", "m"]
    joined = grid.alias("g").join(
        per.alias("p"), [F.col(f"g.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys], "left")
    return joined.select(*[F.col(f"g.{k}").alias(k) for k in keys],
                         F.coalesce(F.col("p.units"), F.lit(0.0)).alias("units"))


def monthly_demand_forecast(lines: DataFrame, products: DataFrame, horizon: int = 3,
                            window: int = 12) -> DataFrame:
    """Units per store and category for each of the next ``horizon`` months.

    Each series gets a least-squares linear trend over its last ``window``
    months (zero-filled), computed from sums in one aggregation; forecasts are
    floored at zero.
    """
    h = _cut(monthly_units(lines, products))
    last = h.agg(F.max("m")).first()[0]
    recent = h.filter(F.col("m") > last - window).withColumn("t", (F.col("m") - last).cast("double"))
    fit = recent.groupBy("store_id", "category_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("units").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("units")).alias("sty"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    ahead = fit.select("store_id", "category_id", "n", "slope", "intercept",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    m = F.lit(last) + F.col("step")
    return ahead.select(
        "store_id", "category_id",
        F.format_string("%04d/%02d", F.floor(m / 12).cast("int"),
                        (F.pmod(m, F.lit(12)) + 1).cast("int")).alias("month"),
        F.col("step").cast("int").alias("months_ahead"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("step"))
        .alias("forecast_units"),
        F.col("n").cast("int").alias("history_months"))


# Churn risk ---------------------------------------------------------------------

CHURN_FEATURES = ("recency_days", "orders", "log_spend", "tenure_days", "mean_gap_days",
                  "has_email", "has_phone")


def churn_features(lines: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Per customer with an order on or before ``as_of``: behaviour up to that day."""
    o = order_rollup(lines).filter(F.col("order_date").isNotNull()
                                   & (F.col("order_date") <= F.lit(as_of)))
    agg = o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"), F.sum("order_total").cast("double").alias("_spend"))
    c = dim(customers, "customer_id", F.col("email").isNotNull().cast("double").alias("has_email"),
        F.col("phone").isNotNull().cast("double").alias("has_phone"))
    day = F.lit(as_of).cast("date")
    return (agg.join(c, "customer_id", "left").select(
        "customer_id",
        F.datediff(day, "_last").cast("double").alias("recency_days"),
        F.col("orders").cast("double").alias("orders"),
        F.log1p(F.greatest(F.coalesce("_spend", F.lit(0.0)), F.lit(0.0))).alias("log_spend"),
        F.datediff(day, "_first").cast("double").alias("tenure_days"),
        F.when(F.col("orders") > 1, F.datediff("_last", "_first") / (F.col("orders") - 1))
        .otherwise(F.lit(0.0)).cast("double").alias("mean_gap_days"),
        F.coalesce("has_email", F.lit(0.0)).alias("has_email"),
        F.coalesce("has_phone", F.lit(0.0)).alias("has_phone")))


def churn_training_set(lines: DataFrame, customers: DataFrame, horizon_days: int = 180):
    """Features as of ``horizon_days`` before the last sale, labelled 1 when no later order."""
    last = lines.agg(F.max("order_date")).first()[0]
    cutoff = last - dt.timedelta(days=horizon_days)
    feats = churn_features(lines, customers, cutoff)
    later = (order_rollup(lines).filter(F.col("order_date") > F.lit(cutoff))
             .select("customer_id").distinct().withColumn("_back", F.lit(1)))
    labelled = feats.join(later, "customer_id", "left").withColumn(
        "label", F.when(F.col("_back").isNull(), 1.0).otherwise(0.0)).drop("_back")
    return labelled, last


def churn_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def churn_risk_model(lines: DataFrame, customers: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Probability that each customer places no further order within ``horizon_days``.

    The model learns from the history before a cutoff ``horizon_days`` before the
    last sale (label: no order after the cutoff) and scores every customer on
    the full history.
    """
    # Training set and scores both start from whole orders; store one row for each.
    lines = _cut(order_rollup(lines).select("order_id", "customer_id", "store_id", "order_date",
                                           F.col("units").alias("quantity"), F.col("order_total").alias("amount")))
    train, last = churn_training_set(lines, customers, horizon_days)
    model = churn_pipeline().fit(train)
    now = churn_features(lines, customers, last)
    scored = model.transform(now)
    names = dim(customers, "customer_id", "first_name", "last_name")
    return (scored.join(names, "customer_id", "left")
            .select("customer_id", "first_name", "last_name",
                    F.col("recency_days").cast("int").alias("recency_days"),
                    F.col("orders").cast("long").alias("orders"),
                    F.expm1("log_spend").alias("spend"),
                    vector_to_array(F.col("probability"))[1].alias("churn_risk")))


# Recommendations ------------------------------------------------------------------

def purchase_counts(lines: DataFrame) -> DataFrame:
    """Orders per customer and product: the implicit feedback for recommendations."""
    return (lines.filter(F.col("customer_id").isNotNull())
            .select("customer_id", "product_id", "order_id").distinct()
            .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).cast("float").alias("n")))


def als_model(counts: DataFrame, rank: int = 10, seed: int = 11):
    als = ALS(userCol="customer_id", itemCol="product_id", ratingCol="n", implicitPrefs=True,
              rank=rank, maxIter=10, regParam=0.05, alpha=10.0, seed=seed,
              coldStartStrategy="drop", nonnegative=True)
    return als.fit(counts)


# Ranks up to this many are looked up through a broadcast of that many rows.
BROADCAST_RANKS = 10_000
# Candidate ranks of one customer are generated in chunks of this many, so a
# customer who bought a large part of the catalogue spreads over many tasks.
RANK_CHUNK = 1_024


def popular_unbought(lines: DataFrame, k: int = 10) -> DataFrame:
    """Each customer's ``k`` most-ordered products they have not bought, exactly.

    Products are ranked once by the number of orders holding them (ties by
    id).  A customer who bought ``n`` products finds their top ``k`` unbought
    among ranks 1 .. k + n, so each customer gets exactly k + n candidate ranks:
    the work is linear in purchases and no candidate list is capped.
    """
    # Stored once: the ranks, the depths and the last join read it.
    sold = _cut(lines.select("customer_id", "order_id", "product_id").distinct())
    bought = _cut(distinct_rows(sold.filter(F.col("customer_id").isNotNull()).select("customer_id", "product_id"),
                                tasks_for(sold), "customer_id"))
    pop = sold.groupBy("product_id").agg(F.count("order_id").alias("orders_with_product"))
    ranked = global_row_number(pop, [F.col("orders_with_product").desc(), F.col("product_id").asc()])
    depth = bought.groupBy("customer_id").agg((F.count(F.lit(1)) + F.lit(k)).alias("_depth"))
    tasks = tasks_for_count(lines.sparkSession, depth.agg(F.sum("_depth")).first()[0] or 0)
    chunks = (depth.select("customer_id", "_depth", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("_depth") - 1) / RANK_CHUNK).cast("int"))).alias("_c"))
        .repartition("customer_id", "_c"))
    cand = chunks.select("customer_id", F.explode(F.sequence(
        (F.col("_c") * RANK_CHUNK + 1).cast("long"),
        F.least(F.col("_depth"), (F.col("_c") + 1) * RANK_CHUNK).cast("long"))).alias("r"))
    top = F.broadcast(ranked.filter(F.col("r") <= BROADCAST_RANKS))
    found = (cand.filter(F.col("r") <= BROADCAST_RANKS).join(top, "r")
             .unionByName(cand.filter(F.col("r") > BROADCAST_RANKS)
                          .join(ranked.filter(F.col("r") > BROADCAST_RANKS), "r")))
    keys = ["customer_id", "product_id"]
    if tasks:
        found, bought = dealt(found, tasks, *keys), dealt(bought, tasks, *keys)
    unbought = found.join(bought, keys, "left_anti")
    if tasks:
        unbought = dealt(unbought, tasks, "customer_id")
    w = Window.partitionBy("customer_id").orderBy("r")
    return (unbought.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("customer_id", F.col("rank").cast("int"), "product_id",
                    F.col("orders_with_product").cast("long")))


def product_recommendations(lines: DataFrame, products: DataFrame, k: int = 10,
                            method: str = "popular") -> DataFrame:
    """Top ``k`` products per customer among those the customer has not bought yet.

    * ``"popular"`` (default): the most-ordered products each customer has not
      bought (:func:`popular_unbought`), exact and linear in purchases.  On
      held-out last orders of the sample data it found far more of the bought
      products than ALS.
    * ``"als"``: ALS (implicit feedback) affinity; each customer's top k + m
      from ``recommendForAllUsers``, m being the most products any customer
      bought, which stays exact but grows with the heaviest buyer.
    """
    if method == "popular":
        recs = popular_unbought(lines, k).withColumn("affinity", F.lit(None).cast("double"))
    elif method == "als":
        counts = purchase_counts(lines).persist()
        most_bought = counts.groupBy("customer_id").count().agg(F.max("count")).first()[0] or 0
        model = als_model(counts)
        raw = model.recommendForAllUsers(k + most_bought).select(
            "customer_id", F.explode("recommendations").alias("x")).select(
            "customer_id", F.col("x.product_id").cast("long").alias("product_id"),
            F.col("x.rating").cast("double").alias("affinity"))
        unbought = raw.join(counts.select("customer_id", "product_id"),
                            ["customer_id", "product_id"], "left_anti")
        w = Window.partitionBy("customer_id").orderBy(F.col("affinity").desc(), "product_id")
        pop = lines.groupBy("product_id").agg(
            F.countDistinct("order_id").alias("orders_with_product"))
        recs = (unbought.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                .join(pop, "product_id", "left"))
    else:
        raise ValueError(f"unknown method {method!r}")
    return (recs.join(product_dim(products, "product_name"), "product_id", "left")
            .select("customer_id", F.col("rank").cast("int"), "product_id",
                    F.col("orders_with_product").cast("long"), "affinity", "product_name"))
