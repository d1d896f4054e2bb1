"""Models, approximate aggregates, sampling, pivot and profile: property and accuracy checks."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from spokewise.operators import models
from spokewise.operators import reference_sql as R
from spokewise.plans import jobs
from spokewise.plans.inputs import Inputs
from tests.helpers import data_dir, duck


def test_segments_are_a_stable_partition(spark):
    d = data_dir("odd")
    lines = Inputs(spark, d).lines
    seg = jobs.customer_segments(spark, d)
    feats = models.segment_features(lines).join(seg, "customer_id").toPandas()
    x = feats[list(models.SEGMENT_FEATURES)].to_numpy()
    s = feats["segment"].to_numpy()
    assert sorted(set(s)) == [0, 1, 2, 3, 4]
    means = np.array([x[s == k].mean(axis=0) for k in range(5)])
    dist = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(s)), s]
    assert (own <= dist.min(axis=1) + 1e-9).all()
    scoreable = duck(d).execute(R.RFM_SCORES.replace("FROM base b, n", "FROM base b, n WHERE "
                                "b.recency_days IS NOT NULL AND b.monetary >= 0")).fetchall()
    assert len(feats) == len(scoreable)


def test_churn_model_beats_chance_on_held_out_customers(spark):
    lines = Inputs(spark, data_dir("sf0.01")).lines
    customers = Inputs(spark, data_dir("sf0.01")).raw("customers")
    labelled, _ = models.churn_training_set(lines, customers)
    train, test = labelled.randomSplit([0.7, 0.3], seed=3)
    model = models.churn_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction") \
        .evaluate(model.transform(test))
    assert auc > 0.7
    risk = jobs.churn_risk_model(spark, data_dir("odd"))
    bad = risk.filter((F.col("churn_risk") < 0) | (F.col("churn_risk") > 1)).count()
    assert bad == 0


def test_recommendations_exclude_bought_and_beat_popularity(spark):
    d = data_dir("sf0.01")
    src = Inputs(spark, d)
    lines = src.lines
    recs = jobs.product_recommendations(spark, d)
    bought = lines.select("customer_id", "product_id").distinct()
    assert recs.join(bought, ["customer_id", "product_id"], "inner").count() == 0
    ranks = recs.groupBy("customer_id").agg(F.max("rank").alias("k"), F.count("*").alias("n"))
    assert ranks.filter(F.col("k") != F.col("n")).count() == 0
    # Held out: each customer's last order; train on the rest.
    last = (lines.filter(F.col("order_date").isNotNull())
            .groupBy("customer_id").agg(F.max(F.struct("order_date", "order_id")).alias("l"))
            .select("customer_id", F.col("l.order_id").alias("order_id")))
    held = lines.join(last, ["customer_id", "order_id"], "left_semi")
    train = lines.join(last, ["customer_id", "order_id"], "left_anti")
    got = models.product_recommendations(train, src.clean("products"))
    # Customers whose only order is held out have no history to learn from.
    truth = (held.join(train.select("customer_id", "product_id").distinct(),
                       ["customer_id", "product_id"], "left_anti")
             .join(train.select("customer_id").distinct(), "customer_id", "left_semi")
             .select("customer_id", "product_id").distinct())
    hits = got.join(truth, ["customer_id", "product_id"]).count()
    popular = [r.product_id for r in train.groupBy("product_id").count()
               .orderBy(F.desc("count")).limit(40).collect()]
    bought_train = train.select("customer_id", "product_id").distinct()
    pop = (truth.select("customer_id").distinct()
           .crossJoin(spark.createDataFrame([(p, i) for i, p in enumerate(popular)],
                                            "product_id long, pos int"))
           .join(bought_train, ["customer_id", "product_id"], "left_anti"))
    w = __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("customer_id").orderBy("pos")
    pop = pop.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= 10)
    pop_hits = pop.join(truth, ["customer_id", "product_id"]).count()
    assert hits >= pop_hits * 0.98
    # And far better than recommending at random.
    n_products = lines.select("product_id").distinct().count()
    assert hits > 3 * truth.count() * 10 / n_products


def test_forecast_tracks_held_out_months(spark):
    d = data_dir("sf0.01")
    src = Inputs(spark, d)
    lines = src.lines
    last = lines.agg(F.max("order_date")).first()[0]
    cut = F.add_months(F.lit(last), -3)
    train = lines.filter(F.col("order_date") <= F.last_day(cut))
    fc = models.monthly_demand_forecast(train, src.clean("products"))
    assert fc.filter(F.col("forecast_units") < 0).count() == 0
    predicted = fc.agg(F.sum("forecast_units")).first()[0]
    actual = lines.filter(F.col("order_date") > F.last_day(cut)).agg(F.sum("quantity")).first()[0]
    assert abs(predicted - actual) / actual < 0.5


def _exact(sql, d):
    return duck(d).execute(R.CLEAN + sql).fetchall()


def test_approx_distinct_within_five_percent(spark):
    d = data_dir("sf0.01")
    want = {(r[0], r[1]): r[2] for r in _exact(
        "SELECT store_id, order_compet, COUNT(DISTINCT customer_id) FROM sales_lines GROUP BY 1, 2",
        d)}
    got = {(r.store_id, r.month): r.customers_approx
           for r in jobs.approx_distinct_customers_by_store_month(spark, d).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    totals = defaultdict(list)
    for store, total in _exact("SELECT store_id, CAST(SUM(amount) AS DOUBLE) FROM sales_lines "
                               "GROUP BY order_id, store_id HAVING SUM(amount) IS NOT NULL", d):
        totals[store].append(total)
    for r in jobs.approx_order_value_quantiles(spark, d).collect():
        vals = np.array(totals[r.store_id])
        assert r.orders == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (vals < v).mean() <= q + 0.01
            assert (vals <= v).mean() >= q - 0.01


def test_heavy_hitters(spark):
    d = data_dir("sf0.01")
    counts = dict(_exact("SELECT product_id, COUNT(*) FROM sales_lines GROUP BY 1", d))
    n = sum(counts.values())
    got = {r.product_id: r for r in jobs.approx_top_products(spark, d).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    for p, r in got.items():
        assert counts[p] >= 0.009 * n
        assert abs(r.lines_approx - counts[p]) <= 0.001 * n
        assert r.share_approx == pytest.approx(r.lines_approx / n)


def test_stratified_sample_bounds_and_determinism(spark):
    d = data_dir("sf0.01")
    cur = Inputs(spark, d).current_orders
    sizes = dict(cur.groupBy("store_id").count().collect())
    s1 = jobs.stratified_order_sample(spark, d)
    kept = Counter(r.store_id for r in s1.select("store_id").collect())
    for store, n in sizes.items():
        assert abs(kept.get(store, 0) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert s1.count() == s1.select("order_id").distinct().count()
    again = jobs.stratified_order_sample(spark, d)
    assert sorted(r.order_id for r in s1.collect()) == sorted(r.order_id for r in again.collect())


def test_pivot_matches_long_revenue(spark):
    d = data_dir("odd")
    long = {(r[0], r[1]): r[2] for r in _exact(
        "SELECT order_compet, store_id, CAST(SUM(amount) AS DOUBLE) FROM sales_lines "
        "GROUP BY 1, 2", d)}
    wide = jobs.monthly_revenue_pivot_by_store(spark, d).collect()
    for row in wide:
        for col, v in row.asDict().items():
            if col.startswith("store_"):
                want = long.get((row.month, int(col[6:])))
                assert (v is None and want is None) or v == pytest.approx(want)


def test_table_profile_counts_and_text(spark):
    d = data_dir("odd")
    got = {(r.table_name, r.column_name): r for r in jobs.table_profile(spark, d).collect()}
    con = duck(d)
    for t in ("order_items", "customers", "store_orders"):
        cols = [c[0] for c in con.execute(f"DESCRIBE {t}").fetchall()]
        for c in cols:
            rows, nulls, dist = con.execute(
                f"SELECT COUNT(*), COUNT(*) - COUNT({c}), COUNT(DISTINCT {c}) FROM {t}").fetchone()
            r = got[(t, c)]
            assert (r.rows, r.nulls, r.distinct_values) == (rows, nulls, dist)
    assert got[("order_items", "discount")].min_value == "-0.05"
    assert got[("order_items", "discount")].max_value == "0.2"
    lo = got[("store_orders", "landed_at")].min_value
    assert len(lo) == 26 and lo[10] == " " and lo[19] == "."


def test_global_row_number_matches_sort(spark):
    from spokewise.operators.ranking import global_row_number
    # Made-up values with many ties.
    rows = [(i, (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r.id: r.r for r in global_row_number(
        df, [F.col("v").desc(), F.col("id").asc()], ranges=7).collect()}
    want = {i: n + 1 for n, (i, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert got == want


def test_popular_unbought_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(models, "RANK_CHUNK", 7)
    monkeypatch.setattr(models, "BROADCAST_RANKS", 5)
    lines = Inputs(spark, data_dir("odd")).lines
    rows = lines.select("customer_id", "product_id", "order_id").collect()
    orders_of = defaultdict(set)
    bought = defaultdict(set)
    for r in rows:
        orders_of[r.product_id].add(r.order_id)
        if r.customer_id is not None:
            bought[r.customer_id].add(r.product_id)
    ranking = sorted(orders_of, key=lambda p: (-len(orders_of[p]), p))
    got = defaultdict(list)
    for r in models.popular_unbought(lines, k=4).collect():
        got[r.customer_id].append((r.rank, r.product_id))
    assert set(got) == set(bought)
    for c, items in bought.items():
        want = [p for p in ranking if p not in items][:4]
        assert [p for _, p in sorted(got[c])] == want


def test_segment_rounds_store_nothing(spark, monkeypatch):
    """The features are stored once, however many rounds the segments take."""
    stored = []
    monkeypatch.setattr(models, "_cut", lambda df, cut=models._cut: stored.append(df) or cut(df))
    assert models.customer_segments(Inputs(spark, data_dir("sf0.001")).lines).select("segment").distinct().count() == 5
    assert len(stored) == 1
