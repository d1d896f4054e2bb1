"""Stock moves and turnover, persons, reconciled marts and purchase sequences."""

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from spokewise.operators import baskets
from spokewise.operators import reference_sql as R
from spokewise.plans import jobs
from spokewise.sources.storage import query
from tests.helpers import assert_same_rows, data_dir, duck

LINES = "customer_id long, store_id long, product_id long, quantity int, order_date date"
PRODUCTS = "products_id long, category_id long"


@pytest.mark.parametrize("name", ["stock_transfer_plan", "stock_turnover", "customer_master", "mart_reconciliation"])
def test_equals_sql(spark, name):
    assert_same_rows(getattr(jobs, name)(spark, data_dir("odd")), duck(data_dir("odd")), getattr(R, name.upper()))


def test_no_store_gives_and_receives(spark):
    plan = jobs.stock_transfer_plan(spark, data_dir("sf0.01"))
    gives = plan.select("product_id", F.col("from_store_id").alias("store"))
    assert not plan.isEmpty() and plan.filter("units <= 0").isEmpty()
    assert gives.intersect(plan.select("product_id", "to_store_id")).isEmpty()


def test_reconciliation_adds_up(spark):
    got = jobs.mart_reconciliation(spark, data_dir("odd"))
    total = spark.read.parquet(data_dir("odd") + "/order_items.parquet").count()
    per_mart = got.groupBy("mart").agg(F.sum("lines").alias("n")).collect()
    assert [r.n for r in per_mart] == [total] * 4
    for outcome in ("rejected", "no order"):
        assert got.filter(F.col("outcome") == outcome).select("lines").distinct().count() == 1


def test_names_of_a_statement_do_not_stay(spark):
    spark.range(3).createOrReplaceTempView("items")
    got = query(spark, "SELECT count(*) AS n FROM items JOIN other USING (id)", {"items": spark.range(5), "other": spark.range(4)})
    assert got.first().n == 4 and spark.table("items").count() == 3
    assert not spark.catalog.tableExists("other")
    spark.catalog.dropTempView("items")


def _patterns(histories, least):
    """Every pattern held by ``least`` histories, grown by one category at a time."""
    def holds(history, pattern):
        days = iter(history)
        return all(any(wanted <= day for day in days) for wanted in pattern)

    items, found, grown = sorted(set().union(*[d for h in histories for d in h])), {}, [()]
    while grown:
        longer = {p + (frozenset([i]),) for p in grown for i in items}
        longer |= {p[:-1] + (p[-1] | {i},) for p in grown if p for i in items if i > max(p[-1])}
        counts = {p: sum(holds(h, p) for h in histories) for p in longer}
        grown = [p for p, n in counts.items() if n >= least]
        found |= {tuple(tuple(sorted(s)) for s in p): counts[p] for p in grown}
    return found


@pytest.mark.parametrize("support", ["0.1", "0.35", "1"])
def test_sequences_equal_brute_force(spark, support):
    rnd, day = random.Random(4), dt.date(2017, 1, 1)
    histories = [[{c for c in range(1, 5) if rnd.random() < 0.4} or {1} for _ in range(rnd.randrange(1, 6))] for _ in range(29)]
    histories.append([{1}] * 13)  # longer than the rest
    rows = [(c, 1, p, 1, day + dt.timedelta(days=9 * n)) for c, h in enumerate(histories) for n, s in enumerate(h) for p in s]
    rows += rows[:5] + [(99, 1, 77, 1, day), (98, 1, 1, 1, None)]  # repeats, no category, no date
    got = baskets.frequent_purchase_sequences(spark.createDataFrame(rows, LINES),
                                              spark.createDataFrame([(p, p) for p in range(1, 5)] + [(77, None)], PRODUCTS), support)
    want = _patterns(histories, Fraction(support) * 30)
    assert {tuple(map(tuple, r.pattern)): r.customers for r in got.collect()} == want
    for pattern in want:
        for n, s in enumerate(pattern):
            for rest in combinations(s, len(s) - 1):
                smaller = pattern[:n] + ((rest,) if rest else ()) + pattern[n + 1:]
                assert not smaller or want[smaller] >= want[pattern]
