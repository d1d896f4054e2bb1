"""Results stay exact on heavily skewed input, with adaptive skew splitting forced on.

The tables are made up for the test: one order holds a third of all lines, one
customer a third of all orders, one store half of them, one product a third of
the lines, and one line is landed many times over.
"""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokewise.operators import reference_sql as R
from spokewise.plans import jobs
from tests.helpers import assert_same_rows, data_dir, duck

SKEW_JOBS = ["order_totals", "sales_by_product", "purchase_patterns", "customer_order_sessions",
             "top_products_per_store", "store_running_revenue", "product_pair_counts",
             "dedupe_order_items", "revenue_by_store_month", "sales_fact_wide",
             "cohort_retention", "discount_outliers", "orphan_keys", "mart_reconciliation",
             "stock_transfer_plan", "stock_turnover", "order_history", "incremental_sales_mart"]


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    rnd = random.Random(5)
    folder = tmp_path_factory.mktemp("skewed")
    odd = data_dir("odd")
    for t in ("brands", "categories", "customers", "products", "staffs", "stocks", "stores", "stock_snapshots"):
        pq.write_table(pq.read_table(f"{odd}/{t}.parquet"), folder / f"{t}.parquet")
    base = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)
    orders, items = [], []
    for o in range(1, 3001):
        day = base + dt.timedelta(days=rnd.randrange(700))
        cust = 1 if o % 3 == 0 else rnd.randrange(2, 400)
        store = 1 if o % 2 == 0 else rnd.randrange(2, 60)
        orders.append((o, cust, 4, day.strftime("%Y-%m-%d"), day.strftime("%Y-%m-%d"),
                       (day + dt.timedelta(days=2)).strftime("%Y-%m-%d"), store,
                       rnd.randrange(1, 800), day + dt.timedelta(days=1)))
    for o in range(1, 3001):
        for i in range(1, rnd.randrange(2, 5)):
            p = 3 if rnd.random() < 0.33 else rnd.randrange(1, 300)
            items.append((o, i, p, rnd.randrange(1, 4), 100.0 + p, rnd.choice([0.0, 0.05, 0.1]),
                          base + dt.timedelta(days=rnd.randrange(700))))
    hot = len(items) // 2
    items += [(1, 10 + i, rnd.randrange(1, 300), 1, 50.0, 0.0, base) for i in range(hot)]
    items += [(2, 1, 3, 1, 103.0, 0.0, base)] * 2000
    o_schema = pa.schema([("order_id", pa.int64()), ("customer_id", pa.int64()),
                          ("order_status", pa.int32()), ("order_date", pa.string()),
                          ("required_date", pa.string()), ("shipped_date", pa.string()),
                          ("store_id", pa.int64()), ("staff_id", pa.int64()),
                          ("landed_at", pa.timestamp("us", tz="UTC"))])
    i_schema = pa.schema([("order_id", pa.int64()), ("item_id", pa.int32()),
                          ("product_id", pa.int64()), ("quantity", pa.int32()),
                          ("list_price", pa.float64()), ("discount", pa.float64()),
                          ("landed_at", pa.timestamp("us", tz="UTC"))])
    pq.write_table(pa.Table.from_pylist([dict(zip(o_schema.names, r)) for r in orders], o_schema),
                   folder / "store_orders.parquet")
    pq.write_table(pa.Table.from_pylist([dict(zip(i_schema.names, r)) for r in items], i_schema),
                   folder / "order_items.parquet")
    return str(folder)


@pytest.fixture()
def force_skew_split(spark):
    conf = {"spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k in conf:
        spark.conf.unset(k)


@pytest.mark.parametrize("name", SKEW_JOBS)
def test_exact_under_skew(spark, skewed, force_skew_split, name):
    assert_same_rows(getattr(jobs, name)(spark, skewed), duck(skewed), getattr(R, name.upper()))


def test_hot_store_and_product_joins_are_split(spark, skewed, force_skew_split):
    df = jobs.sales_fact_wide(spark, skewed)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    assert "skew=true" in plan
