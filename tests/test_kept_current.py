"""Tables kept current run by run: CSV landings, the sales mart, order history, joined feeds."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from spokewise.operators import order_history
from spokewise.operators import reference_sql as R
from spokewise.plans import jobs
from spokewise.plans.inputs import Inputs
from spokewise.plans.lake import Lake
from spokewise.plans.refresh import LayeredRefresh, RefreshFailed
from spokewise.schemas import BRANDS, LANDED, ORDER_ITEMS, ORDERS, PRODUCTS
from spokewise.sources import merge
from spokewise.sources.landing import LANDING_FORMAT_CONF, read_csv
from spokewise.sources.storage import read_table
from tests.helpers import assert_same_rows, data_dir, duck

CSV = dict(header=True, escape='"', emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
           timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
DAY = dt.datetime(2017, 3, 1)


@pytest.fixture()
def csv_landing(spark, tmp_path):
    """The odd sample as CSV files, and a session that expects CSV."""
    for table in LANDED:
        spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").write.options(**CSV).csv(f"{tmp_path}/in/{table}.csv")
    spark.conf.set(LANDING_FORMAT_CONF, "csv")
    yield f"{tmp_path}/in"
    spark.conf.unset(LANDING_FORMAT_CONF)


def test_csv_values_read_back_unchanged(spark, tmp_path):
    # Made-up text that a careless reader would change.
    texts = ["", None, "a,b", '"q"', " x ", "l1\nl2", "c\rd", "e\r\nf", "\\", '\\"', "#x", "\r", "null", "\n", '""', '"', "x\\"]
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, BRANDS).coalesce(1).write.options(**CSV).csv(str(tmp_path / "t.csv"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t.csv"), BRANDS).collect())) == rows


def test_layers_from_csv_equal_the_jobs(spark, csv_landing, lake_root):
    done = jobs.layered_refresh(spark, csv_landing).collect()
    assert [r.level for r in done] == ["bronze"] * 9 + ["silver"] * 9 + ["gold"] * 4
    lake = Lake(lake_root, "parquet")
    con = duck(data_dir("odd"))
    for table in LANDED:
        assert_same_rows(read_table(spark, lake.bronze(table)), con, f"SELECT * FROM {table}")
    for name, stored in (("clean_customers", "customers"), ("clean_orders", "orders"), ("clean_order_items", "order_items")):
        assert_same_rows(read_table(spark, lake.silver(stored)), con, getattr(R, name.upper()))
    mart = read_table(spark, lake.gold("vendaMesAnoCategoria"))
    assert_same_rows(mart, con, R.SALES_BY_CATEGORY_YEAR)
    assert jobs.layered_refresh(spark, csv_landing).collect() == done


def test_a_level_waits_for_the_one_before(spark, csv_landing, tmp_path):
    os.rename(f"{csv_landing}/stocks.csv", f"{csv_landing}/late.csv")
    run = LayeredRefresh(spark, csv_landing, Lake(str(tmp_path / "lake")))
    with pytest.raises(RefreshFailed) as err:
        run.run()
    assert err.value.step == "stocks" and {level for level, _, _ in err.value.done} == {"bronze"}
    assert not os.path.exists(tmp_path / "lake" / "silver")


def _feeds(spark, orders, items, products):
    """Order rows (id, store, order date, landing day), lines (order, product, price, day) and products."""
    at = DAY + dt.timedelta(hours=1)
    o = [(i, 1, 4, day, None, "2017-03-09", store, 1, at + dt.timedelta(days=n)) for i, store, day, n in orders]
    li = [(i, k, p, 2, price, 0.0, at + dt.timedelta(days=n)) for k, (i, p, price, n) in enumerate(items)]
    pr = [(p, "bike", 1, c, 2017, 9.0) for p, c in products]
    return spark.createDataFrame(o, ORDERS), spark.createDataFrame(li, ORDER_ITEMS), spark.createDataFrame(pr, PRODUCTS)


def _mart(mart):
    return {tuple(r)[:3]: tuple(r)[3:] for r in mart.read().collect()}


def test_order_history_in_any_batches(spark, tmp_path):
    landed = order_history.landings(Inputs(spark, data_dir("odd")).raw("store_orders"))
    old, new = landed.filter("landed_at < '2017-06-01'"), landed.filter("landed_at >= '2017-06-01'")
    odd, even = new.filter("hash(landed_at) % 2 = 0"), new.filter("hash(landed_at) % 2 <> 0")
    target = str(tmp_path / "history")
    for batch in (even, old, odd, old):
        merge.merge_ranges(target, batch, "order_id", order_history.versions, range_width=5000)
    assert_same_rows(order_history.history(merge.read_current(spark, target)), duck(data_dir("odd")), R.ORDER_HISTORY)


def test_orders_as_of_an_instant(spark):
    # Status 1, again 1, then 4, each a day after the one before.
    rows = [(1, 1, s, "2017-03-01", "bad", None, 1, 1, DAY + dt.timedelta(days=n)) for n, s in enumerate((1, 1, 4))]
    landed = order_history.landings(spark.createDataFrame(rows + rows[:1], ORDERS))
    known = order_history.history(order_history.versions(landed))
    assert [(r.version, r.order_status, r.valid_from, r.is_current) for r in known.orderBy("version").collect()] == [
        (1, 1, DAY, False), (2, 4, DAY + dt.timedelta(days=2), True)]
    for days, status in ((-1, []), (0, [1]), (1.5, [1]), (2, [4]), (9, [4])):
        seen = order_history.as_of(known, DAY + dt.timedelta(days=days))
        assert [r.order_status for r in seen.collect()] == status
