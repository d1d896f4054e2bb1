"""Streaming jobs: final state equals the batch result, also across restarts."""

import datetime as dt

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from spokewise.operators import reference_sql as R
from spokewise.plans import jobs
from tests.helpers import assert_same_rows, data_dir


def _split(table: str, folder, parts: int = 3):
    """Write the odd sample's ``table`` as ``parts`` files in landing order."""
    t = pq.read_table(f"{data_dir('odd')}/{table}.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[("landed_at", "ascending")]))
    n = t.num_rows
    files = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        files.append((folder / f"part-{i}.parquet", chunk))
    return files


RUNS = {
    "orders_stream_ingest": ("store_orders", False),
    "stream_order_dedup": ("store_orders", False),
    "stream_daily_orders_by_store": ("store_orders", False),
    "landing_lateness_by_day": ("store_orders", False),
    "stream_daily_store_revenue": ("order_items", True),
    "stream_customer_running_spend": ("order_items", True),
}


def _landed_rows() -> dict[str, pa.Table]:
    """Six orders and their lines, made up for the test; one order and one line landed twice."""
    days = [dt.datetime(2018, 3, d, 6, tzinfo=dt.timezone.utc) for d in (2, 3, 3, 4, 15, 2)]
    orders = pa.table({
        "order_id": [1, 2, 3, 4, 5, 1], "customer_id": [7, 8, 7, 9, 8, 7],
        "order_status": pa.array([4] * 6, pa.int32()),
        "order_date": ["2018-03-01", "2018-03-01", "2018-03-02", "2018-03-03", "2018-03-03", "2018-03-01"],
        "required_date": ["2018-03-09"] * 6, "shipped_date": ["2018-03-05"] * 6,
        "store_id": [1, 1, 2, 2, 1, 1], "staff_id": [3] * 6, "landed_at": pa.array(days, pa.timestamp("us", "UTC"))})
    items = pa.table({
        "order_id": [1, 2, 3, 4, 5, 1], "item_id": pa.array([1] * 6, pa.int32()), "product_id": [5, 6, 5, 6, 5, 5],
        "quantity": pa.array([1, 2, 3, 1, 2, 1], pa.int32()), "list_price": [10.0, 20.5, 10.0, 20.5, 10.0, 10.0],
        "discount": [0.1] * 6, "landed_at": pa.array(days, pa.timestamp("us", "UTC"))})
    return {"store_orders": orders, "order_items": items}


@pytest.mark.parametrize("name", [
    "landing_lateness_by_day", "orders_stream_ingest", "stream_customer_running_spend",
    "stream_daily_orders_by_store", "stream_daily_store_revenue", "stream_order_dedup", "stream_sales_lines",
])
def test_stream_reads_tables_landed_as_folders(spark, lake_root, tmp_path, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table, rows in _landed_rows().items():
        folder = tmp_path / "landing" / f"{table}.parquet"
        folder.mkdir(parents=True)
        for i in range(2):
            pq.write_table(rows.slice(i * 3, 3), folder / f"part-{i}.parquet")
        con.register(table, rows)
    assert_same_rows(getattr(jobs, name)(spark, str(tmp_path / "landing")), con, getattr(R, name.upper()))
