"""Writers, schema merge, high-water-mark ingest, upsert and the partitioned layout."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from spokewise.operators import cleaning
from spokewise.operators.dedupe import dedupe_order_items
from spokewise.operators.orders import current_versions
from spokewise.plans import jobs
from spokewise.plans.inputs import Inputs
from spokewise.plans.lake import Lake
from spokewise.sources import merge
from spokewise.sources.storage import publish, read_table, write_table
from tests.helpers import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_schema_merge_keeps_stored_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([(1, "a", 2.0)], "k long, s string, x double"), path)
    write_table(spark.createDataFrame([(2, "b", True)], "k long, s string, flag boolean"), path)
    back = read_table(spark, path)
    assert back.columns == ["k", "s", "x", "flag"]
    assert _rows(back) == [(2, "b", None, True)]


def test_schema_merge_refuses_type_change(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([(1,)], "k long"), path)
    with pytest.raises(ValueError):
        write_table(spark.createDataFrame([("x",)], "k string"), path)


def test_delta_requested_without_connector_fails_clearly(spark, tmp_path):
    from spokewise.sources.storage import delta_available
    if delta_available(spark):
        pytest.skip("the Delta connector is installed")
    with pytest.raises(RuntimeError, match="Delta"):
        write_table(spark.range(1), str(tmp_path / "d"), fmt="delta")


def test_bronze_job_copies_every_row_once(spark, lake_root):
    d = data_dir("odd")
    got = jobs.bronze_ingest_order_items(spark, d)
    assert _rows(got) == _rows(spark.read.parquet(d + "/order_items.parquet"))


def test_dimension_copy_counts_and_rerun(spark, lake_root):
    d = data_dir("odd")
    first = dict(jobs.bronze_copy_dimensions(spark, d).collect())
    for t, n in first.items():
        assert n == spark.read.parquet(f"{d}/{t}.parquet").count()
    again = dict(jobs.bronze_copy_dimensions(spark, d).collect())
    assert again == first


def test_merge_in_any_batches_and_order(spark, tmp_path):
    raw = Inputs(spark, data_dir("odd")).raw("store_orders")
    parsed = cleaning.converted(raw, cleaning.orders_spec())
    want = _rows(current_versions(raw))
    a, b = parsed.randomSplit([0.5, 0.5], seed=7)
    t1 = str(tmp_path / "one")
    merge.merge_latest(t1, b, range_width=1000)
    merge.merge_latest(t1, a, range_width=1000)
    merge.merge_latest(t1, a, range_width=1000)
    assert _rows(merge.read_current(spark, t1)) == want
    t2 = str(tmp_path / "two")
    merge.merge_latest(t2, parsed)
    assert _rows(merge.read_current(spark, t2)) == want


def test_merge_rewrites_only_touched_ranges(spark, tmp_path):
    import os
    raw = Inputs(spark, data_dir("odd")).raw("store_orders")
    parsed = cleaning.converted(raw, cleaning.orders_spec())
    target = str(tmp_path / "cur")
    merge.merge_latest(target, parsed, range_width=1000)
    parts = sorted(p for p in os.listdir(target) if p.startswith("key_range="))
    assert len(parts) > 3
    before = {p: sorted(os.listdir(os.path.join(target, p))) for p in parts}
    late = parsed.filter(F.col("order_id") < 1000).withColumn(
        "landed_at", F.col("landed_at") + F.expr("INTERVAL 1 DAY"))
    merge.merge_latest(target, late, range_width=1000)
    after = {p: sorted(os.listdir(os.path.join(target, p))) for p in parts}
    changed = [p for p in parts if before[p] != after[p]]
    assert changed == ["key_range=0"]


def test_partitioned_write_reads_back_and_prunes(spark, lake_root):
    d = data_dir("odd")
    back = jobs.partitioned_orders_write(spark, d)
    clean = Inputs(spark, d).clean("store_orders")
    assert back.count() == clean.count()
    month = back.filter((F.col("order_year") == 2017) & (F.col("order_month") == 3))
    want = clean.filter((F.year("order_date") == 2017) & (F.month("order_date") == 3))
    assert month.count() == want.count()
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert back.filter(F.col("order_year").isNull()).count() == \
        clean.filter(F.col("order_date").isNull()).count()


def test_dedupe_copies_sum_to_input(spark):
    raw = spark.read.parquet(data_dir("odd") + "/order_items.parquet")
    out = dedupe_order_items(raw)
    assert out.agg(F.sum("copies")).first()[0] == raw.count()
    keys = ["order_id", "item_id", "product_id", "quantity", "list_price", "discount"]
    assert out.count() == raw.select(keys).distinct().count()


def test_daily_refresh_counts_match_queries(spark, lake_root):
    d = data_dir("sf0.001")
    got = dict(jobs.daily_refresh(spark, d).collect())
    assert len(got) == 13
    assert got["clean_orders"] == Inputs(spark, d).clean("store_orders").count()
    assert got["units_by_store_month"] == jobs.units_by_store_month(spark, d).count()
    lake = Lake(lake_root, "parquet")
    first = _rows(read_table(spark, lake.gold("vendasMesLoja")))
    jobs.daily_refresh(spark, d)
    assert _rows(read_table(spark, lake.gold("vendasMesLoja"))) == first


def test_daily_refresh_stops_at_first_failure(spark, tmp_path):
    from spokewise.plans.refresh import Refresh, RefreshFailed
    lake = Lake(str(tmp_path / "lake"), "parquet")
    with pytest.raises(RefreshFailed) as err:
        Refresh(spark, str(tmp_path / "missing"), lake).run()
    assert err.value.step == "clean_brands"
    assert err.value.done == []


@pytest.mark.parametrize("name", ["merge_orders_upsert", "partitioned_orders_write",
                                  "dedupe_order_items", "bronze_ingest_orders",
                                  "bronze_copy_dimensions", "rejects_by_rule",
                                  "contact_normalization"])
def test_matches_reference_sql(spark, lake_root, name):
    from spokewise.operators import reference_sql as R
    from tests.helpers import assert_same_rows, duck
    d = data_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d), getattr(R, name.upper()))


def test_reports_over_the_silver_layer_equal_reports_over_landed(spark, lake_root):
    from spokewise.operators.reports import order_totals
    d = data_dir("sf0.001")
    jobs.daily_refresh(spark, d)
    silver = Inputs.from_silver(spark, d, Lake(lake_root, "parquet"))
    assert _rows(order_totals(silver.lines)) == _rows(order_totals(Inputs(spark, d).lines))


def test_merge_reads_only_touched_ranges(spark, tmp_path):
    raw = Inputs(spark, data_dir("odd")).raw("store_orders")
    parsed = cleaning.converted(raw, cleaning.orders_spec())
    target = str(tmp_path / "cur")
    merge.merge_latest(target, parsed, range_width=1000)
    batch = merge._with_range(parsed.filter(F.col("order_id") < 1000), "order_id", 1000)
    touched = batch.select(merge.RANGE_COL).distinct()
    stored = spark.read.parquet(target).join(touched, merge.RANGE_COL, "left_semi")
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()


def test_ordered_publish_sorts_each_part_in_its_own_task(spark, tmp_path):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    parts = spark.range(100).repartitionByRange(4, "id").sortWithinPartitions("id")
    publish(parts.select("id", task("id").alias("task")), [("parquet", str(tmp_path / "mart"), False)], keep_order=True)
    stored = spark.read.parquet(str(tmp_path / "mart")).collect()
    assert [r.id for r in stored] == list(range(100))
    assert len({r.task for r in stored}) == 4
