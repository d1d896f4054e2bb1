"""Merges of landed rows into stored tables that are partitioned by key range.

:func:`merge_latest` upserts landed order rows into a table holding the current
version of each order.  The merge keeps, per key, the row with the latest ``landed_at``; rows tied on
key and ``landed_at`` are identical, so ties collapse to one.  Merging is
therefore order-independent and idempotent: batches can arrive in any order,
and merging a batch twice changes nothing.

With the Delta connector the upsert is a Delta ``MERGE``.  Otherwise, and for merges
that do more than keep the latest row, :func:`merge_ranges` partitions the table by key
range (``key div range_width``).  Keys grow over time, so a daily batch touches only the
newest ranges: the merge reads just those partitions, computes their merged rows,
stores them in the shared checkpoint folder and overwrites only those partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.lineage import cut, forget
from spokewise.operators.sales import latest_per_key
from spokewise.sources.storage import read_table, table_exists

RANGE_COL = "key_range"
RANGE_WIDTH = 1 << 20


def _with_range(df: DataFrame, key: str, width: int) -> DataFrame:
    return df.withColumn(RANGE_COL, F.floor(F.col(key) / F.lit(width)).cast("long"))


def merge_ranges(target: str, batch: DataFrame, key: str, combine: Callable[[DataFrame], DataFrame],
                 fmt: str = "parquet", range_width: int = RANGE_WIDTH) -> None:
    """Replace the key ranges that ``batch`` touches by ``combine`` of their stored and new rows."""
    spark = batch.sparkSession
    if table_exists(spark, target):
        # A semi-join on the touched ranges; dynamic partition pruning reads
        # only those partitions of the stored table.
        touched = _with_range(batch, key, range_width).select(RANGE_COL).distinct()
        stored = read_table(spark, target, fmt).join(touched, RANGE_COL, "left_semi").drop(RANGE_COL)
        batch = stored.unionByName(batch, allowMissingColumns=True)
    # Rebalanced, a range gets one file or several of a good size, not one per task.
    merged = cut(_with_range(combine(batch), key, range_width).hint("rebalance", RANGE_COL))
    (merged.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(RANGE_COL).save(target))
    forget(merged)


def merge_latest(target: str, batch: DataFrame, key: str = "order_id",
                 version_col: str = "landed_at", fmt: str = "parquet",
                 range_width: int = RANGE_WIDTH) -> None:
    """Insert new keys and replace rows whose batch version is later."""
    spark = batch.sparkSession
    batch = batch.filter(F.col(key).isNotNull())
    if fmt != "delta":
        merge_ranges(target, batch, key, lambda rows: latest_per_key(rows, key, version_col), fmt, range_width)
        return
    batch = latest_per_key(batch, key, version_col)
    if table_exists(spark, target):
        from delta.tables import DeltaTable  # available when the connector is installed

        (DeltaTable.forPath(spark, target).alias("t")
         .merge(batch.alias("s"), f"t.{key} = s.{key}")
         .whenMatchedUpdateAll(condition=f"s.{version_col} > t.{version_col}")
         .whenNotMatchedInsertAll()
         .execute())
    else:
        batch.write.format("delta").save(target)


def read_current(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The current rows of a table written by :func:`merge_latest`."""
    df = read_table(spark, target, fmt)
    return df.drop(RANGE_COL) if RANGE_COL in df.columns else df
