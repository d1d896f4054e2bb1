"""Collapsing rows that landed more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ("order_id", "item_id", "product_id", "quantity", "list_price", "discount")
#: Tasks that share the copies of one row.
SHARES = 16
#: Rows that a task after a shuffle should hold at most.
TASK_ROWS = 1 << 19


def tasks_for(rows: DataFrame) -> int:
    """Tasks to deal ``rows`` to, or 0 where they fit one task.

    A fixed number of partitions would make each task's memory grow with the table, and
    partitions joined by their size on disk may be many times larger in memory.
    """
    return tasks_for_count(rows.sparkSession, rows.count())


def tasks_for_count(spark: SparkSession, rows: int) -> int:
    """:func:`tasks_for` so many rows."""
    needed = -(-rows // TASK_ROWS)
    return max(needed, spark.sparkContext.defaultParallelism) if needed > 1 else 0


def dealt(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys`` over the number of tasks that :func:`tasks_for` gave."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def _shared(df: DataFrame, tasks: int, keys: tuple[str, ...]) -> DataFrame:
    """``df`` dealt by ``keys`` and ``_share``, which parts the copies of a row.

    A scan task may hold tens of millions of rows.  Grouped there, each would be an entry in
    the task's memory; after the shuffle, tasks are small.
    """
    return dealt(df.withColumn("_share", F.monotonically_increasing_id() % SHARES), tasks, *keys, "_share")


def distinct_rows(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Each row of ``df`` once, partitioned by ``keys``; copies meet in several tasks first."""
    return dealt(_shared(df, tasks, keys).distinct().drop("_share"), tasks, *keys).distinct()


def counted_rows(df: DataFrame, tasks: int, name: str, *keys: str) -> DataFrame:
    """Rows of ``df`` per ``keys`` as ``name``; rows of one key are counted in several tasks first."""
    if not tasks:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    parts = _shared(df.select(*keys), tasks, keys).groupBy(*keys, "_share").agg(F.count(F.lit(1)).alias(name))
    return dealt(parts, tasks, *keys).groupBy(*keys).agg(F.sum(name).alias(name))


def dedupe_order_items(raw_items: DataFrame) -> DataFrame:
    """One row per distinct line (nulls equal), with its first landing and copy count.

    ``reused`` marks a line number that another, different line of the same
    order also uses.  Values are not cleaned.
    """
    number, tasks = ("order_id", "item_id"), tasks_for(raw_items)

    def collapsed(rows: DataFrame, copies: Column, *more: str) -> DataFrame:
        return rows.groupBy(*LINE_COLUMNS, *more).agg(F.min("landed_at").alias("landed_at"), copies.alias("copies"))

    shares = collapsed(_shared(raw_items, tasks, number), F.count(F.lit(1)), "_share")
    lines = collapsed(dealt(shares, tasks, *number), F.sum("copies"))
    return lines.select(*LINE_COLUMNS, "landed_at", "copies",
                        (F.count(F.lit(1)).over(Window.partitionBy(*number)) > 1).alias("reused"))
