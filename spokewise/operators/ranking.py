"""Exact global rank counts without a single-partition window.

A window with ``ORDER BY`` and no ``PARTITION BY`` moves every row into one
task.  :func:`value_counts_below` instead counts rows per distinct value,
range-partitions the distinct values, takes running counts inside each range,
and adds each range's offset, which comes from the small table of per-range
totals.  Every step is partitioned, so it scales with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.lineage import cut

def value_counts_below(df: DataFrame, col: str, ranges: int | None = None) -> DataFrame:
    """Per distinct non-null value of ``col``: ``below`` (rows with a smaller value),
    ``same`` (rows with this value) and ``total`` (non-null rows).

    ``ranges`` defaults to the session's shuffle partition count.
    """
    if ranges is None:
        ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.filter(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("same")))
    # Stored once, so both uses below see the same range of every value.
    ranged = cut(counts.repartitionByRange(ranges, col)
                 .withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy("_range").orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_before", F.coalesce(F.sum("same").over(within), F.lit(0)))
    totals = ranged.groupBy("_range").agg(F.sum("same").alias("_in_range"))
    # One row per range: a few dozen rows, so a global window here is cheap.
    order = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (totals.withColumn("_offset", F.coalesce(F.sum("_in_range").over(order), F.lit(0)))
              .withColumn("total", F.sum("_in_range").over(Window.partitionBy())))
    return (ranged.join(F.broadcast(totals.select("_range", "_offset", "total")), "_range")
            .select(col, (F.col("_offset") + F.col("_before")).alias("below"), "same", "total"))


def quintile_score(df: DataFrame, col: str, higher_is_better: bool, name: str) -> DataFrame:
    """Add ``name`` = 1 + floor(5 * b / n): b rows strictly better, n non-null rows.

    Ties share a score, the best get 1 and a null value gets a null score.
    """
    c = value_counts_below(df, col)
    better = (F.col("total") - F.col("below") - F.col("same")) if higher_is_better else F.col("below")
    c = c.select(col, (F.lit(1) + F.floor(F.lit(5) * better / F.col("total"))).cast("int").alias(name))
    return df.join(c, col, "left")


def global_row_number(df: DataFrame, order: list, name: str = "r",
                      ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique column).  Rows are
    range-partitioned by it, numbered inside each range, and shifted by the
    rows of all earlier ranges, so no single task sees every row.
    """
    if ranges is None:
        ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut(df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()))
    ranged = ranged.withColumn("_pos", F.row_number().over(
        Window.partitionBy("_range").orderBy(*order)))
    totals = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_in_range"))
    # One row per range: a few hundred rows at most, so a global window here is cheap.
    totals = totals.withColumn("_offset", F.coalesce(F.sum("_in_range").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranged.join(F.broadcast(totals.select("_range", "_offset")), "_range")
            .select(*df.columns, (F.col("_offset") + F.col("_pos")).cast("long").alias(name)))
