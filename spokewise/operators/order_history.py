"""Every version of every order, with the time it was valid.

An order lands again whenever the shop system changes it.  Its landings, by landing
time, form its versions; a landing that repeats the one before adds none.  The stored
table keeps those repeats as well, without a version number: a row that arrives late may
fall between two of them and split a version.  So batches can be merged in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.cleaning import converted, orders_spec

VALUES = ["customer_id", "order_status", "order_date", "required_date", "shipped_date", "store_id", "staff_id"]


def landings(raw_orders: DataFrame) -> DataFrame:
    """Landed order rows with their dates parsed, each landing once; no order is dropped."""
    # All columns go into the aggregate, so that copies collapse before the shuffle.
    return converted(raw_orders, orders_spec()).select("order_id", *VALUES, "landed_at").distinct()


def versions(landed: DataFrame) -> DataFrame:
    """Number the versions of each order among its landings and set their intervals.

    Landings that add no version get nulls for ``version``, ``valid_from`` and ``valid_to``.
    """
    per_order = Window.partitionBy("order_id").orderBy("landed_at")
    same = F.struct(*VALUES).eqNullSafe(F.lag(F.struct(*VALUES)).over(per_order))
    marked = (landed.select("order_id", *VALUES, "landed_at").dropDuplicates(["order_id", "landed_at"])
              .withColumn("starts", ~same))
    starts = F.when(F.col("starts"), F.col("landed_at"))
    backwards = Window.partitionBy("order_id").orderBy(F.col("landed_at").desc())
    following = F.last(starts, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    return (marked.withColumns({"version": F.when(F.col("starts"), F.count(starts).over(per_order)).cast("int"),
                                "valid_from": starts, "valid_to": F.when(F.col("starts"), following)})
            .drop("starts"))


def history(stored: DataFrame) -> DataFrame:
    """One row per order and version of a table written with :func:`versions`."""
    return stored.filter("version IS NOT NULL").select(
        "order_id", "version", *VALUES, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def as_of(history_: DataFrame, instant) -> DataFrame:
    """The orders as they were known at ``instant``, at most one row each."""
    at = F.lit(instant).cast("timestamp")
    return history_.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
