"""Typed access to one landing folder: landed, clean and derived tables.

``Inputs`` builds DataFrames lazily and reuses them within one job, so a plan
that needs the clean orders twice reads and cleans them once per action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions.money import PER_UNIT
from spokewise.operators import cleaning
from spokewise.operators.dedupe import tasks_for
from spokewise.operators.sales import current_orders, sales_lines
from spokewise.sources.landing import read_landed
from spokewise.sources.storage import read_table


# Landed table name -> name of its clean table in the silver layer.
SILVER_NAMES = {
    "brands": "brands", "categories": "categories", "customers": "customers",
    "store_orders": "orders", "order_items": "order_items", "products": "products",
    "staffs": "staffs", "stocks": "stocks", "stores": "stores",
}


class Inputs:
    """Landed tables of ``landing_dir`` and the clean tables derived from them."""

    def __init__(self, spark: SparkSession, landing_dir: str, fmt: str | None = None):
        self.spark = spark
        self.landing_dir = landing_dir
        self.fmt = fmt
        self._raw: dict[str, DataFrame] = {}
        self._clean: dict[str, DataFrame] = {}

    @classmethod
    def from_silver(cls, spark: SparkSession, landing_dir: str, lake) -> "Inputs":
        """Inputs whose clean tables are read from ``lake``'s silver layer.

        Reports then run over the tables the daily refresh stored instead of
        cleaning the landed tables again; landed tables still come from
        ``landing_dir``.
        """
        src = cls(spark, landing_dir)
        for landed, stored in SILVER_NAMES.items():
            src._clean[landed] = read_table(spark, lake.silver(stored), lake.fmt)
        return src

    def raw(self, table: str) -> DataFrame:
        """A landed table bound to its declared schema."""
        if table not in self._raw:
            self._raw[table] = read_landed(self.spark, self.landing_dir, table, self.fmt)
        return self._raw[table]

    def clean(self, table: str) -> DataFrame:
        """The clean version of a landed table."""
        if table not in self._clean:
            self._clean[table] = cleaning.CLEANERS[table](self.raw(table))
        return self._clean[table]

    @cached_property
    def current_orders(self) -> DataFrame:
        """Clean orders, the row landed last per order_id."""
        return current_orders(self.clean("store_orders"))

    @cached_property
    def line_tasks(self) -> int:
        """Tasks to deal the clean lines to, or 0 where they fit one task."""
        return tasks_for(self.clean("order_items"))

    def sales_lines(self, mode: str = PER_UNIT) -> DataFrame:
        """Distinct clean lines with their current order and amount."""
        return sales_lines(self.clean("store_orders"), self.clean("order_items"), mode, self.line_tasks)

    @cached_property
    def lines(self) -> DataFrame:
        """Sales lines with the per-unit discount reading."""
        return self.sales_lines(PER_UNIT)
