"""The refreshes that rebuild the stored tables.

* :func:`daily_refresh` builds the nine clean tables from the landed files, then
  the four sales marts from the clean tables.
* :func:`layered_refresh` first copies the landed files to bronze and builds the
  clean tables from those copies alone.

Steps run in a fixed order and the first failure stops the run, so a level starts
only after the one before it succeeded; tables written before a failure keep their
new contents.  Silver and gold steps replace their table from its inputs and bronze
copies are complete after each run, so rerunning after a stop gives the same
contents, and two runs on unchanged input give identical tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.operators import cleaning, marts
from spokewise.plans.lake import Lake
from spokewise.schemas import LANDED
from spokewise.sources.ingest import copy_whole, ingest_increment
from spokewise.sources.landing import bind_schema, read_as_landed, read_landed
from spokewise.sources.storage import publish, read_table, write_table

CLEAN_STEPS = (
    ("clean_brands", "brands", "brands"),
    ("clean_categories", "categories", "categories"),
    ("clean_customers", "customers", "customers"),
    ("clean_orders", "store_orders", "orders"),
    ("clean_order_items", "order_items", "order_items"),
    ("clean_products", "products", "products"),
    ("clean_staffs", "staffs", "staffs"),
    ("clean_stocks", "stocks", "stocks"),
    ("clean_stores", "stores", "stores"),
)

MART_STEPS = ("sales_by_location", "sales_by_category_year", "mean_price_by_seller_month",
              "units_by_store_month")

# The feeds that only grow; the other landed tables are delivered whole every day.
FEEDS = ("store_orders", "order_items")

RESULT_SCHEMA = T.StructType([T.StructField("level", T.StringType()),
                              T.StructField("table_name", T.StringType()),
                              T.StructField("rows", T.LongType())])

Step = tuple[str, str, Callable[[], int]]


class RefreshFailed(RuntimeError):
    """A refresh step failed; ``done`` lists the steps that completed before it."""

    def __init__(self, step: str, done: list[tuple[str, str, int]], cause: BaseException):
        super().__init__(f"refresh stopped at {step}: {cause}")
        self.step = step
        self.done = done


@dataclass
class Refresh:
    """One refresh of ``lake`` from ``landing_dir``."""

    spark: SparkSession
    landing_dir: str
    lake: Lake
    done: list[tuple[str, str, int]] = field(default_factory=list)

    def _landed(self, table: str) -> DataFrame:
        return read_landed(self.spark, self.landing_dir, table)

    def _clean(self, landed: str, stored: str) -> int:
        clean = cleaning.CLEANERS[landed](self._landed(landed))
        # The write itself counts the rows it stores; no second pass is needed.
        written = Observation(f"rows_{stored}")
        write_table(clean.observe(written, F.count(F.lit(1)).alias("rows")),
                    self.lake.silver(stored), fmt=self.lake.fmt)
        return written.get["rows"]

    def _silver(self, stored: str) -> DataFrame:
        return read_table(self.spark, self.lake.silver(stored), self.lake.fmt)

    def _mart(self, name: str) -> int:
        o, i = self._silver("orders"), self._silver("order_items")
        if name == "sales_by_location":
            df = marts.sales_by_location(o, i, self._silver("stores"))
        elif name == "sales_by_category_year":
            df = marts.sales_by_category_year(o, i, self._silver("products"),
                                              self._silver("categories"))
        elif name == "mean_price_by_seller_month":
            df = marts.mean_price_by_seller_month(o, i, self._silver("staffs"))
        else:
            df = marts.units_by_store_month(o, i, self._silver("stores"))
        stored = marts.STORED_NAMES[name]
        written = Observation(f"rows_{stored}")
        publish(df.observe(written, F.count(F.lit(1)).alias("rows")),
                [(self.lake.fmt, self.lake.gold(stored), True),
                 ("parquet", self.lake.gold(stored, "parquet"), False)], keep_order=True)
        return written.get["rows"]

    def steps(self) -> list[Step]:
        """Level, name and action of every step, in order."""
        clean = [("silver", name, lambda l=landed, s=stored: self._clean(l, s))
                 for name, landed, stored in CLEAN_STEPS]
        return clean + [("gold", name, lambda n=name: self._mart(n)) for name in MART_STEPS]

    def run(self) -> list[tuple[str, str, int]]:
        """Run every step in order; raise :class:`RefreshFailed` at the first failure."""
        for level, name, step in self.steps():
            try:
                rows = step()
            except Exception as exc:
                raise RefreshFailed(name, list(self.done), exc) from exc
            self.done.append((level, name, rows))
        return list(self.done)


@dataclass
class LayeredRefresh(Refresh):
    """A refresh whose clean tables are built from bronze copies of the landed files."""

    def _copy(self, table: str) -> int:
        source = read_as_landed(self.spark, self.landing_dir, table)
        target = self.lake.bronze(table)
        if table not in FEEDS:
            return copy_whole(source, target, fmt=self.lake.fmt)
        ingest_increment(source, target, fmt=self.lake.fmt)
        return read_table(self.spark, target, self.lake.fmt, source.schema).count()

    def _landed(self, table: str) -> DataFrame:
        return bind_schema(read_table(self.spark, self.lake.bronze(table), self.lake.fmt), LANDED[table])

    def steps(self) -> list[Step]:
        """The bronze copies, then the steps of a plain refresh."""
        return [("bronze", table, lambda t=table: self._copy(t)) for table in LANDED] + super().steps()


def daily_refresh(spark: SparkSession, landing_dir: str, lake: Lake) -> DataFrame:
    """Run the refresh and return one row per step with the row count it stored."""
    done = Refresh(spark, landing_dir, lake).run()
    return spark.createDataFrame(done, RESULT_SCHEMA).drop("level")


def layered_refresh(spark: SparkSession, landing_dir: str, lake: Lake) -> DataFrame:
    """Run all three levels and return one row per stored table with its row count."""
    return spark.createDataFrame(LayeredRefresh(spark, landing_dir, lake).run(), RESULT_SCHEMA)
