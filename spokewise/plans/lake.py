"""Lake layout and per-run working folders.

Tables live under one root URI as ``<root>/<layer>/<format>/<table>``; bronze
copies have no format level.  Jobs that write take the root from the session
setting ``spokewise.lake.root``; when it is unset they write into a fresh run
folder under the shared checkpoint folder (``spark.checkpoint.dir``), so that
every run starts from empty tables.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from spokewise.sources.storage import delta_available

LAKE_ROOT_CONF = "spokewise.lake.root"
TABLE_FORMAT_CONF = "spokewise.table.format"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, made the SparkContext's checkpoint folder.

    It comes from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh folder of its own; a cluster session without it is an
    error, because a machine-local folder would not survive losing an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="spokewise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_root(spark: SparkSession, purpose: str = "run") -> str:
    """A folder for one run's tables: the lake root, or a fresh folder for this run."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    # The SparkContext checkpoint folder ends in a per-application sub-folder.
    base = os.path.dirname(base) if "/" in base else base
    return f"{base}/spokewise/{purpose}-{uuid.uuid4().hex[:12]}"


def table_format(spark: SparkSession) -> str:
    """Format of the transactional tables: the setting, else Delta if installed, else Parquet."""
    fmt = spark.conf.get(TABLE_FORMAT_CONF, None)
    if fmt:
        return fmt
    return "delta" if delta_available(spark) else "parquet"


@dataclass(frozen=True)
class Lake:
    """Paths of the bronze, silver and gold tables under one root."""

    root: str
    fmt: str = "parquet"

    def bronze(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{self.fmt}/{table}"

    def gold(self, name: str, fmt: str | None = None) -> str:
        f = fmt or self.fmt
        # With no Delta connector the transactional copy is Parquet too; keep the
        # two copies apart.
        level = "table" if (fmt is None and self.fmt == "parquet") else f
        return f"{self.root}/gold/{level}/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/_state/{name}"

    @classmethod
    def for_run(cls, spark: SparkSession, purpose: str = "run") -> "Lake":
        return cls(run_root(spark, purpose), table_format(spark))
