"""Cutting lineage in iterative and multi-use plans."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from spokewise.plans.lake import checkpoint_dir

_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` as a table in the shared checkpoint folder and continue from there.

    The stored copy survives the loss of the executor that computed it.  Writing a
    table computes ``df`` once, where a checkpoint would compute it twice, and empty
    partitions leave no files.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    _STORED[stored] = path
    return stored


def forget(df: DataFrame) -> None:
    """Delete the table that :func:`cut` stored for ``df``, once nothing will read it again."""
    path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_STORED.pop(df))
    path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
