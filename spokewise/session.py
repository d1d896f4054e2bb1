"""Session settings for running the jobs at scale.

The jobs only need a SparkSession; these settings are what they are tuned
for.  ``scale_settings`` sizes shuffles and scan splits from the input size so
that tasks stay around ``target_partition_mb``.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def scale_settings(input_bytes: int, cores: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Settings for reading ``input_bytes`` of landed data on ``cores`` cores in total."""
    target = target_partition_mb * 1024 * 1024
    shuffle = max(cores * 2, math.ceil(input_bytes * 2 / target))
    return {
        # Re-plan at runtime: coalesce small shuffles, split skewed join partitions,
        # switch to broadcast when a side turns out small.
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        # Dimension projections (stores, staff, categories, brands) stay far below this.
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        # High-water marks (max landed_at) are then read from Parquet footers.
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def builder(app: str = "spokewise", input_bytes: int = 0, cores: int = 8,
            **extra: str) -> SparkSession.Builder:
    """A session builder with :func:`scale_settings` applied."""
    b = SparkSession.builder.appName(app)
    for k, v in {**scale_settings(input_bytes, cores), **extra}.items():
        b = b.config(k, v)
    return b
