"""Size thresholds that operators use to partition work and pick a small-data or distributed plan.

They affect speed and memory usage, never results. Each can be set in the session config as
`spark.staffcast.<name>`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.staffcast."


@dataclass(frozen=True)
class Limits:
    broadcast_bytes: int = 64 << 20
    """Maximum size of a broadcast lookup table; larger tables use a salted shuffle join."""
    group_rows: int = 250_000
    """Maximum rows per key in a single task; larger groups are split."""
    block_values: int = 1_000_000
    """Approximate number of values per feature that are sorted and held in one block."""
    task_values: int = 32_000_000
    """Approximate number of feature values derived or counted per task."""
    series_rows: int = 500_000
    """Approximate number of rows sorted per task, with one row per series and month."""
    concurrent_fits: int = 12
    """Maximum boosting fits that share data passes. Each caches one value per row while it runs."""
    state_partitions: int = 32
    """State store partitions for a new stream, unless the session sets its shuffle partitions."""

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        return cls(
            *(
                int(spark.conf.get(SETTING_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            )
        )


def estimate_partitions(spark: SparkSession, n_values: int) -> int:
    """Estimate the partition count for work far larger than its input, which Spark can't predict."""
    n_partitions = math.ceil(n_values / Limits.of(spark).task_values)
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def estimate_series_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partition count for a panel that expands to `n_rows` series-month rows."""
    n_partitions = math.ceil(n_rows / Limits.of(spark).series_rows)
    return max(n_partitions, spark.sparkContext.defaultParallelism)
