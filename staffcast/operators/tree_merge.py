"""Tree aggregation for partial results that are too large to merge in a single task.

A plain `groupBy` sends a group's partial result from every input partition to the same reducer. For
a 100 KB sketch and a million partitions, that is 100 GB.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from staffcast.functions.sketches import MergeableAggregate
from staffcast.operators.records import FAN_IN
from staffcast.sources.scratch import checkpoint


def tree_aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Compute each aggregate per group, merging at most `FAN_IN` partial results at a time."""
    observation = Observation()
    merged = checkpoint(
        df.withColumn("_branch", F.expr(f"spark_partition_id() DIV {FAN_IN}"))
        .groupBy(*keys, "_branch")
        .agg(*[F.expr(agg.build).alias(name) for name, agg in aggregates.items()])
        .observe(observation, F.max("_branch").alias("last"))
    )
    merge_exprs = [
        F.expr(agg.merge.format(name)).alias(name) for name, agg in aggregates.items()
    ]
    max_branch_id = observation.get["last"]
    while max_branch_id:
        merged = merged.groupBy(*keys, F.expr(f"_branch DIV {FAN_IN} AS _branch")).agg(
            *merge_exprs
        )
        max_branch_id //= FAN_IN
    return merged.drop("_branch")
