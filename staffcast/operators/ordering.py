"""Row numbers and running totals over groups of any size.

A standard window function sends an entire group to one task. These operators instead
range-partition the rows, accumulate within each partition, and add the totals of the preceding
partitions as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffcast.operators.joins import lookup_join
from staffcast.sources.scratch import checkpoint

Order = Sequence[Column | str]


def add_row_numbers(
    df: DataFrame,
    order_by: Order,
    output_col: str,
    by: Sequence[str] = (),
    group_size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as `output_col`, and optionally the group size.

    Ties in `order_by` are split by source partition ID to avoid sending all tied rows to a single
    task.
    """
    partitioned_df = checkpoint(
        df.withColumn("_part", F.spark_partition_id())
        .repartitionByRange(*by, *order_by, "_part")
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats_df = partitioned_df.groupBy(*by, "_part").agg(
        F.expr("count(*) AS _n"), F.expr("min(_id) AS _first")
    )
    joined_df = lookup_join(
        partitioned_df,
        _add_partition_offsets(partition_stats_df, by, ["_n"]),
        [*by, "_part"],
        "inner",
        True,
    )
    new_cols = [F.expr("_n_before + (_id - _first) + 1").alias(output_col)]
    if group_size:
        new_cols.append(F.col("_n_total").alias(group_size))
    return joined_df.select(*df.columns, *new_cols)


def add_running_totals(
    df: DataFrame, order_by: Order, sum_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive running total `<col>_so_far` and the total `<col>_total` within each group.

    `order_by` must be unique within a group, as it is after counting rows by value.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_part", F.spark_partition_id()
        )
    )
    partition_stats_df = partitioned_df.groupBy(*by, "_part").agg(
        *[F.sum(c).alias(c) for c in sum_cols]
    )
    offsets_df = _add_partition_offsets(partition_stats_df, by, sum_cols).drop(
        *sum_cols
    )
    joined_df = lookup_join(partitioned_df, offsets_df, [*by, "_part"], "inner", True)
    running_window = Window.partitionBy(*by, "_part").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_cols = {
        f"{c}_so_far": F.col(f"{c}_before") + F.sum(c).over(running_window)
        for c in sum_cols
    }
    return joined_df.withColumns(new_cols).drop(
        "_part", *[f"{c}_before" for c in sum_cols]
    )


def _add_partition_offsets(
    partition_stats_df: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add `<col>_before` and `<col>_total`. Expects at most one row per group and partition."""
    running_window = Window.partitionBy(*by).orderBy("_part")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        f"{c}_before": F.sum(c).over(running_window) - F.col(c) for c in sum_cols
    }
    totals = {f"{c}_total": F.sum(c).over(group_window) for c in sum_cols}
    return partition_stats_df.withColumns(offsets | totals)
