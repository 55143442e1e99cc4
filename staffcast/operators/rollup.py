"""Summary statistics per group, with exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from staffcast.functions.text import quote_identifier
from staffcast.limits import Limits, estimate_series_partitions
from staffcast.operators.joins import Lookup
from staffcast.operators.ordering import add_running_totals

STATISTICS = ("mean", "sum", "min", "max", "median", "std")

# Statistics that support map-side partial aggregation. Constant values have a std of exactly 0.
MERGEABLE_STATISTICS = {
    "mean": "avg({0})",
    "sum": "coalesce(sum({0}), 0D)",
    "min": "min({0})",
    "max": "max({0})",
    "std": "stddev_samp({0}) * if(min({0}) = max({0}), 0, 1)",
}

# Small groups: the same statistics plus the median, from a sorted array of values and its sum.
_SORTED_ARRAY_STATISTICS = {
    "mean": "try_divide({sum}, size({values}))",
    "sum": "{sum}",
    "min": "get({values}, 0)",
    "max": "get({values}, size({values}) - 1)",
    "median": "(get({values}, size({values}) - 1 >> 1) + get({values}, size({values}) >> 1)) / 2",
    "std": """
        CASE WHEN size({values}) < 2 THEN NULL
             WHEN {values}[0] = element_at({values}, -1) THEN 0
             ELSE sqrt(aggregate({values}, 0D, (m2, x) -> m2 + pow(x - {sum} / size({values}), 2))
                       / (size({values}) - 1)) END""",
}

# Large groups: computed from distinct values, each with its count `n` and subtotal `amount`.
_VALUE_COUNT_STATISTICS = {
    "mean": "try_divide(sum(amount), sum(n))",
    "sum": "sum(amount)",
    "min": "min(value)",
    "max": "max(value)",
    "median": "avg(if(n_total BETWEEN 2 * (n_so_far - n) AND 2 * n_so_far, value, NULL))",
    "std": """
        CASE WHEN sum(n) < 2 THEN NULL
             WHEN min(value) = max(value) THEN 0
             ELSE sqrt(sum(n * pow(value - try_divide(amount_total, n_total), 2))
                       / (sum(n) - 1)) END""",
}


def statistic(measure: str, name: str) -> Column:
    """Return the aggregate `<measure>_<name>`, ignoring nulls. The median is not supported."""
    return F.expr(
        f"{MERGEABLE_STATISTICS[name].format(quote_identifier(measure))} AS {quote_identifier(f'{measure}_{name}')}"
    )


def rollup(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    statistics: Sequence[str] = STATISTICS,
    derived_measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `n_rows` and every `<measure>_<statistic>` for each group with non-null keys.

    An exact median needs all of a group's values, so groups are counted first. Only those within
    the size limit are collected into arrays, with each task sorting a bounded number of rows.
    `derived_measures` are recomputed from the other measures after the shuffle to reduce its size.
    """
    df = df.selectExpr(*map(quote_identifier, (*keys, *measures))).dropna(
        subset=list(keys)
    )
    if "median" not in statistics or not measures:
        aggregates = [
            statistic(measure, name) for measure in measures for name in statistics
        ]
        return df.groupBy(*keys).agg(F.expr("count(*) AS n_rows"), *aggregates)

    spark = df.sparkSession
    observation = Observation()
    group_counts_df = (
        df.groupBy(*keys)
        .count()
        .observe(observation, F.expr("coalesce(sum(count), 0) AS n_rows"))
    )
    large_groups = Lookup.of(
        group_counts_df.filter(F.col("count") > Limits.of(spark).group_rows), keys
    )
    small_groups_df = large_groups.join(df, "anti") if large_groups.n_rows else df
    n_partitions = estimate_series_partitions(spark, observation.get["n_rows"])
    derived_measures = dict(derived_measures or {})
    # Repartition first: every row is shuffled anyway, and raw rows are smaller than partial lists.
    partitioned_df = (
        small_groups_df.drop(*derived_measures)
        .repartition(n_partitions, *keys)
        .withColumns(derived_measures)
    )
    summary_df = _aggregate_small_groups(partitioned_df, keys, measures, statistics)
    if large_groups.n_rows == 0:
        return summary_df
    return summary_df.unionByName(
        _aggregate_large_groups(
            large_groups.join(df, "semi"), keys, measures, statistics
        )
    )


def _aggregate_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    statistics: Sequence[str],
) -> DataFrame:
    array_exprs, sum_exprs, stat_exprs = [], [], []
    for i, measure in enumerate(measures):
        values_col, sum_col = f"_values_{i}", f"_sum_{i}"
        array_exprs.append(
            f"sort_array(array_compact(_rows.{quote_identifier(measure)})) AS {values_col}"
        )
        sum_exprs.append(
            f"aggregate({values_col}, 0D, (sum, x) -> sum + x) AS {sum_col}"
        )
        stat_exprs += [
            f"{_SORTED_ARRAY_STATISTICS[name].format(values=values_col, sum=sum_col)} AS {quote_identifier(f'{measure}_{name}')}"
            for name in statistics
        ]
    collect_expr = F.expr(
        f"collect_list(struct({', '.join(map(quote_identifier, measures))})) AS _rows"
    )
    return (
        df.groupBy(*keys)
        .agg(collect_expr)
        .selectExpr("*", *array_exprs)
        .selectExpr("*", *sum_exprs)
        .selectExpr(
            *map(quote_identifier, keys), "bigint(size(_rows)) AS n_rows", *stat_exprs
        )
    )


def _aggregate_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    statistics: Sequence[str],
) -> DataFrame:
    """Compute statistics from value counts, aggregated map-side and range-partitioned by value."""
    series_keys = [*keys, "measure_no"]
    exploded_values = F.posexplode(F.array(*map(quote_identifier, measures))).alias(
        "measure_no", "value"
    )
    value_counts_df = (
        df.select(*keys, exploded_values)
        .groupBy(*series_keys, "value")
        .agg(F.expr("count(*) AS n_rows"), F.expr("count(value) AS n"))
        .withColumn("amount", F.expr("coalesce(n * value, 0D)"))
    )
    pivot_cols = [
        F.expr(
            f"max(if(measure_no = {i}, {name}, NULL)) AS {quote_identifier(f'{measure}_{name}')}"
        )
        for i, measure in enumerate(measures)
        for name in statistics
    ]
    return (
        add_running_totals(value_counts_df, ["value"], ["n", "amount"], by=series_keys)
        .groupBy(*series_keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[F.expr(_VALUE_COUNT_STATISTICS[s]).alias(s) for s in statistics],
        )
        .groupBy(*keys)
        .agg(F.max("n_rows").alias("n_rows"), *pivot_cols)
    )
