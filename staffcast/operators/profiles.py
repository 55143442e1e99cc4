"""Exact and sketch-based profiling of feature distributions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffcast.functions.numbers import snap_to_zero
from staffcast.functions.sketches import (
    distinct_sketch,
    exact_count,
    quantile_sketch,
    sketch_quantiles,
)
from staffcast.functions.text import quote_identifier, string_literal
from staffcast.operators.blocks import BlockSample
from staffcast.operators.feature_set import FeatureSet
from staffcast.operators.records import Record, as_transposed_matrix
from staffcast.operators.tally import ALL_ROWS, FrequencyTable
from staffcast.operators.tree_merge import tree_aggregate
from staffcast.sources.tables import literal_table

PERCENTILES = {"p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

_MEDIAN_SKETCH_SIZE = 1024
"""Kept small because each group has its own sketch. Exact up to this size, then within 0.3%."""

# Minimum sample size and bias-corrected formula for each statistic, in terms of the sample size
# and the central moment sums m2 to m4.
_SHAPE_STATISTICS = {
    "stddev": (2, "sqrt(m2 / (size - 1))"),
    "skew": (3, "try_divide(size * sqrt(size - 1) * m3, (size - 2) * pow(m2, 1.5))"),
    "kurtosis": (
        4,
        "((size + 1) * size * try_divide(m4, m2 * m2) - 3 * (size - 1))"
        " * (size - 1) / ((size - 2) * (size - 3))",
    ),
}


def describe_classes(freq_table: FrequencyTable) -> DataFrame:
    """Compute exact counts, moments and percentiles per feature, label and class.

    Percentiles are linearly interpolated.
    """
    keys = ["feature", "label", "label_value"]
    double_cols = ["low", "high", "centre", "m2", "m3", "m4"]
    double_cols += [
        f"{name}_{side}" for name in PERCENTILES for side in ("below", "above")
    ]
    schema = "label_value int, n bigint, cardinality bigint, "
    schema += ", ".join(f"{name} double" for name in double_cols)

    # Each block's moments are computed about the block mean, then shifted to the group mean.
    group_window = Window.partitionBy(*keys)
    mean = F.expr("sum(n * centre)").over(group_window) / F.sum("n").over(group_window)
    agg_exprs = {
        "n": "sum(n)",
        "size": "double(sum(n))",
        "cardinality": "sum(cardinality)",
        "mean": "sum(n * centre) / sum(n)",
        "min": "min(low)",
        "max": "max(high)",
        "m2": "sum(m2 + n * d * d)",
        "m3": "sum(m3 + 3 * d * m2 + n * pow(d, 3))",
        "m4": "sum(m4 + 4 * d * m3 + 6 * d * d * m2 + n * pow(d, 4))",
    }
    for name, quantile in PERCENTILES.items():
        lower = f"max({name}_below)"
        upper = f"max({name}_above)"
        agg_exprs[name] = (
            f"{lower} + ({upper} - {lower}) * ({quantile}D * (sum(n) - 1) % 1)"
        )
    shape_cols = {
        name: F.expr(
            f"CASE WHEN n < {min_count} THEN NULL WHEN min = max THEN 0 ELSE {formula} END"
        )
        for name, (min_count, formula) in _SHAPE_STATISTICS.items()
    }
    statistics = ["mean", "stddev", "min", *PERCENTILES, "max", "kurtosis", "skew"]
    return (
        freq_table.map(_block_statistics, schema)
        .withColumn("d", F.col("centre") - mean)
        .groupBy(*keys)
        .agg(*[F.expr(f"{formula} AS {name}") for name, formula in agg_exprs.items()])
        .withColumns(shape_cols)
        .select(
            *keys,
            "n",
            "cardinality",
            *[snap_to_zero(F.col(s)).alias(s) for s in statistics],
        )
    )


def describe(freq_table: FrequencyTable) -> DataFrame:
    """Compute the `describe_classes` statistics over all rows for every feature."""
    overall_freqs = freq_table.for_labels(ALL_ROWS)
    return (
        overall_freqs.pairs()
        .join(describe_classes(overall_freqs), ["feature", "label"], "left")
        .drop("label", "label_value")
        .fillna(0, ["n", "cardinality"])
    )


def quantile_edges(freq_table: FrequencyTable, n_bins: int) -> list[np.ndarray]:
    """Return the edges of at most `n_bins` approximately equal-frequency bins for each feature.

    Rows with the same value are binned by their midrank, and each edge is the midpoint of the two
    adjacent values. No sampling is used, so the edges depend only on the data.
    """

    def compute_bin_ranges(sample: BlockSample) -> Iterator[Record]:
        counts = sample.counts[0]
        midranks = sample.before[0] + counts.cumsum() - counts / 2
        bin_ids, start_indices = np.unique(
            midranks * n_bins // sample.total[0], return_index=True
        )
        max_values = np.maximum.reduceat(sample.values, start_indices)
        for bin_id, low, high in zip(bin_ids, sample.values[start_indices], max_values):
            yield {"bin": int(bin_id), "low": low, "high": high}

    bins_df = (
        freq_table.for_labels(ALL_ROWS)
        .map(compute_bin_ranges, "bin int, low double, high double")
        .groupBy("feature", "bin")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    edges = dict.fromkeys(freq_table.features, np.empty(0))
    for feature, feature_bins in (
        bins_df.toArrow().to_pandas().sort_values("bin").groupby("feature")
    ):
        edges[feature] = (
            feature_bins["high"].to_numpy()[:-1] / 2
            + feature_bins["low"].to_numpy()[1:] / 2
        )
    return list(edges.values())


def describe_approximately(features: FeatureSet) -> DataFrame:
    """Compute exact counts plus sketch-based distinct counts and percentiles in one pass."""
    sketch_builders = {
        "n": exact_count,
        "distinct": distinct_sketch,
        "ranks": quantile_sketch,
    }
    indices = range(len(features.suffixes))
    sketches = {
        f"{kind}_{i}": build(f"values[{i}]")
        for i in indices
        for kind, build in sketch_builders.items()
    }
    summaries = _aggregate_per_suffix(
        features,
        n="n_{0}",
        cardinality="least(n_{0}, hll_sketch_estimate(distinct_{0}))",
        percentiles=sketch_quantiles("ranks_{0}", list(PERCENTILES.values())),
    )
    merged_df = tree_aggregate(features.frame, ["stem"], sketches)
    names_df = literal_table(
        merged_df.sparkSession, zip(features.names), "feature string"
    )
    percentiles = [f"percentiles[{i}] AS {name}" for i, name in enumerate(PERCENTILES)]
    return (
        names_df.join(
            _explode_features(merged_df.select("stem", summaries)), "feature", "left"
        )
        .selectExpr("feature", "n", "cardinality", *percentiles)
        .fillna(0, ["n", "cardinality"])
    )


def approximate_medians(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the exact count and a sketch-based median for every group and measure."""
    sketches = {
        f"_ranks_{i}": quantile_sketch(quote_identifier(measure), _MEDIAN_SKETCH_SIZE)
        for i, measure in enumerate(measures)
    }
    summaries = ", ".join(
        f"struct({string_literal(measure)} AS measure, kll_sketch_get_n_double({sketch}) AS n, "
        f"{sketch_quantiles(sketch, [0.5])}[0] AS median)"
        for measure, sketch in zip(measures, sketches)
    )
    merged_df = tree_aggregate(df, keys, sketches)
    return merged_df.select(*keys, F.expr(f"inline(array({summaries}))"))


def find_extremes(features: FeatureSet, keys: Sequence[str]) -> DataFrame:
    """Return each feature's minimum and maximum with their `keys`, breaking ties by lowest key."""
    keys_sql = ", ".join(map(quote_identifier, keys))
    min_max_agg = _aggregate_per_suffix(
        features,
        min=f"min(if(values[{{0}}] IS NULL, NULL, struct(values[{{0}}] + 0D AS value, {keys_sql})))",
        max=f"min(if(values[{{0}}] IS NULL, NULL, struct(0D - values[{{0}}] AS value, {keys_sql})))",
    )
    extremes_df = _explode_features(
        _select_candidate_extremes(features, keys).groupBy("stem").agg(min_max_agg)
    )
    return extremes_df.dropna(subset=["min"]).selectExpr(
        "feature",
        "min.value AS min_value",
        *[
            f"min.{quote_identifier(key)} AS {quote_identifier('min_' + key)}"
            for key in keys
        ],
        "0D - max.value AS max_value",
        *[
            f"max.{quote_identifier(key)} AS {quote_identifier('max_' + key)}"
            for key in keys
        ],
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Compute each column's null count, plus the table's row and column counts, in one pass."""
    counts = ", ".join(
        f"struct({string_literal(column)} AS column_name, count(*) AS n_rows, "
        f"{len(df.columns)} AS n_columns, count(*) - count({quote_identifier(column)}) AS n_null)"
        for column in df.columns
    )
    return df.selectExpr(f"array({counts}) AS counts").select(F.inline("counts"))


def _select_candidate_extremes(features: FeatureSet, keys: Sequence[str]) -> DataFrame:
    """Return the rows to aggregate, pre-filtering expanded rows to each batch's extremes."""
    if features.expansion is None:
        return features.frame
    source_df, expand, _ = features.expansion
    columns = [*keys, "stem", "values"]
    sort_keys = [(key, "ascending") for key in keys]

    def select_batch_extremes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_keys = sort_indices = None
        for batch in expand(batches):
            # Batches for consecutive stems share the same keys, so reuse the sort order.
            if cached_keys is None or not cached_keys.equals(batch.select(list(keys))):
                cached_keys = batch.select(list(keys))
                sort_indices = pc.sort_indices(
                    cached_keys, sort_keys, null_placement="at_start"
                )
            sorted_batch = batch.select(columns).take(sort_indices)
            yield sorted_batch.take(_find_extreme_rows(sorted_batch["values"]))

    return source_df.mapInArrow(
        select_batch_extremes,
        features.frame.select(*map(quote_identifier, columns)).schema,
    )


def _find_extreme_rows(arrays: pa.ListArray) -> np.ndarray:
    """Return the row indices of the first minimum and first maximum at each array position.

    NaN only counts if there are no other values, so each position's first non-null row is included.
    """
    values = as_transposed_matrix(arrays)
    valid_mask = (
        arrays.flatten()
        .is_valid()
        .to_numpy(zero_copy_only=False)
        .reshape(len(arrays), -1)
        .T
    )
    extreme_masks = [
        values == ufunc.reduce(values, axis=1, keepdims=True)
        for ufunc in (np.fmin, np.fmax)
    ]
    return np.unique([mask.argmax(axis=1) for mask in (*extreme_masks, valid_mask)])


def _aggregate_per_suffix(features: FeatureSet, **fields: str) -> Column:
    """Build `results`, one struct per suffix, from SQL templates where {0} is the suffix index.

    This aggregates the packed rows directly, so only the results need to be exploded.
    """
    structs = ", ".join(
        f"struct({string_literal(suffix)} AS suffix, "
        + ", ".join(f"{sql.format(i)} AS {name}" for name, sql in fields.items())
        + ")"
        for i, suffix in enumerate(features.suffixes)
    )
    return F.expr(f"array({structs}) AS results")


def _explode_features(per_stem_df: DataFrame) -> DataFrame:
    exploded_df = per_stem_df.select("stem", F.inline("results"))
    return exploded_df.withColumn("feature", F.concat("stem", "suffix"))


def _block_statistics(sample: BlockSample) -> Iterator[Record]:
    quantiles = np.array(list(PERCENTILES.values()))
    for label_value, all_counts in enumerate(sample.counts):
        is_present = all_counts > 0
        values = sample.values[is_present]
        counts = all_counts[is_present]
        if not len(values):
            continue
        cumulative_counts = counts.cumsum()
        n = cumulative_counts[-1]
        mean = values @ counts / n
        deviations = values - mean
        weighted_squares = counts * deviations * deviations
        record = {
            "label_value": label_value,
            "n": int(n),
            "cardinality": len(values),
            "low": values[0],
            "high": values[-1],
            "centre": mean,
            "m2": weighted_squares.sum(),
            "m3": weighted_squares @ deviations,
            "m4": weighted_squares @ (deviations * deviations),
        }
        # A percentile lies between two ranks, each of which is in exactly one block.
        positions = quantiles * (sample.total[label_value] - 1)
        for side, ranks in (
            ("below", np.floor(positions)),
            ("above", np.ceil(positions)),
        ):
            ranks = ranks - sample.before[label_value]
            for name, rank, i in zip(
                PERCENTILES, ranks, np.searchsorted(cumulative_counts, ranks, "right")
            ):
                if 0 <= rank < n:
                    record[f"{name}_{side}"] = values[i]
        yield record
