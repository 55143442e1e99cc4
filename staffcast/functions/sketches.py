"""SQL expressions for mergeable sketches, whose size does not grow with the group size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

_KLL_SKETCH_SIZE = 4096
"""Gives a rank error below 0.1% with 99% confidence. Quantiles are exact for small inputs."""
_DISTINCT_SKETCH_BITS = 14
"""Gives approximate distinct counts a standard error of 0.8%."""


class MergeableAggregate(NamedTuple):
    build: str
    """SQL that aggregates input rows into a partial result."""
    merge: str
    """SQL that merges partial results, with {0} as the placeholder for their column."""


def exact_count(value: str) -> MergeableAggregate:
    return MergeableAggregate(f"count({value})", "sum({0})")


def quantile_sketch(value: str, items: int = _KLL_SKETCH_SIZE) -> MergeableAggregate:
    """Build a KLL sketch, which ingests values several times faster than `percentile_approx`."""
    merge_sql = f"kll_merge_agg_double({{0}}, {items})"
    return MergeableAggregate(f"kll_sketch_agg_double({value}, {items})", merge_sql)


def distinct_sketch(value: str) -> MergeableAggregate:
    """Build a HyperLogLog sketch of non-null doubles, treating 0.0 and -0.0 as the same value."""
    hash_sql = f"if({value} IS NULL, NULL, xxhash64({value} + 0D))"
    return MergeableAggregate(
        f"hll_sketch_agg({hash_sql}, {_DISTINCT_SKETCH_BITS})", "hll_union_agg({0})"
    )


def sketch_quantiles(sketch: str, probabilities: Sequence[float]) -> str:
    """Return SQL for an array with one observed value per quantile; null for an empty sketch."""
    ranks = ", ".join(f"{probability!r}D" for probability in probabilities)
    quantiles_sql = f"kll_sketch_get_quantile_double({sketch}, array({ranks}))"
    return f"if(kll_sketch_get_n_double({sketch}) = 0, NULL, {quantiles_sql})"
