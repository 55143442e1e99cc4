"""Operators on monthly time series in long format: keys, a period and a `value`.

A series has one row per calendar month, so window sizes are bounded regardless of entity size.
All operators partition by the same keys and share one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffcast.functions.numbers import EPSILON, zero_if_null
from staffcast.functions.periods import Calendar, month_index


def densify(
    sparse_df: DataFrame, keys: Sequence[str], period_col: str, calendar: Calendar
) -> DataFrame:
    """Return one row per entity and calendar month, with nulls for missing months.

    `sparse_df` must have at most one row per entity and month, and no months outside `calendar`.
    """
    value_cols = [
        column for column in sparse_df.columns if column not in (*keys, period_col)
    ]
    values_by_month = F.map_from_entries(
        F.collect_list(F.struct(period_col, F.struct(*value_cols)))
    )
    return (
        sparse_df.groupBy(*keys)
        .agg(values_by_month.alias("_by_month"))
        .select(*keys, "_by_month", F.explode(calendar.as_array()).alias(period_col))
        .select(
            *keys, period_col, F.try_element_at("_by_month", period_col).alias("_row")
        )
        .select(*keys, period_col, "_row.*")
    )


def shift(
    panel_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    offsets: Mapping[str, int],
) -> DataFrame:
    """Add a lead of `value_col` per month offset (a lag if negative); null outside the calendar."""
    month_window = Window.partitionBy(*keys).orderBy(period_col)
    return panel_df.withColumns(
        {
            name: F.lead(value_col, offset).over(month_window)
            for name, offset in offsets.items()
        }
    )


def fill_gaps(
    series_df: DataFrame, keys: Sequence[str], period_col: str, interpolate: bool = True
) -> DataFrame:
    """Fill nulls in `value` and add a `gap` column with each row's gap type.

    'inner' gaps are linearly interpolated by month, or forward-filled if `interpolate` is false to
    avoid look-ahead. 'trailing' gaps are forward-filled. 'leading' gaps and 'empty' series stay
    null.
    """
    month_window = Window.partitionBy(*keys).orderBy(period_col)
    neighbour_templates = {
        "_before": "lag({}) IGNORE NULLS",
        "_after": "lead({}) IGNORE NULLS",
    }
    neighbour_cols = {
        side + suffix: F.expr(template.format(column)).over(month_window)
        for side, template in neighbour_templates.items()
        for suffix, column in (("", "value"), ("_at", "_seen_at"))
    }
    interpolation_sql = (
        "_before + (_after - _before) * (_at - _before_at) / (_after_at - _before_at)"
    )
    gap_type_sql = """
        CASE WHEN value IS NOT NULL THEN NULL
             WHEN _before IS NULL THEN if(_after IS NULL, 'empty', 'leading')
             ELSE if(_after IS NULL, 'trailing', 'inner') END"""
    fill_sql = (
        f"coalesce(value, {interpolation_sql}, _before)"
        if interpolate
        else "coalesce(value, _before)"
    )
    month = month_index(F.col(period_col))
    return (
        series_df.withColumns(
            {"_at": month, "_seen_at": F.when(F.isnotnull("value"), month)}
        )
        .withColumns(neighbour_cols)
        .withColumns({"gap": F.expr(gap_type_sql), "value": F.expr(fill_sql)})
        .drop("_at", "_seen_at", *neighbour_cols)
    )


def trend_columns(window_sizes: Sequence[int]) -> list[str]:
    """Return the names of the columns added by `add_trends`, in order."""
    return [
        "total",
        *(
            f"mav_{k}{suffix}"
            for k in window_sizes
            for suffix in ("", "_vs_total", "_trend")
        ),
    ]


def add_trends(
    series_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    window_sizes: Sequence[int],
) -> DataFrame:
    """Add trend columns that compare moving averages of `value` with its cumulative mean.

    `total` is the cumulative mean and `mav_k` the k-month moving average; both ignore nulls and
    default to 0. `mav_k_vs_total` is their difference and `mav_k_trend` its sign. Differences
    within floating-point tolerance are treated as 0, so a constant series has no trend.
    """
    month_window = Window.partitionBy(*keys).orderBy(period_col)
    frame_starts = {
        "total": Window.unboundedPreceding,
        **{f"mav_{k}": 1 - k for k in window_sizes},
    }
    means = {
        name: zero_if_null(
            F.avg("value").over(month_window.rowsBetween(start, 0))
            if start
            else "value"
        )
        for name, start in frame_starts.items()
    }
    tolerance = f"{EPSILON} * greatest(1, abs(total))"
    differences = {
        f"mav_{k}_vs_total": F.expr(
            f"if(abs(mav_{k} - total) <= {tolerance}, 0, mav_{k} - total)"
        )
        for k in window_sizes
    }
    signs = {
        f"mav_{k}_trend": F.expr(f"try_cast(sign(mav_{k}_vs_total) AS int)")
        for k in window_sizes
    }
    trends_df = series_df.withColumns(means).withColumns(differences).withColumns(signs)
    return trends_df.select(*series_df.columns, *trend_columns(window_sizes))
