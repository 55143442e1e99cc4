"""Find combinations of capacity and patient inflow thresholds that predict requests."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.functions.numbers import safe_divide
from staffcast.functions.periods import add_months
from staffcast.plans.panel.features import build_filtered_panel
from staffcast.plans.panel.labels import add_lead_labels
from staffcast.plans.panel.panel import ROW_COUNT
from staffcast.sources.scratch import checkpoint
from staffcast.sources.tables import Inputs, literal_table
from staffcast.study import DEFAULT_STUDY, HORIZON_MONTHS, Study

# Monthly indicators that managers can interpret. Each is a base feature or a ratio of two.
CAPACITY_INDICATORS = {
    "clinical_fte": ("provider_clinical_fte_sum",),
    "slots_per_fte": ("slots_available_sum", "provider_clinical_fte_sum"),
    "slot_utilisation": ("completed_appts_sum", "slots_available_sum"),
}
INFLOW_INDICATORS = {
    "new_patients_per_fte": (
        "new_patient_appts_scheduled_sum",
        "provider_clinical_fte_sum",
    ),
    "days_waited": (
        "new_patient_appts_total_lag_sum",
        "new_patient_appts_scheduled_sum",
    ),
    "seen_in_14_days": (
        "new_patient_appts_14_days_sum",
        "new_patient_appts_scheduled_sum",
    ),
}
_INDICATORS = CAPACITY_INDICATORS | INFLOW_INDICATORS

_INDICATOR_GROUPS = ("capacity", "inflow")
_INDICATOR_PAIR_COLUMNS = ("capacity_indicator", "inflow_indicator")
_RULE_COLUMNS = [
    f"{group}_{suffix}"
    for group in _INDICATOR_GROUPS
    for suffix in ("indicator", "is", "threshold")
]


def request_threshold_discovery(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    n_bins: int = 10,
    min_share: float = 0.05,
) -> DataFrame:
    """Find the rule that best predicts a request for each capacity and inflow indicator pair.

    An example rule is "slot_utilisation above 0.8 and days_waited above 21". The outcome is a
    request within 90 days. A grid search over the indicators' quantiles runs on the months whose
    outcome was known before the holdout. Among rules covering at least `min_share` of those
    months, the one whose request rate has the highest z-score (`z`) is selected.

    `rate_30` to `rate_90` and `mean_days` measure how soon requests follow when the rule matches.
    `capacity_only_rate_90` and `inflow_only_rate_90` give the rate for each condition alone, and
    the `holdout_` columns show whether the rule generalises to later months.
    """
    monthly_indicators = checkpoint(_build_monthly_indicators(spark, data, study))
    rules = _compute_rule_metrics(
        _count_rule_outcomes(
            monthly_indicators,
            _compute_candidate_thresholds(monthly_indicators, n_bins),
        )
    )
    rank_order = [F.desc_nulls_last("z"), *_RULE_COLUMNS]
    return (
        rules.filter(F.col("share") >= min_share)
        .withColumn(
            "rank_no",
            F.row_number().over(
                Window.partitionBy(*_INDICATOR_PAIR_COLUMNS).orderBy(*rank_order)
            ),
        )
        .filter("rank_no = 1")
        # Only one rule per indicator pair remains, so an unpartitioned window is safe.
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*rank_order)))
    )


def _build_monthly_indicators(
    spark: SparkSession, data: Inputs, study: Study
) -> DataFrame:
    """Return the indicators, `days` to the next request and `holdout` flag per department-month.

    Only observed months with a complete follow-up period are included.
    """
    base_features = sorted({ROW_COUNT, *itertools.chain(*_INDICATORS.values())})
    indicators = [
        (safe_divide(*operands) if len(operands) == 2 else F.col(operands[0])).alias(
            name
        )
        for name, operands in _INDICATORS.items()
    ]
    days_sql = "CASE WHEN lead_30 = 1 THEN 30 WHEN lead_60 = 1 THEN 60 WHEN lead_90 = 1 THEN 90 END"
    is_holdout = F.col("post_pd") >= study.holdout_from
    is_train = F.col("post_pd") < add_months(study.holdout_from, -HORIZON_MONTHS[90])
    return (
        add_lead_labels(build_filtered_panel(spark, data, study, base_features))
        .dropna(subset=[ROW_COUNT, "lead_90"])
        .filter(is_holdout | is_train)
        .select(
            is_holdout.alias("holdout"), F.expr(days_sql).alias("days"), *indicators
        )
    )


def _compute_candidate_thresholds(
    monthly_indicators: DataFrame, n_bins: int
) -> dict[str, list[float]]:
    """Return each indicator's pre-holdout quantiles, rounded to three significant digits."""
    probabilities = [step / n_bins for step in range(1, n_bins)]
    quantiles = monthly_indicators.filter("NOT holdout").approxQuantile(
        list(_INDICATORS), probabilities, 1e-4
    )
    return {
        name: sorted({float(f"{value:.3g}") for value in values})
        for name, values in zip(_INDICATORS, quantiles)
    }


def _count_rule_outcomes(
    monthly_indicators: DataFrame, thresholds: dict[str, list[float]]
) -> DataFrame:
    """Count outcomes per rule by pre-aggregating months into a small grid and summing its cells."""

    def build_bin_columns(group: str, name: str) -> list[Column]:
        edges = F.lit(thresholds[name]).cast("array<double>")
        n_exceeded = F.size(F.filter(edges, lambda edge: F.col(name) > edge))
        bin_no = F.when(F.isnotnull(name), n_exceeded)
        return [F.lit(name).alias(f"{group}_indicator"), bin_no.alias(f"{group}_bin")]

    capacity_bins = [
        build_bin_columns("capacity", name) for name in CAPACITY_INDICATORS
    ]
    inflow_bins = [build_bin_columns("inflow", name) for name in INFLOW_INDICATORS]
    cells = [
        F.struct(*capacity, *inflow)
        for capacity in capacity_bins
        for inflow in inflow_bins
    ]
    grid = (
        monthly_indicators.select("holdout", "days", F.inline(F.array(*cells)))
        .dropna(subset=["capacity_bin", "inflow_bin"])
        .groupBy(
            "holdout", "days", *_INDICATOR_PAIR_COLUMNS, "capacity_bin", "inflow_bin"
        )
        .count()
    )

    # Map each bin to the condition it satisfies for each of its indicator's thresholds.
    conditions = [
        (name, bin_no, "above" if bin_no > i else "at most", threshold)
        for name, values in thresholds.items()
        for i, threshold in enumerate(values)
        for bin_no in range(len(values) + 1)
    ]
    for group in _INDICATOR_GROUPS:
        schema = (
            "{0}_indicator string, {0}_bin int, {0}_is string, {0}_threshold double"
        )
        condition_lookup = literal_table(
            monthly_indicators.sparkSession, conditions, schema.format(group)
        )
        grid = grid.join(condition_lookup, [f"{group}_indicator", f"{group}_bin"])

    count_predicates = {
        "n": "NOT holdout",
        "within_30": "NOT holdout AND days <= 30",
        "within_60": "NOT holdout AND days <= 60",
        "within_90": "NOT holdout AND days <= 90",
        "holdout_n": "holdout",
        "holdout_within_90": "holdout AND days <= 90",
    }
    return grid.groupBy(*_RULE_COLUMNS).agg(
        *[
            F.expr(f"sum(if({predicate}, count, 0)) AS {name}")
            for name, predicate in count_predicates.items()
        ],
        F.expr("sum(if(holdout, 0, count * days)) AS summed_days"),
    )


def _compute_rule_metrics(rules: DataFrame) -> DataFrame:
    def pooled_sum(column: str, *extra_keys: str) -> Column:
        """Sum over a threshold pair's four rules, optionally partitioned by `extra_keys`.

        The four rules are mutually exclusive and together cover all months.
        """
        quadrant_window = Window.partitionBy(
            *_INDICATOR_PAIR_COLUMNS,
            "capacity_threshold",
            "inflow_threshold",
            *extra_keys,
        )
        return F.sum(column).over(quadrant_window)

    def pooled_rate(prefix: str, *extra_keys: str) -> Column:
        return F.try_divide(
            pooled_sum(f"{prefix}within_90", *extra_keys),
            pooled_sum(f"{prefix}n", *extra_keys),
        )

    standard_error = F.expr("sqrt(try_divide(base_rate_90 * (1 - base_rate_90), n))")
    return rules.select(
        *_RULE_COLUMNS,
        "n",
        F.try_divide("n", pooled_sum("n")).alias("share"),
        *[
            safe_divide(f"within_{days}", "n").alias(f"rate_{days}")
            for days in HORIZON_MONTHS
        ],
        safe_divide("summed_days", "within_90").alias("mean_days"),
        pooled_rate("").alias("base_rate_90"),
        pooled_rate("", "capacity_is").alias("capacity_only_rate_90"),
        pooled_rate("", "inflow_is").alias("inflow_only_rate_90"),
        "holdout_n",
        safe_divide("holdout_within_90", "holdout_n").alias("holdout_rate_90"),
        pooled_rate("holdout_").alias("holdout_base_rate_90"),
    ).withColumns(
        {
            "lift": safe_divide("rate_90", "base_rate_90"),
            "holdout_lift": safe_divide("holdout_rate_90", "holdout_base_rate_90"),
            "z": F.try_divide(F.expr("rate_90 - base_rate_90"), standard_error),
        }
    )
