"""Registry of all jobs. Each takes a session and its input tables, and returns a DataFrame."""

from staffcast.plans.classifier.custom import train_from_named_tables
from staffcast.plans.classifier.evaluation import (
    approx_roc_curve,
    classification_metrics,
    measure_auc,
    provider_measure_trees,
    roc_curve,
)
from staffcast.plans.classifier.training import (
    fill_provider_defaults,
    train_test_split,
    training_rows_sorted,
    training_table,
)
from staffcast.plans.classifier.variables import (
    assemble_recommended,
    treat_apply,
    treat_cross_frame,
    treat_indicators,
    treat_level_codes,
    treat_numeric,
    treat_score_frame,
)
from staffcast.plans.forecast.explanations import (
    capacity_versus_inflow,
    months_to_request,
    request_drivers,
    request_rate_by_trend,
)
from staffcast.plans.forecast.requests import (
    baseline_forecast_metrics,
    forecast_backtest,
    forecast_hit_rates,
    forecast_reasons,
    forecast_requests,
)
from staffcast.plans.forecast.thresholds import request_threshold_discovery
from staffcast.plans.intake.coverage import month_calendar
from staffcast.plans.intake.productivity import (
    category_value_counts,
    clean_productivity,
    counter_parse_audit,
    productivity_csv_round_trip,
)
from staffcast.plans.intake.registry import (
    enrich_providers,
    registry_pull_status,
    registry_taxonomies,
    valid_ids,
)
from staffcast.plans.intake.registry_cache import (
    registry_cache_import,
    registry_cache_upsert,
)
from staffcast.plans.intake.requests import daily_request_counts, request_labels
from staffcast.plans.panel.features import (
    engineer_features,
    features_long,
    interpolate_panel,
    provider_trend_features,
    staffing_trend,
)
from staffcast.plans.panel.labels import (
    forecast_labels,
    horizon_labels,
    panel_departments,
)
from staffcast.plans.panel.panel import (
    build_panel,
    department_flag_rates,
    department_rollup,
)
from staffcast.plans.screening.profiles import (
    approx_feature_profile,
    approx_measure_profile,
    approx_rollup_medians,
    class_histograms,
    feature_class_summary,
    feature_extremes,
    feature_profile,
    measure_profile,
    shared_bin_histograms,
)
from staffcast.plans.screening.redundancy import prune_redundant_features
from staffcast.streaming.jobs import (
    stream_clean_productivity,
    stream_department_rollup,
    stream_registry_upsert,
    stream_request_labels,
    stream_scoring,
    stream_staffing_trend,
)

__all__ = [
    "request_labels",
    "daily_request_counts",
    "month_calendar",
    "clean_productivity",
    "productivity_csv_round_trip",
    "category_value_counts",
    "counter_parse_audit",
    "valid_ids",
    "registry_pull_status",
    "registry_taxonomies",
    "enrich_providers",
    "registry_cache_import",
    "registry_cache_upsert",
    "panel_departments",
    "horizon_labels",
    "forecast_labels",
    "department_rollup",
    "department_flag_rates",
    "build_panel",
    "features_long",
    "interpolate_panel",
    "engineer_features",
    "staffing_trend",
    "provider_trend_features",
    "feature_profile",
    "measure_profile",
    "feature_extremes",
    "feature_class_summary",
    "class_histograms",
    "shared_bin_histograms",
    "approx_measure_profile",
    "approx_feature_profile",
    "approx_rollup_medians",
    "prune_redundant_features",
    "training_table",
    "fill_provider_defaults",
    "training_rows_sorted",
    "train_test_split",
    "treat_numeric",
    "treat_indicators",
    "treat_level_codes",
    "treat_cross_frame",
    "treat_score_frame",
    "treat_apply",
    "assemble_recommended",
    "train_from_named_tables",
    "roc_curve",
    "approx_roc_curve",
    "measure_auc",
    "classification_metrics",
    "provider_measure_trees",
    "forecast_requests",
    "forecast_reasons",
    "forecast_backtest",
    "forecast_hit_rates",
    "baseline_forecast_metrics",
    "request_drivers",
    "capacity_versus_inflow",
    "request_rate_by_trend",
    "months_to_request",
    "request_threshold_discovery",
    "stream_request_labels",
    "stream_clean_productivity",
    "stream_department_rollup",
    "stream_registry_upsert",
    "stream_staffing_trend",
    "stream_scoring",
]
