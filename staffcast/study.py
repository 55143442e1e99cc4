"""Shared column names and configuration for the hiring study."""

from __future__ import annotations

from dataclasses import dataclass

from staffcast.functions.periods import Calendar

KEYS = ("dept", "post_pd")

# Horizons are named in days but measured in whole months.
HORIZON_MONTHS = {30: 1, 60: 2, 90: 3}
PAST_LABELS = {days: f"target_{days}" for days in HORIZON_MONTHS}
LEAD_LABELS = {days: f"lead_{days}" for days in HORIZON_MONTHS}
LABELS = ("target", *PAST_LABELS.values())


@dataclass(frozen=True)
class Study:
    """Month ranges (as YYYYMM), window lengths and exclusions shared by all jobs in a study."""

    first_month: int = 201701
    last_month: int = 201910
    """Last month of the panel: the latest month with complete productivity data."""
    last_training_month: int = 201912
    """Last month of the training table: the latest month with complete request data."""
    holdout_from: int = 201901
    """First holdout month. Jobs that use a time-based split train on earlier months."""
    windows: tuple[int, ...] = (1, 2, 3, 5)
    """Moving average window lengths, in months."""
    excluded_departments: tuple[str, ...] = ()
    """Departments to exclude from features, in addition to those excluded by `department_lists`."""
    further_predictors: tuple[str, ...] = ()
    """Cleaned productivity columns that classifiers use on top of the twelve default predictors."""
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not self.windows
            or min(self.windows) < 1
            or len(set(self.windows)) < len(self.windows)
        ):
            raise ValueError(
                f"windows must be distinct positive lengths, not {self.windows}"
            )

    @property
    def calendar(self) -> Calendar:
        return Calendar(self.first_month, self.last_month)

    @property
    def training_calendar(self) -> Calendar:
        return Calendar(self.first_month, self.last_training_month)


DEFAULT_STUDY = Study()
