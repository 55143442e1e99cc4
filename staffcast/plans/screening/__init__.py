"""Feature profiling, univariate models and review of the screening report."""
