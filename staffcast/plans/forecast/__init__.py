"""Department-level headcount request forecasts, drivers and lead times."""
