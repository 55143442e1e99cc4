"""Panel analytics on Spark: which departments will ask for headcount, when, and why."""

__version__ = "0.1.0"
