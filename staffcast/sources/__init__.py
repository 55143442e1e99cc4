"""Read input tables and write results, stage files and intermediate data."""
