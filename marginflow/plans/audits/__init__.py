"""Input data quality checks and reconciliations of allocated amounts to source totals."""
