"""Data profiling and quality checks for the staging tables, run before modeling."""
