"""End-to-end warehouse runs and incremental load planning."""
