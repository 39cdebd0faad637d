"""Storage layer: Parquet tables, saved cursors and scratch space on shared storage."""
