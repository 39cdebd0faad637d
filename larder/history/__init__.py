"""Change tracking: current-state tables maintained by upserts, and SCD Type 2 history tables."""
