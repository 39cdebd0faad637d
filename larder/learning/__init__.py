"""Models trained on the star schema.

Per-customer, per-restaurant and per-courier parameters are stored in tables and joined, never
collected to the driver, so the models scale with the data.
"""
