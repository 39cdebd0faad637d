"""Reports and audits built on the star schema and the marts.

Plain window functions run on data pre-aggregated to one row per key and day, month or time bucket,
so window partition size is bounded by the time range rather than by the key's row count.
"""
