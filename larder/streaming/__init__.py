"""Incremental table updates with Structured Streaming.

Corrections can arrive months late and must never be dropped, so no watermarks are used. Unbounded
state is stored in warehouse tables, and every micro-batch is an idempotent merge, which makes
Spark's at-least-once processing effectively exactly-once.
"""
