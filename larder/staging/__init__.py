"""Staging layer: raw source rows, ingested incrementally using cursors."""
