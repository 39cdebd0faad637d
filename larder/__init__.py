"""Larder: an incremental warehouse and payout engine for a food-delivery business, on PySpark."""

__version__ = "0.1.0"
