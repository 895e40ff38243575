"""Spark-based reporting and chat agent log analytics for a chain of membership clubs."""

__version__ = "0.1.0"
