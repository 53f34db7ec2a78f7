"""Spark jobs that transform raw exports into validated tables, reports and statistics."""

__version__ = "0.1.0"
