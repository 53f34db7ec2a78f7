"""Structured Streaming pipelines for incoming CSV exports and the live game feed."""
