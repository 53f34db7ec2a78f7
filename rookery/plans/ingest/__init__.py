"""Ingestion of CSV exports into typed game records."""
