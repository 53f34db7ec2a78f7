"""Readers and writers for input data, CSV files, versioned tables and tables with constraints."""
