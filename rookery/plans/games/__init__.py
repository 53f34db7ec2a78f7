"""Validation, cleaning and exploratory analysis of an export of chess games."""
