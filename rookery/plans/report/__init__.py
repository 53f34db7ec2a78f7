"""Reporting across all inputs: data profiles and the full exploration report."""
