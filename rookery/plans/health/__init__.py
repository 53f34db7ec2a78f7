"""Yearly health indicators per district."""
