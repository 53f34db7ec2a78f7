"""Test data builders, naive reference implementations and assertion helpers."""
