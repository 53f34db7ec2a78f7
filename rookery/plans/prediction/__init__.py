"""Game outcome prediction."""
