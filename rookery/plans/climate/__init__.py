"""Temperature anomalies by year and by month."""
