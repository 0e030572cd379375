"""Spark ML models trained on data before a cutoff and evaluated on data after it."""
