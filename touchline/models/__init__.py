"""Spark ML models, each evaluated on held-out data."""
