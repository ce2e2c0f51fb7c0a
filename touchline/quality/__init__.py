"""Data quality checks for individual feeds and cross-feed reconciliation."""
