"""Data sources: feed tables, landed JSON and CSV files, and their declared schemas."""
