"""Spark pipelines that turn four raw football feeds into reconciled tables and analytics."""

__version__ = "0.1.0"
