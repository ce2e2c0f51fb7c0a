"""Structured Streaming jobs that incrementally update output tables as feed data arrives."""
