"""Incremental jobs that merge a delivery into stored tables instead of rebuilding them."""
