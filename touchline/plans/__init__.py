"""Core jobs that clean each feed, compute squad values and publish the match tables."""
