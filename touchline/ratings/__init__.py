"""Iterative ratings of teams and clubs."""
