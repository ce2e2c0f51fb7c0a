"""Maintenance of team names, the only join key shared by the four feeds."""
