"""Reusable operators: ordered first/last rows, merges, ranking, checks, graphs."""
