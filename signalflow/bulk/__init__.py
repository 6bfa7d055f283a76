"""Typed bulk copy between CSV files and keyed tables."""
