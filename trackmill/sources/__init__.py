"""Readers and writers for input tables, delivered CSV files, CSV exports and published tables."""
