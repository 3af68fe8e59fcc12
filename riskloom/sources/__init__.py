"""Readers and writers for source tables, incoming CSV files, models, run artifacts and keyed tables."""
