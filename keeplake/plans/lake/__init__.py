"""Maintenance, history and data quality jobs for the append-only lake tables."""
