"""Batch jobs over the stored change log."""
