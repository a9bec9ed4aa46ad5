"""Batch and streaming sources for tables and CDC messages."""
