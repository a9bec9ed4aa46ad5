"""Idempotent DataFrame sinks that tolerate replayed or interrupted writes."""
