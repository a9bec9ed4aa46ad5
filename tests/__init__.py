"""Tests for the keeplake library."""
