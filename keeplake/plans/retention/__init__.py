"""Churn scoring, and the jobs that explain, replay and evaluate it."""
