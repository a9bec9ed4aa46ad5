"""Batch jobs. Each module defines DataFrame transforms and jobs that run them on a data folder."""
