"""Reports on customers, revenue and cancellations from the source tables."""
