"""Loading, profiling, inserts and data simulation for the shop's source tables."""
