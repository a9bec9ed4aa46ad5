"""Models trained on the shop's historical data as an alternative to rule-based heuristics."""
