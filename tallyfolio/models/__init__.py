"""Models trained on the trades and prices of all accounts. Results are deterministic for a given input."""
