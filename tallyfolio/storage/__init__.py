"""Sinks for ledgers, price histories, valuations and intermediate results."""
