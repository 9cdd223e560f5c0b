"""Brokerage portfolio analytics on Spark: from broker feeds and price pages to daily valuations and reports."""

__version__ = "0.1.0"
