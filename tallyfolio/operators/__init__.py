"""Operators: DataFrame transformations that process any number of accounts at once."""
