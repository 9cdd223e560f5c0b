"""Input table readers and parsers for collected JSON responses, HTML pages and CSV directories."""
