"""DuckDB equivalents of the queries that can be fully expressed in SQL. They read from a view named ``documents``."""

from pathlib import Path

QUALITY_VERDICTS = (
    Path(__file__).with_name("quality_verdicts.sql").read_text(encoding="utf-8")
)
DEDUPLICATED_LINES = (
    Path(__file__).with_name("deduplicated_lines.sql").read_text(encoding="utf-8")
)
