"""Column expressions that split CSV text into records and fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from tallyfolio.functions.columns import ColumnOrName, to_column

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
_RECORD = rf"\G\uFEFF?({_FIELD}(?:,{_FIELD})*+)\r?(?:\n|\z)"


def split_csv_records(content: ColumnOrName) -> Column:
    """Split CSV text with LF or CRLF line endings into non-empty records. Quoted line breaks don't end a record."""
    return array_remove(regexp_extract_all(content, lit(_RECORD), 1), "")


def csv_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into fields and unquote them."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(
        to_column(record).contains('"'), transform(raw_fields, _unquote)
    ).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(
        field.rlike(rf"^{_QUOTED}\z"), replace(inner, lit('""'), lit('"'))
    ).otherwise(field)
