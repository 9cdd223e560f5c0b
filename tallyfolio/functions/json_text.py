"""Strict JSON parsing for string columns, with the same behavior at any document size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tallyfolio.functions.columns import ColumnOrName, to_column, evaluate_once

_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_JSON_OPTIONS,
}

# Captures the contents of a string, or a number. Assumes valid JSON.
_SCALAR_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|([-\d][-+.\deE]*+)'
_SCALAR_PREFIX = "_"

# Typical suffix of a complete response. Only the last bytes are searched, because trimming a string uses eight times
# its size in memory.
_USUAL_END, _END_BYTES = r"\}\]?[ \t\r\n]*\z", 64


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Parse ``text`` using a schema of structs, arrays and strings, or return null unless all of it is valid JSON.

    A value that doesn't match the schema becomes null without affecting its siblings. Numbers parsed into string
    fields keep their original text, so callers declare numbers as strings and accept them quoted or unquoted. For
    duplicate keys, the last value wins.

    Plain ``from_json`` converts numbers through a double and drops an entire array if one element mismatches. To
    avoid this, every number and string is first rewritten as a prefixed string, which distinguishes it from the raw
    JSON of an object. Arrays are split into raw JSON elements, and each element is parsed separately.
    """
    return _read(_prefix_scalars(text), DataType.fromDDL(schema))


def parse_first_entry(text: ColumnOrName, schema: str) -> Column:
    """Like ``parse_json``, for the first entry of a top-level array. Other entries are validated but not decoded."""
    return _read(
        get(from_json(_prefix_scalars(text), "array<string>", _STRICT_JSON_OPTIONS), 0),
        DataType.fromDDL(schema),
    )


def split_json_array(text: ColumnOrName, path: Sequence[str]) -> Column:
    """Split the array at key ``path`` into strings for ``parse_entry``. This is the first phase of ``parse_json``."""
    return _get_array_at_path(
        _prefix_scalars(text), [_SCALAR_PREFIX + name for name in path]
    )


def parse_entry(entry: ColumnOrName, schema: str) -> Column:
    """Parse one entry from ``split_json_array``. This second phase of ``parse_json`` can run in a different task."""
    return _read(to_column(entry), DataType.fromDDL(schema))


def is_json(text: ColumnOrName) -> Column:
    """Return whether ``text`` is exactly one valid JSON document, without materializing it.

    ``from_json`` ignores trailing garbage, so the text is wrapped and followed by a sentinel that garbage can't
    imitate: the text's own hash. Only a single JSON value is valid both as an object value and inside an array.
    """
    sentinel = xxhash64(text)

    def reaches_sentinel(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit(prefix),
            text,
            lit(f'{suffix},"end":'),
            sentinel.cast("string"),
            lit("}"),
        )
        return from_json(wrapped, "end long", _STRICT_JSON_OPTIONS)["end"].eqNullSafe(
            sentinel
        )

    return reaches_sentinel('{"skipped":', "") & reaches_sentinel('{"skipped":[', "]")


def has_json_array(text: ColumnOrName, path: Sequence[str]) -> Column:
    """Return whether ``split_json_array`` would find an array. Several times faster, as it skips rewriting scalars."""
    return _get_array_at_path(to_column(text), path).isNotNull() & is_json(text)


def may_have_list(text: ColumnOrName) -> Column:
    """Cheaply rule out most failed responses. Only the few texts without the usual response suffix are parsed."""
    suffix = substring(to_column(text).cast("binary"), -_END_BYTES, _END_BYTES).cast(
        "string"
    )
    return to_column(text).contains("]") & (suffix.rlike(_USUAL_END) | is_json(text))


def _prefix_scalars(text: ColumnOrName) -> Column:
    return when(
        is_json(text), regexp_replace(text, _SCALAR_PATTERN, f'"{_SCALAR_PREFIX}$1$2"')
    )


def _get_array_at_path(document: Column, path: Sequence[str]) -> Column:
    schema = reduce(
        lambda inner, name: StructType().add(name, inner),
        reversed(path),
        ArrayType(StringType()),
    )
    return reduce(
        lambda outer, name: outer[name],
        path,
        from_json(document, schema, _STRICT_JSON_OPTIONS),
    )


def _read(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return _restore_scalars(text, data_type)
    return evaluate_once(
        from_json(text, _shallow_schema(data_type), _STRICT_JSON_OPTIONS),
        lambda parsed: _restore_scalars(parsed, data_type),
    )


def _shallow_schema(data_type: DataType) -> DataType:
    """Return the schema with prefixed field names and its outermost arrays replaced by arrays of raw JSON strings."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    _SCALAR_PREFIX + field.name, _shallow_schema(field.dataType)
                )
                for field in data_type
            ]
        )
    return ArrayType(StringType()) if isinstance(data_type, ArrayType) else data_type


def _restore_scalars(parsed: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _restore_scalars(parsed[_SCALAR_PREFIX + field.name], field.dataType).alias(
                field.name
            )
            for field in data_type
        ]
        return when(parsed.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(parsed, lambda entry: _read(entry, data_type.elementType))
    return when(parsed.startswith(_SCALAR_PREFIX), substr(parsed, lit(2))).when(
        parsed.isin("true", "false"), parsed
    )
