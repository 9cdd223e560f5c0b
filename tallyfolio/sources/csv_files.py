"""Read CSV files with differing headers, matching columns by name.

Spark's CSV reader binds columns by position and uses one header for all files. Here each file's header is resolved to
the positions of the requested columns, which are attached to its records, so one scan handles any number of layouts.

Both readers return one row per record after the header: its ``file``, its 1-based ``record_number``, the raw
``record``, and a string column for each of ``headers``, null where the field is missing or empty. An unclosed quote
is treated as literal text, so the lines after it remain separate records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    floor,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from tallyfolio.functions.columns import with_expensive_columns
from tallyfolio.functions.csv_text import csv_fields, split_csv_records
from tallyfolio.operators.joins import lookup_join, repartition_for_fanout
from tallyfolio.storage.csv_store import read_csv
from tallyfolio.storage.files import as_pattern, count_matches, get_path_depth
from tallyfolio.storage.scratch import materialize

# Splitting an archived file into records is cheap but parsing them is not, so chunks are distributed across tasks.
_RECORDS_PER_CHUNK = 10_000

# The corrupt record column captures the raw text of every record that doesn't match this placeholder schema.
_RAW_RECORD_OPTIONS = {
    "schema": "only_field boolean, written string",
    "columnNameOfCorruptRecord": "written",
}


def read_csv_files(
    spark: SparkSession,
    folder: str,
    suffix: str,
    headers: Mapping[str, str],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Read records from ``folder/NAME<suffix>`` files. With ``names``, only those files are listed and all must exist.

    Spark's CSV reader streams each file and finds record boundaries, respecting quoted line breaks, so no file is
    loaded as a single value. The records are materialized so that a large file is parsed by one task per block.
    """
    depth = suffix.count("/") + 1
    root = as_pattern(folder)
    paths = (
        [root]
        if names is None
        else [f"{root}/{as_pattern(name)}{suffix}" for name in names]
    )
    # Spark skips folders starting with "_" or "." unless their files are passed explicitly.
    if (
        names is None
        and depth > 1
        and count_matches(spark, folder, hidden_glob := f"[_.]*{suffix}")
    ):
        paths.append(f"{root}/{hidden_glob}")
    listing_options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*{suffix}".split("/")[-1],
    }
    uri = col("_metadata.file_path")
    # Filtering on the path alone lets Spark prune the other files without opening them.
    raw_df = read_csv(spark, paths, **_RAW_RECORD_OPTIONS, **listing_options)
    raw_df = raw_df.filter(
        uri.rlike(
            rf"^[^/]*(//[^/]*)?(/[^/]+){{{get_path_depth(spark, folder) + depth}}}\z"
        )
    )
    # A plus sign in a URI is literal, so escape it to keep it from being decoded as a space.
    relative_path = url_decode(
        replace(substring_index(uri, "/", -depth), lit("+"), lit("%2B"))
    )
    records = raw_df.select(
        relative_path.alias("file"), _record().alias("record")
    ).filter(col("record").isNotNull())
    # Each file is read by a single task, so its records get consecutive IDs. Materializing keeps those IDs stable.
    records = materialize(
        records.withColumn("serial", monotonically_increasing_id()), "records"
    )

    header = get(split_csv_records(min_by("record", "serial")), 0).alias("header")
    layouts = records.groupBy("file").agg(F.min("serial").alias("first"), header)
    lines = lookup_join(records, _with_column_positions(layouts, headers), ["file"])
    lines = lines.select(
        "file",
        "places",
        "serial",
        "first",
        posexplode(_recover_records()).alias("place", "record"),
    )
    record_number = col("serial") - col("first") + col("place")
    # A null-safe filter preserves the outer join, so Spark never broadcasts the records to the few tasks with layouts.
    lines = lines.filter(~record_number.eqNullSafe(0)).withColumn(
        "record_number", record_number.try_cast("int")
    )
    return _with_parsed_fields(lines.drop("serial", "first", "place"), headers)


def parse_archived_files(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse records from a table of ``file`` and ``content`` rows, the preferred format for millions of small files."""
    files = with_expensive_columns(
        files, {"records": split_csv_records("content")}
    ).drop("content")
    files = _with_column_positions(
        files.withColumn("header", get("records", 0)), headers
    )
    lines = files.select(
        "*", posexplode("records").alias("record_number", "record")
    ).drop("records")
    chunk_id = floor(col("record_number") / _RECORDS_PER_CHUNK)
    return _with_parsed_fields(
        repartition_for_fanout(
            lines.filter(col("record_number") > 0), "file", chunk_id
        ),
        headers,
    )


def _record() -> Column:
    """Return the raw record text, reconstructed if it is a single boolean or empty field. Blank lines become null."""
    record = coalesce("written", col("only_field").cast("string"), lit('""'))
    return when(~record.isin("", "\r"), record)


def _recover_records() -> Column:
    """Split records merged by the reader, which treats the rest of a file as one record after an unclosed quote."""
    return when(col("record").contains("\n"), split_csv_records("record")).otherwise(
        array("record")
    )


def _with_column_positions(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    files = with_expensive_columns(files, {"header": csv_fields("header")})
    positions = [
        (array_position("header", header) - 1).cast("int").alias(name)
        for name, header in headers.items()
    ]
    return files.withColumn("places", struct(*positions)).drop("header")


def _with_parsed_fields(lines: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    lines = with_expensive_columns(lines, {"fields": csv_fields("record")})
    fields = {
        name: nullif(get("fields", col("places")[name]), lit("")) for name in headers
    }
    return lines.withColumns(fields).drop("places", "fields")
