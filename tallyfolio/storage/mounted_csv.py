"""Write many small CSV files to a mounted file system directly from executor tasks.

On a mounted file system, Spark's writer spawns a process per file and folder to set permissions, then moves the
folders into place sequentially. With one folder per account, that overhead far exceeds the time spent writing rows.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_NAME = "part-00000.csv"

# Maximum CSV bytes that a task buffers per key. Keys with more data are streamed to Spark's writer.
_HELD_BYTES = 8 << 20


def write_single_file_keys(text: DataFrame, folder: str, header: bool) -> DataFrame:
    """Write each key that fits in a single file, and return the remaining keys' rows in their original order.

    ``text`` must have only string columns: the key, then the CSV fields. Each key's rows must be contiguous.
    Writes are lazy and run when the result is evaluated. Each file is written atomically, so tasks can safely be
    killed or retried.
    """
    remaining_df = text.mapInArrow(
        partial(_write_partition, folder, text.columns, header), text.schema
    )
    indexed_df = remaining_df.withColumn("_serial", monotonically_increasing_id())
    return indexed_df.sortWithinPartitions(text.columns[0], "_serial").drop("_serial")


def _write_partition(
    folder: str, columns: Sequence[str], header: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's single-file keys and yield the remaining rows.

    The first and last keys may span adjacent partitions, so they are always passed through.
    """
    header_line = f"{','.join(columns[1:])}\n".encode() if header else b""
    current_key = None
    passthrough = True
    buffered_batches = []
    content = bytearray()
    for index, (key, rows, lines) in enumerate(_iter_key_groups(batches)):
        if index and key != current_key:
            if not passthrough and not _overwrite_single_file(
                f"{folder}/{columns[0]}={current_key}", content
            ):
                yield from buffered_batches
            passthrough = False
            buffered_batches = []
            content = bytearray(header_line)
        current_key = key
        buffered_batches.append(rows)
        content += lines
        if passthrough := passthrough or len(content) > _HELD_BYTES:
            yield from buffered_batches
            buffered_batches, content = [], bytearray()
    yield from buffered_batches


def _iter_key_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str | None, pa.RecordBatch, bytes]]:
    """Yield the key, rows and CSV lines for each contiguous run of a key within a batch."""
    for batch in batches:
        key_runs = pc.run_end_encode(batch[0])
        lines = pc.binary_join_element_wise(
            *map(_quote_csv_fields, batch.columns[1:]), b","
        ).to_pylist()
        for key, (start, end) in zip(
            key_runs.values.to_pylist(), pairwise([0, *key_runs.run_ends.to_pylist()])
        ):
            yield key, batch[start:end], b"\n".join(lines[start:end]) + b"\n"


def _quote_csv_fields(values: pa.Array) -> pa.Array:
    values = values.cast(pa.binary()).fill_null(b"")
    needs_quotes = pc.match_substring_regex(values, '[",\r\n]')
    if not needs_quotes.true_count:
        return values
    quoted = pc.binary_join_element_wise(
        b'"', pc.replace_substring(values, '"', '""'), b'"', b""
    )
    return pc.if_else(needs_quotes, quoted, values)


def _overwrite_single_file(folder: str, content: bytes) -> bool:
    """Atomically overwrite a folder's single CSV file.

    Return ``False`` without writing if the folder has other files, which Spark's writer must replace.
    """
    os.makedirs(folder, exist_ok=True)
    if set(os.listdir(folder)) - {_FILE_NAME}:
        return False
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with open(temp_path, "wb") as file:
        file.write(content)
    os.replace(temp_path, f"{folder}/{_FILE_NAME}")
    return True
