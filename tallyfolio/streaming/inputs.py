"""Streaming sources for the input tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyfolio.schemas import INPUT_TABLES
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.files import list_data_files
from tallyfolio.storage.scratch import create_scratch_folder

# Maximum total file size per micro-batch, regardless of the backlog. A batch always includes at least one file.
MAX_BYTES_PER_BATCH = 8 << 30


def read_folder_stream(
    spark: SparkSession,
    table_name: str,
    folder: str,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of ``table_name``."""
    return (
        spark.readStream.schema(INPUT_TABLES[table_name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def replay(
    tables: Tables, table_name: str, batch_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Replay a stored table as a stream of two or more size-bounded micro-batches, for a backfill.

    A multi-file table is streamed in place. A single-file table is first split into two files in a scratch folder.
    """

    def get_file_stats(folder: str) -> tuple[int, int, int]:
        return (
            list_data_files(tables.spark, [folder])
            .agg(count("*"), F.sum("length"), F.max("length"))
            .fillna(0)
            .first()
        )

    df, folder = tables[table_name], tables.path(table_name)
    file_count, total_bytes, max_file_bytes = get_file_stats(folder)
    if file_count < 2:
        folder = f"{create_scratch_folder(tables.spark, 'replay')}/{table_name}"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / 2)).parquet(folder)
        file_count, total_bytes, max_file_bytes = get_file_stats(folder)
    approx_half_bytes = min((total_bytes + max_file_bytes) // 2, total_bytes - 1)
    return read_folder_stream(
        tables.spark, table_name, folder, min(approx_half_bytes, batch_bytes)
    )
