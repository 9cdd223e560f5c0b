"""File system utilities for any storage accessible through the session's Hadoop configuration."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

_SUCCESS = "_SUCCESS"
_MAX_CONCURRENT_REQUESTS = 16


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local POSIX path for ``path``, or ``None`` if it must be accessed through Hadoop."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" and os.name == "posix" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def filter_existing_paths(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``paths`` that exist, without listing folders. All must be on the same file system."""
    if not paths:
        return {}
    parent = os.path.commonprefix(list(paths.values())).rpartition("/")[0]
    if (
        parent
        and not parent.rstrip("/").endswith(":")
        and (local_parent := mounted_path(spark, parent))
    ):
        return {
            name: path
            for name, path in paths.items()
            if os.path.exists(local_parent + path[len(parent) :])
        }
    (file_system, _), to_hadoop_path = (
        _resolve_hadoop_path(spark, next(iter(paths.values()))),
        spark._jvm.org.apache.hadoop.fs.Path,
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return dict(
            compress(
                paths.items(),
                pool.map(file_system.exists, map(to_hadoop_path, paths.values())),
            )
        )


def as_pattern(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[*?{}\[\]\\]", r"\\\g<0>", path)


def count_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries of ``folder`` that match a glob. This lists the folder, so use it only in full-scan jobs."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{as_pattern(folder)}/{pattern}"
    )
    return len(file_system.globStatus(hadoop_path) or ())


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of ``rows`` without copying what may be millions of paths into Python."""
    return len(rows._jdf.inputFiles())


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raise ``FileExistsError`` if the path exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a ``_SUCCESS`` marker, meaning that its write finished."""
    return exists(spark, f"{folder}/{_SUCCESS}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Add a ``_SUCCESS`` marker to record that ``folder`` is fully written."""
    write_text(spark, f"{folder}/{_SUCCESS}", "")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a single small text file at exactly ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the content of a small text file, or ``None`` if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of all files under ``paths``, without reading them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
        .drop("content")
    )


def fingerprint(spark: SparkSession, paths: Sequence[str], *settings: object) -> str:
    """Return a short hash of the ``list_data_files`` metadata and the ``settings``, for change detection."""
    files_checksum = checksum(list_data_files(spark, paths)) if paths else None
    return hashlib.sha256(repr([files_checksum, *settings]).encode()).hexdigest()[:12]


def checksum(rows: DataFrame) -> int:
    """Return an order-independent checksum of ``rows``."""
    return int(rows.agg(rows_checksum(rows.columns)).first()[0] or 0)


def rows_checksum(columns: Sequence[str]) -> Column:
    """Build an aggregate for a group's ``checksum``. Null flags are hashed too, since ``xxhash64`` skips nulls."""
    values = [col(f"`{name}`") for name in columns]
    return F.sum(
        xxhash64(*values, *[value.isNull() for value in values]).cast("decimal(20,0)")
    )


def write_table(
    rows: DataFrame, path: str, *partition_columns: str, compression: str | None = None
) -> None:
    """Overwrite the Parquet table at ``path``. ``is_complete`` is true only once all its files are committed."""
    writer = rows.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(
        path, partitionBy=list(partition_columns) or None, compression=compression
    )


def read_table(spark: SparkSession, schema: StructType | str, *paths: str) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(*paths)


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    write_table(rows, path)
    return read_table(rows.sparkSession, rows.schema, path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_column: str
) -> DataFrame:
    """Overwrite only the Parquet partitions present in ``rows``, and return the full table.

    Rebalancing evens out file sizes: small partitions are written by one task, and large ones by many.
    """
    writer = (
        rows.hint("rebalance", partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(partition_column).parquet(path)
    return read_table(rows.sparkSession, rows.schema, path).select(*rows.columns)
