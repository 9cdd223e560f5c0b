"""CSV stores partitioned by account or security, for users and tools that don't read Parquet."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_replace,
    sha2,
    spark_partition_id,
    split_part,
    when,
)
from pyspark.sql.types import StringType, StructType

from tallyfolio import schemas
from tallyfolio.session import default_settings, get_shuffle_partitions
from tallyfolio.storage.files import (
    as_pattern,
    count_matches,
    list_data_files,
    filter_existing_paths,
    mounted_path,
)
from tallyfolio.storage.mounted_csv import write_single_file_keys
from tallyfolio.storage.scratch import materialize

# These options preserve commas, quotes, line breaks and surrounding whitespace in a round trip.
CSV_FORMAT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# On local disk, Hadoop would otherwise write a hidden checksum for each file and reject the file after a manual edit.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Spark's default file open cost is 4 MB, which packs only a few small files into each task.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}

# Matches keys that are valid folder names on every file system without encoding.
_SAFE_KEY_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9_-]{0,63}\z"
_KEY_COLUMN = "key"


@dataclass(frozen=True)
class CsvStore:
    """A CSV dataset with headers, partitioned by ``key`` into ``key=value`` folders and sorted by ``order``.

    Any string can be a key. Keys that are empty, long or not plain ASCII get a hashed folder name, and the last
    column of each row holds the original key. Empty strings in other columns are read back as null.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    order: Sequence[str]

    def count_keys(self) -> int:
        """Count the keys that have a partition folder."""
        return count_matches(self.spark, self.path, f"{self.key}=*")

    def folder_name(self, key: Column) -> Column:
        """Return the partition folder name for a key."""
        return concat(lit(f"{self.key}="), _encode_partition_value(key))

    def folder_names(self) -> DataFrame:
        """List the partition ``folder`` names, including header-only partitions. The store must have at least one."""
        files = list_data_files(self.spark, [self._all_folders])
        return files.select(split_part("path", lit("/"), lit(-2)).alias("folder"))

    def folders_of(self, keys: Sequence[str]) -> dict[str, str]:
        """Map ``keys`` to their partition paths, omitting keys that have no partition."""
        keys_df = self.spark.createDataFrame(
            pa.table({"key": pa.array(keys, pa.string())})
        )
        key_folders = keys_df.select("key", self.folder_name(col("key"))).collect()
        return filter_existing_paths(
            self.spark, {key: f"{self.path}/{name}" for key, name in key_folders}
        )

    def replace(self, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Overwrite the partitions for the keys in ``rows``, leaving all other partitions unchanged.

        Rows are range-partitioned, so a skewed key is written by many tasks, into files whose names sort
        in row order. A key listed in ``keys`` that has no rows gets a header-only file.
        """
        # The source partition ID splits up even large groups of duplicates, and is stable across task retries.
        encoded_df = self._in_folders(rows).withColumn("origin", spark_partition_id())
        partitioned_df = encoded_df.repartitionByRange(
            get_shuffle_partitions(self.spark), self.key, *self.order, "origin"
        )
        self._overwrite(
            partitioned_df.sortWithinPartitions(self.key, *self.order), header=True
        )
        if keys is not None:
            keys_without_rows = (
                keys.select(self.key)
                .distinct()
                .subtract(rows.select(self.key).distinct())
            )
            headers = {name: lit(name) for name in self._file_schema.names}
            self._overwrite(
                self._in_folders(keys_without_rows).withColumns(headers), header=False
            )

    def read(self, keys: Sequence[str] | None = None) -> DataFrame:
        """Read the stored rows. If ``keys`` is given, only their partitions are listed and opened."""
        if keys is None:
            return self._read([self._all_folders] if self.count_keys() else [])
        return self.read_folders(self.folders_of(keys).values())

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given partition paths, as returned by ``folders_of``."""
        return self._read([*map(as_pattern, folders)])

    def as_read(self, rows: DataFrame) -> DataFrame:
        """Normalize ``rows`` to match what ``read`` would return, so jobs need not wait for the write."""
        string_columns = [
            field.name
            for field in self.schema
            if field.dataType == StringType() and field.name != self.key
        ]
        return rows.select(*self.schema.names).withColumns(
            {name: nullif(name, lit("")) for name in string_columns}
        )

    @property
    def _file_schema(self) -> StructType:
        return StructType(
            [field for field in self.schema if field.name != self.key]
        ).add(_KEY_COLUMN, "string")

    @property
    def _all_folders(self) -> str:
        return f"{as_pattern(self.path)}/{self.key}=*"

    def _read(self, patterns: Sequence[str]) -> DataFrame:
        if not patterns:
            return self.spark.createDataFrame([], self.schema).limit(0)
        schema = self._file_schema.add(self.key, "string")
        rows = read_csv(
            self.spark,
            patterns,
            schema,
            header=True,
            enforceSchema=False,
            basePath=self.path,
        )
        # Fall back to the partition value, since manually added rows may omit a key that needs no encoding.
        fallback_key = when(
            col(self.key) == _encode_partition_value(lit("")), ""
        ).otherwise(col(self.key))
        return rows.withColumn(self.key, coalesce(_KEY_COLUMN, fallback_key)).select(
            *self.schema.names
        )

    def _in_folders(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {
                _KEY_COLUMN: col(self.key),
                self.key: _encode_partition_value(col(self.key)),
            }
        )

    def _overwrite(self, rows: DataFrame, header: bool) -> None:
        string_df = rows.select(
            self.key, *[col(name).cast("string") for name in self._file_schema.names]
        )
        if folder := mounted_path(self.spark, self.path):
            string_df = write_single_file_keys(string_df, folder, header)
        writer = (
            string_df.write.mode("overwrite")
            .partitionBy(self.key)
            .options(**NO_CHECKSUM_FILES)
        )
        writer.options(
            **CSV_FORMAT, header=header, emptyValue="", partitionOverwriteMode="dynamic"
        ).csv(self.path)


def read_csv(
    spark: SparkSession, patterns: Sequence[str], schema: StructType | str, **options
) -> DataFrame:
    """Read CSV files record by record, allowing line breaks in quoted fields."""
    reader = spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True, **options)
    # By default, partition discovery starts one listing task per folder, up to 10,000.
    listing_parallelism = str(2 * get_shuffle_partitions(spark))
    with default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    ):
        return reader.csv(list(patterns))


def load_small_files(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows read from many small files, packing hundreds of files into each task."""
    with default_settings(rows.sparkSession, _SMALL_FILE_SETTINGS):
        return materialize(rows, label)


def _encode_partition_value(key: Column) -> Column:
    prefix = regexp_replace(key.substr(1, 24), "[^A-Za-z0-9]", "")
    hashed_key = concat(prefix, lit("~"), sha2(key, 256).substr(1, 32))
    return when(key.rlike(_SAFE_KEY_PATTERN), key).otherwise(hashed_key)


def ledger_store(spark: SparkSession, path: str) -> CsvStore:
    """Return the operations store, partitioned by account and sorted by time."""
    return CsvStore(spark, path, schemas.LEDGER, "account", ("dt", "id"))


def balance_store(spark: SparkSession, path: str) -> CsvStore:
    """Return the cash balance store, partitioned by account and sorted in the broker's order."""
    return CsvStore(spark, path, schemas.BALANCES, "account", ("position",))


def quote_store(spark: SparkSession, path: str) -> CsvStore:
    """Return the price history store, partitioned by ISIN and sorted by time."""
    return CsvStore(spark, path, schemas.QUOTES, "isin", ("dt",))
