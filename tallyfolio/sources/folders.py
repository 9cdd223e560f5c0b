"""Read folders of CSV files: one price file per security and one ledger folder per account.

The ``scan_..._folder`` readers accept a folder of external files, this library's exports, or both, in which case a
key's export takes precedence. Given accounts or ISINs, they read those keys' files directly, without listing the
folder or opening other files. The ``scan_..._files`` readers accept an archive: a table with one row per file.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, lit, struct, to_csv, when

from tallyfolio import schemas
from tallyfolio.functions.dates import DAY_PATTERN, TIME_PATTERN, parse_timestamp
from tallyfolio.functions.numbers import MONEY, PRICE, QUANTITY, parse_decimal
from tallyfolio.operators.joins import lookup_join
from tallyfolio.sources.csv_files import parse_archived_files, read_csv_files
from tallyfolio.storage.csv_store import (
    CsvStore,
    balance_store,
    ledger_store,
    load_small_files,
    quote_store,
)
from tallyfolio.storage.files import (
    count_matches,
    filter_existing_paths,
    exists,
    write_table,
)
from tallyfolio.storage.jobs import run_concurrently

# Maps each column to its header in a price file. The asset type header is misspelled in the source files.
QUOTE_HEADERS = {
    "dt": "dt",
    "close_price": "close_price",
    "asset_type": "investemnt_object_type",
    "geography": "geography",
    "currency": "currency",
}

# Spark lists files on the driver, so a DataFrame of keys is read in batches. The size does not affect the result.
KEYS_AT_ONCE = 100_000

# Scan planning is single-threaded, path by path, and leaves executors idle, so batches are split into concurrent scans.
_KEYS_PER_SCAN = 12_500

# Accounts or ISINs to read: a list, a DataFrame with the key column, or None for all.
Keys = DataFrame | Sequence[str] | None

_LINEAGE_COLUMNS = ("file", "record_number", "record")


@dataclass(frozen=True)
class ScanResult:
    """Parsed ``lines`` from a file scan, with a null ``dt`` where the timestamp could not be parsed."""

    lines: DataFrame
    is_stored: bool = False

    @property
    def rows(self) -> DataFrame:
        """Rows with a valid timestamp."""
        return self.lines.filter(col("dt").isNotNull()).drop(*_LINEAGE_COLUMNS)

    @property
    def rejects(self) -> DataFrame:
        """Raw text and source location of the records without a valid timestamp."""
        return self.lines.filter(col("dt").isNull()).select(*_LINEAGE_COLUMNS)

    def stored(self) -> ScanResult:
        """Materialize the scan to avoid rereading the files. Only rejected records keep their raw text."""
        if self.is_stored:
            return self
        lines = self.lines.withColumn("record", when(col("dt").isNull(), col("record")))
        return ScanResult(load_small_files(lines, "lines"), is_stored=True)

    def set_rejects_aside(self, path: str) -> DataFrame:
        """Write ``rejects`` to ``path`` and return ``rows``, reading the files only once."""
        materialized = self.stored()
        write_table(materialized.rejects, path)
        return materialized.rows


@dataclass(frozen=True)
class _FileSpec:
    """Layout of a dataset: external ``KEY<suffix>`` files, or a ``store`` at ``exported_to`` in an output folder."""

    suffix: str
    headers: Mapping[str, str]
    typed: Callable[[], dict[str, Column]]
    store: Callable[[SparkSession, str], CsvStore]
    exported_to: str

    def of_archive(
        self, files: DataFrame, path_column: str, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Parse the matching files in an archive table. Other files are filtered out before their content is split."""
        path = col(path_column)
        path_filter = (
            path.endswith(self.suffix)
            if keys is None
            else path.isin(*[key + self.suffix for key in keys])
        )
        if "/" in self.suffix:
            path_filter &= path.rlike(r"^[^/]+/[^/]+\z")
        records = parse_archived_files(
            files.filter(path_filter).select(path.alias("file"), "content"),
            self.headers,
        )
        return self._typed(records, self.store(files.sparkSession, ""))

    def of_folder(
        self, spark: SparkSession, folder: str, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Read exports and external files from a folder, or from the store inside an output folder."""
        store = self.store(spark, folder.rstrip("/"))
        export_path = f"{folder}/{self.exported_to}"
        if exists(spark, export_path) and not exists(spark, export_path + self.suffix):
            store = replace(store, path=export_path)
        return self._of_all(store) if keys is None else self._of_keys(store, keys)

    def scan(self, spark: SparkSession, folder: str, keys: Keys) -> ScanResult:
        """Scan a folder with ``of_folder``. A DataFrame of keys can be any size and is processed in batches."""
        if not isinstance(keys, DataFrame):
            return ScanResult(self.of_folder(spark, folder, keys))

        def load_chunk(chunk_keys: Sequence[str]) -> DataFrame:
            return ScanResult(self.of_folder(spark, folder, chunk_keys)).stored().lines

        key_iterator = (
            keys.select(self.store(spark, folder).key)
            .dropna()
            .distinct()
            .toLocalIterator()
        )
        chunks = []
        while (
            batch := [key for (key,) in islice(key_iterator, KEYS_AT_ONCE)]
        ) or not chunks:
            num_scans = math.ceil(len(batch) / _KEYS_PER_SCAN) or 1
            chunks += run_concurrently(
                spark,
                *[partial(load_chunk, batch[i::num_scans]) for i in range(num_scans)],
            )
        return ScanResult(reduce(DataFrame.unionByName, chunks), is_stored=True)

    def _of_all(self, store: CsvStore) -> DataFrame:
        num_exports = store.count_keys()
        if num_exports and num_exports == count_matches(
            store.spark, store.path, "[!_.]*"
        ):
            return _normalize_exported_rows(store, store.read())
        external_df = self._foreign(store)
        if not num_exports:
            return external_df
        with_folder_df = external_df.withColumn(
            "folder", store.folder_name(col(store.key))
        )
        unexported_df = lookup_join(
            with_folder_df, store.folder_names(), ["folder"], "left_anti"
        ).drop("folder")
        return _normalize_exported_rows(store, store.read()).unionByName(unexported_df)

    def _of_keys(self, store: CsvStore, keys: Sequence[str]) -> DataFrame:
        folders = store.folders_of(keys)
        unexported_keys = [
            key for key in set(keys) - {"", ".", "..", *folders} if "/" not in key
        ]
        files = filter_existing_paths(
            store.spark,
            {key: f"{store.path}/{key}{self.suffix}" for key in unexported_keys},
        )
        exported_df = _normalize_exported_rows(
            store, store.read_folders(folders.values())
        )
        return (
            exported_df.unionByName(self._foreign(store, list(files)))
            if files
            else exported_df
        )

    def _foreign(
        self, store: CsvStore, names: Sequence[str] | None = None
    ) -> DataFrame:
        return self._typed(
            read_csv_files(store.spark, store.path, self.suffix, self.headers, names),
            store,
        )

    def _typed(self, records: DataFrame, store: CsvStore) -> DataFrame:
        key = left("file", length("file") - len(self.suffix))
        return records.withColumns({store.key: key, **self.typed()}).select(
            *store.schema.names, *_LINEAGE_COLUMNS
        )


def _normalize_exported_rows(store: CsvStore, rows: DataFrame) -> DataFrame:
    """Add lineage columns. Store rows are parsed on read, so rejects have only valid fields and no record number."""
    lineage_values = lit(store.path), lit(None).cast("int"), to_csv(struct("*"))
    return rows.select(
        "*",
        *[value.alias(name) for name, value in zip(_LINEAGE_COLUMNS, lineage_values)],
    )


def _parse_quote_columns() -> dict[str, Column]:
    """Return the parsing expressions for quote columns. ``dt`` is a date with an optional time."""
    return {
        "dt": parse_timestamp("dt", f"{DAY_PATTERN}( {TIME_PATTERN})?"),
        "close_price": parse_decimal("close_price", PRICE),
    }


def _parse_operation_columns() -> dict[str, Column]:
    return {
        "dt": parse_timestamp("dt", f"{DAY_PATTERN} {TIME_PATTERN}"),
        "count": parse_decimal("count", QUANTITY),
        "unit_price": parse_decimal("unit_price", PRICE),
        "total_price": parse_decimal("total_price", MONEY),
        "commission": parse_decimal("commission", MONEY),
    }


def _parse_balance_columns() -> dict[str, Column]:
    return {
        "position": col("record_number"),
        "balance": parse_decimal("balance", MONEY),
        "fetched_at": lit(None).cast("timestamp_ntz"),
    }


def _identity_header_map(*names: str) -> dict[str, str]:
    return {name: name for name in names if name != "account"}


_QUOTES = _FileSpec(".csv", QUOTE_HEADERS, _parse_quote_columns, quote_store, "quotes")
_LEDGERS = _FileSpec(
    "/operations.csv",
    _identity_header_map(*schemas.LEDGER.names),
    _parse_operation_columns,
    ledger_store,
    "operations",
)
_BALANCES = _FileSpec(
    "/currencies.csv",
    _identity_header_map("currency", "balance"),
    _parse_balance_columns,
    balance_store,
    "balances",
)


def scan_quote_folder(
    spark: SparkSession, folder: str, isins: Keys = None
) -> ScanResult:
    """Read quotes for some or all securities from a folder of ``ISIN.csv`` files, a quote store or an output folder."""
    return _QUOTES.scan(spark, folder, isins)


def scan_ledger_folder(
    spark: SparkSession, folder: str, accounts: Keys = None
) -> ScanResult:
    """The operations of some or all accounts in ``ACCOUNT/operations.csv``, a ledger store or an output folder."""
    return _LEDGERS.scan(spark, folder, accounts)


def scan_balance_folder(
    spark: SparkSession, folder: str, accounts: Sequence[str] | None = None
) -> DataFrame:
    """Read balances, numbered in file order, from ``ACCOUNT/currencies.csv``, a balance store or an output folder."""
    return _BALANCES.of_folder(spark, folder, accounts).drop(
        "fetched_at", *_LINEAGE_COLUMNS
    )


def scan_quote_files(
    quote_files: DataFrame, isins: Sequence[str] | None = None
) -> ScanResult:
    """Read quotes from an archive table with ``file_name`` and ``content`` columns. See ``scan_quote_folder``."""
    return ScanResult(_QUOTES.of_archive(quote_files, "file_name", isins))


def scan_ledger_files(
    ledger_files: DataFrame, accounts: Sequence[str] | None = None
) -> ScanResult:
    """Read operations from an archive table with ``file_path`` and ``content`` columns. See ``scan_ledger_folder``."""
    return ScanResult(_LEDGERS.of_archive(ledger_files, "file_path", accounts))


def scan_balance_files(ledger_files: DataFrame) -> DataFrame:
    """Read cash balances from the ledger archive table. See ``scan_balance_folder``."""
    return _BALANCES.of_archive(ledger_files, "file_path").drop(
        "fetched_at", *_LINEAGE_COLUMNS
    )
