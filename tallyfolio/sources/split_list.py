"""Read and write manually maintained stock split files, for users without a stock split table."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfolio.schemas import STOCK_SPLITS, STRING, schema
from tallyfolio.storage.csv_store import CSV_FORMAT, NO_CHECKSUM_FILES

_RAW_SPLITS_SCHEMA = schema(**dict.fromkeys(STOCK_SPLITS.names, STRING))


def splits_from_entries(spark: SparkSession, entries: Iterable[Mapping]) -> DataFrame:
    """Build a stock split table from entries with ``isin``, ``date`` and ``ratio``. Invalid fields become null."""
    columns = STOCK_SPLITS.names
    rows = [
        [None if entry.get(name) is None else str(entry[name]) for name in columns]
        for entry in entries
    ]
    return _typed(spark.createDataFrame(rows, _RAW_SPLITS_SCHEMA))


def write_split_list(splits: DataFrame, path: str) -> None:
    """Write stock splits as CSV for manual editing, to a new folder whose name ends in ``.csv``."""
    string_df = splits.select(
        *[col(name).cast("string") for name in STOCK_SPLITS.names]
    )
    string_df.write.options(**CSV_FORMAT, **NO_CHECKSUM_FILES, header=True).csv(path)


def read_split_list(spark: SparkSession, path: str) -> DataFrame:
    """Read stock splits from a CSV file or folder with the header ``isin,date,ratio``.

    Any other file must contain a ``stock_splits`` list, as JSON or, if PyYAML is installed, as YAML.
    """
    if path.endswith(".csv"):
        reader = spark.read.schema(_RAW_SPLITS_SCHEMA).options(
            escape='"', header=True, multiLine=True, enforceSchema=False
        )
        return _typed(reader.csv(path))
    parse = json.loads
    if not path.endswith(".json"):
        try:
            from yaml import safe_load as parse
        except ImportError as exc:
            raise ValueError(
                f"Install PyYAML to read {path}, or give the splits as JSON."
            ) from exc
    file_row = spark.read.text(path, wholetext=True).first()
    settings = parse(file_row["value"]) if file_row else None
    if not isinstance(settings, dict) or "stock_splits" not in settings:
        raise ValueError(f"{path} has no stock_splits list.")
    return splits_from_entries(spark, settings["stock_splits"] or [])


def _typed(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(
        *[col(field.name).try_cast(field.dataType) for field in STOCK_SPLITS]
    )
