"""Persist the valuation so that multiple reports can share one mark-to-market computation."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyfolio import schemas
from tallyfolio.operators.valuation import value_days
from tallyfolio.session import default_settings
from tallyfolio.storage.files import read_table, read_text, write_table, write_text

# Maximum open files per task. Beyond this many months, the task falls back to sorting the remaining rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "24"}


@dataclass(frozen=True)
class StoredValuation:
    """A Parquet valuation table partitioned by ``month``, with a marker file recording its report date."""

    spark: SparkSession
    path: str

    def replace(self, priced_spans: DataFrame, as_of: date) -> None:
        """Overwrite the table with the spans' daily rows, writing them by month without shuffling or sorting them."""
        valuation = value_days(
            priced_spans.sortWithinPartitions("month", "isin", "account", "first_day"),
            keep=["month"],
        )
        with default_settings(self.spark, _CONCURRENT_WRITER_CONF):
            write_table(valuation, self.path, "month", compression="zstd")
        write_text(self.spark, self._record, as_of.isoformat())

    def read(self, as_of: date) -> DataFrame:
        """Read the rows before ``as_of``, pruning later month partitions."""
        stored_as_of = read_text(self.spark, self._record)
        if not stored_as_of or date.fromisoformat(stored_as_of) < as_of:
            raise ValueError(f"{self.path} holds no complete valuation up to {as_of}.")
        valuation = read_table(
            self.spark,
            StructType(list(schemas.VALUATION)).add("month", "date"),
            self.path,
        )
        return valuation.filter((col("month") < as_of) & (col("date") < as_of)).drop(
            "month"
        )

    @property
    def _record(self) -> str:
        return f"{self.path}/_AS_OF"
