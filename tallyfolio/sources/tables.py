"""Read and validate the tables in the input folder."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.schemas import INPUT_TABLES
from tallyfolio.storage.files import count_input_files, exists, read_table
from tallyfolio.storage.jobs import run_concurrently


@dataclass(frozen=True)
class Tables:
    """A folder with one ``NAME.parquet`` file or folder per input table, read by name as in ``tables["quotes"]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, INPUT_TABLES[name], self.path(name))

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def require(self, names: Iterable[str]) -> None:
        """Check that the tables exist and have their declared columns, or raise a ``ValueError`` listing all errors."""
        results = run_concurrently(
            self.spark, *[partial(self._problems, name) for name in names]
        )
        if errors := [error for table_errors in results for error in table_errors]:
            raise ValueError(
                f"The inputs in {self.folder} are incomplete: {'; '.join(errors)}."
            )

    def _problems(self, name: str) -> list[str]:
        if not exists(self.spark, self.path(name)):
            return [f"{name} is missing"]
        actual_columns = self.spark.read.parquet(self.path(name)).columns
        return [
            f"{name} has no column {field}"
            for field in INPUT_TABLES[name].names
            if field not in actual_columns
        ]


# Input tables by name, whether read from a folder or prepared by the caller.
NamedTables = Tables | Mapping[str, DataFrame]


def repartition_documents(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table of large documents by its unique ``key`` if it has fewer input files than there are cores.

    Documents compress so well that one small file can take minutes to parse. Tables with enough files are unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key) if count_input_files(df) < parallelism else df
    )
