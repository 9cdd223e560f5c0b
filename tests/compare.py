"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, DataFrameReader

from tallyfolio.queries.catalog import build_sql
from tallyfolio.schemas import INPUT_TABLES


def run_sql(
    data_dir: str, statement: str, tables: Iterable[str] = INPUT_TABLES
) -> pa.Table:
    """Run a statement in DuckDB, with a view for each of the tables found in ``data_dir``."""
    connection = duckdb.connect()
    for name in tables:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(statement).to_arrow_table()


def expected(data_dir: str, query_name: str) -> pa.Table:
    """Return the result of running a query's reference SQL in DuckDB."""
    return run_sql(data_dir, build_sql(query_name))


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def files_listed(monkeypatch: pytest.MonkeyPatch) -> Iterator[set[str]]:
    """Record the paths of all files that Spark's CSV reader lists while the context is active."""
    listed_paths = set()
    original_csv = DataFrameReader.csv

    def spy_csv(reader: DataFrameReader, paths: list[str]) -> DataFrame:
        df = original_csv(reader, paths)
        listed_paths.update(unquote(urlparse(uri).path) for uri in df.inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "csv", spy_csv)
        yield listed_paths


def assert_same_rows(
    actual: DataFrame | pa.Table,
    reference: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floats may differ, within ``tolerance``."""
    actual, reference = _to_sorted_table(actual), _to_sorted_table(reference)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in reference.schema
    ]
    assert (
        actual.num_rows == reference.num_rows
    ), f"{actual.num_rows} rows instead of {reference.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], reference[name]
        if pa.types.is_floating(left.type):
            matches = np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            matches = pc.fill_null(pc.equal(left, right), True).to_numpy()
        mismatch_indices = np.flatnonzero(
            ~matches | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        assert not mismatch_indices.size, (
            f"{name} differs in {mismatch_indices.size} rows, first:\n"
            f"{actual.take(mismatch_indices[:1]).to_pylist()}\n{reference.take(mismatch_indices[:1]).to_pylist()}"
        )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
