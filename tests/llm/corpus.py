"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key stratum draw lane words size rank count copies copy repeat place position all rows fraction weight "
    "fingerprint findings measured n_words lines line dropped owner original training block bucket strips aliases "
    "node component rule action host _block _looked_up_key a.b"
).split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne ru sa té vo zü ñi".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate clean text with ``num_words`` words, twelve per line."""
    rng = Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build ``DOCUMENTS_SCHEMA`` rows with nulls, empty and very long texts, and duplicate texts, ids and rows."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\x0b\x0c\r\n\n", "a"),
        (4, "One", ""),
        (5, "ÉCOLE İstanbul KK \U0001f600 x \x00 \x1c\x85", "Я"),
        (6, generate_text(6, 200_000), "long"),
        (7, "x" * 50_000, "long"),
        (8, generate_text(8), "a"),
        (8, generate_text(8), "a"),
        (8, generate_text(9), "B"),
        (None, generate_text(8), None),
        (None, generate_text(10), "B"),
        (None, None, None),
        (-(2**63), generate_text(8), "B"),
        (2**63 - 1, generate_text(11), "a"),
        *[(20 + i, generate_text(20 + i, 5 + 7 * i), "aB"[i % 2]) for i in range(20)],
    ]


def arrow(rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA) -> pa.Table:
    """Convert tuples to an Arrow table. Missing trailing values are null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows and add the ``CONFLICTING_COLUMNS``, each filled with its own name."""
    df = spark.createDataFrame(arrow(rows, schema))
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def folder(
    path: Path,
    rows: Iterable[tuple],
    table_name: str = "documents",
    schema: pa.Schema = DOCUMENTS_SCHEMA,
) -> str:
    """Write the same data as ``table`` to a Parquet input table and return its directory."""
    arrow_table = arrow(rows, schema)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(arrow_table), pa.string())
        )
    pq.write_table(arrow_table, path / f"{table_name}.parquet")
    return str(path)


def read_sample_rows(
    data_dir: str, table_name: str = "documents", schema: pa.Schema = DOCUMENTS_SCHEMA
) -> list[tuple]:
    return to_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=schema.names)
    )


def to_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(
        zip(
            *[
                arrow_table[name].to_pylist()
                for name in columns or arrow_table.column_names
            ]
        )
    )


def collect_and_check_passthrough(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as tuples, asserting that the ``CONFLICTING_COLUMNS`` passed through unchanged."""
    arrow_table = df.toArrow()
    assert all(
        set(arrow_table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMNS
    )
    return to_tuples(arrow_table, *columns or DOCUMENTS_SCHEMA.names)
