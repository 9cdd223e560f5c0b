"""Intermediate results, materialized on shared storage to survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.storage.files import make_temporary_folder, store_table
from tallyfolio.storage.jobs import run_concurrently

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Target row count per task and output file, sized for narrow rows such as keys and hashes.
_ROWS_PER_FILE = 1_000_000


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It may be left unset only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise ValueError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique folder under the checkpoint folder. It is deleted on application exit."""
    path = f"{get_checkpoint_folder(spark)}/tallyfolio-{label}-{uuid.uuid4().hex}"
    make_temporary_folder(spark, path)
    return path


def materialize(rows: DataFrame, label: str, about: int | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that they are computed only once.

    This truncates the lineage and, unlike a cache, survives executor loss. Downstream steps also get column
    pruning and accurate size statistics for join planning. For narrow rows, pass an estimated row count as
    ``about`` to avoid writing a small table as one file per shuffle partition.
    """
    if about is not None:
        rows = rows.coalesce(
            max(
                rows.sparkSession.sparkContext.defaultParallelism,
                about // _ROWS_PER_FILE,
            )
        )
    return store_table(rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows")


def materialize_concurrently(**dfs_by_label: DataFrame) -> list[DataFrame]:
    """``materialize`` independent DataFrames concurrently, and return them in argument order."""
    spark = next(iter(dfs_by_label.values())).sparkSession
    return run_concurrently(
        spark, *[partial(materialize, df, label) for label, df in dfs_by_label.items()]
    )
