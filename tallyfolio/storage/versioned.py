"""Inserts, updates and deletes on plain Parquet, for the incremental and streaming jobs."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from tallyfolio.operators.joins import apply_bloom_filter
from tallyfolio.storage.files import (
    is_complete,
    list_names,
    mark_complete,
    size_in_bytes,
    write_table,
)
from tallyfolio.storage.jobs import run_concurrently

log = logging.getLogger(__name__)

_VERSION = "_version"
_PART = "part"
_FOLDER_NAME_PATTERN = re.compile(r"(\d{12})-(\d{12})")


class _CommitRange(NamedTuple):
    """An inclusive range of versions, covering a single commit or several compacted commits."""

    first: int
    last: int


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table of numbered folders, each with one commit's ``added`` rows and ``removed`` keys.

    The cost of a commit depends on the size of the change, not of the table. Commits are atomic: readers ignore
    a folder until it is marked complete, so an interrupted write never leaves a key partially replaced.
    Recommitting the latest version is a no-op, so batch retries are idempotent. Removed keys (tombstones) are
    stored separately from the rows so that Spark knows their size: while they are small enough to broadcast,
    reads need no shuffle.

    ``key`` may identify single rows or whole groups, such as an account, or be empty for an append-only table.
    ``part`` is a low-cardinality partition expression, such as a month or a bucket, that enables partition
    pruning. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    part: Column | None = None

    @classmethod
    def create(cls, path: str, rows: DataFrame, key: Sequence[str]) -> VersionedTable:
        """Create a table with ``rows`` as version 0, or open it if it already exists."""
        table = cls(rows.sparkSession, path, rows.schema, key)
        if table.next_version() == 0:
            table.commit(0, rows)
        return table

    def commit(
        self, version: int, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Delete the existing rows whose key is in ``replacing``, and insert ``rows``."""
        latest_version = self.next_version() - 1
        if version == latest_version:
            return
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version}, so a writer at {version} has lost its place."
            )
        version_col = lit(version).cast("long").alias(_VERSION)
        tombstones = (
            self._removed([])
            if replacing is None or latest_version < 0
            else replacing.select(*self.key, version_col)
        )
        self._write(
            _CommitRange(version, version),
            rows.select(*self.schema.names, version_col),
            tombstones,
        )
        log.info("Committed version %d of %s", version, self.path)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        commits = self._folders()
        return commits[-1].last + 1 if commits else 0

    def read(
        self, version: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one as of ``version``, optionally pruned to ``partitions``."""
        return self._surviving(self._folders(version), partitions).drop(_VERSION)

    def matching(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Read the rows whose key is in ``keys``. Others are scanned, but a Bloom filter drops most pre-shuffle."""
        candidates = self._surviving(self._folders(version), near=keys)
        return candidates.join(keys, list(self.key), "left_semi").select(
            *self.schema.names
        )

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows``, which needs only the columns that ``part`` uses."""
        return rows.agg(collect_set(self.part)).first()[0]

    def added_by(self, version: int) -> DataFrame:
        """Return the rows added by a single commit."""
        return self._added([_CommitRange(version, version)]).drop(_VERSION)

    def changed_since(self, version: int) -> DataFrame:
        """Return the rows added after ``version``, plus the rows of that snapshot that were later removed."""
        later_commits = self._folders(after=version)
        return (
            self._added(later_commits)
            .drop(_VERSION)
            .unionByName(self.matching(self._removed(later_commits), version))
        )

    def compact(self, max_folders: int = 32) -> None:
        """Compact the newest commit folders into one once reads span more than ``max_folders``.

        An older folder is included only if it is at most twice the combined size of the newer ones, so a large
        table isn't rewritten for small changes. The source folders are retained for reads of earlier versions.
        """
        remaining = self._folders()
        if len(remaining) <= max_folders:
            return
        to_compact, total_bytes = [], 0
        while remaining:
            folder_bytes = size_in_bytes(self.spark, self._path(remaining[-1]))
            if len(to_compact) >= 2 and folder_bytes > 2 * total_bytes:
                break
            to_compact.insert(0, remaining.pop())
            total_bytes += folder_bytes
        # Tombstones are still needed only if older folders remain.
        tombstones = (
            self._removed(to_compact if remaining else [])
            .groupBy(*self.key)
            .agg(F.max(_VERSION).alias(_VERSION))
        )
        self._write(
            _CommitRange(to_compact[0].first, to_compact[-1].last),
            self._surviving(to_compact),
            tombstones,
        )

    def _path(self, commit: _CommitRange) -> str:
        return f"{self.path}/{commit.first:012d}-{commit.last:012d}"

    def _write(
        self, commit: _CommitRange, added_rows: DataFrame, tombstones: DataFrame
    ) -> None:
        path = self._path(commit)
        partition_columns = [] if self.part is None else [_PART]
        if partition_columns:
            added_rows = added_rows.withColumn(_PART, self.part).hint(
                "rebalance", _PART
            )
        run_concurrently(
            self.spark,
            lambda: write_table(added_rows, f"{path}/added", *partition_columns),
            lambda: write_table(tombstones, f"{path}/removed"),
        )
        mark_complete(self.spark, path)

    def _folders(
        self, version: int | None = None, after: int = -1
    ) -> list[_CommitRange]:
        """Return the fewest complete commit ranges that cover the versions in ``(after, version]``, oldest first."""
        matches = filter(
            None, map(_FOLDER_NAME_PATTERN.fullmatch, list_names(self.spark, self.path))
        )
        candidates = [
            _CommitRange(int(match[1]), int(match[2]))
            for match in matches
            if int(match[1]) > after
        ]
        selected = []
        max_version = math.inf if version is None else version
        for commit in sorted(
            candidates, key=lambda commit: (-commit.last, commit.first)
        ):
            if commit.last <= max_version and is_complete(
                self.spark, self._path(commit)
            ):
                selected.insert(0, commit)
                max_version = commit.first - 1
        return selected

    def _surviving(
        self,
        commits: Sequence[_CommitRange],
        partitions: Collection[int] | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read ``commits`` and apply their tombstones, optionally Bloom-filtering on the keys in ``near``."""
        rows = self._added(commits, partitions)
        if near is not None:
            keys = near.select(
                *[col(name).cast(self.schema[name].dataType) for name in self.key]
            )
            rows = apply_bloom_filter(rows, keys, self.key)
        if not self.key or len(commits) < 2:
            return rows
        tombstones = self._removed(commits[1:])
        key_conditions = [rows[name] == tombstones[name] for name in self.key]
        return rows.join(
            tombstones,
            [*key_conditions, rows[_VERSION] < tombstones[_VERSION]],
            "left_anti",
        )

    def _added(
        self, commits: Sequence[_CommitRange], partitions: Collection[int] | None = None
    ) -> DataFrame:
        paths = [f"{self._path(commit)}/added" for commit in commits]
        if partitions is not None:
            folder_names = {f"{_PART}={partition}" for partition in partitions}
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in list_names(self.spark, path)
                if name in folder_names
            ]
        return self._scan(paths, self.schema.names)

    def _removed(self, commits: Sequence[_CommitRange]) -> DataFrame:
        return self._scan(
            [f"{self._path(commit)}/removed" for commit in commits], self.key
        )

    def _scan(self, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
        schema = StructType([self.schema[name] for name in columns]).add(
            _VERSION, "long"
        )
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
