"""An LSM-style store of previously seen lines, kept as tiered sorted runs of line hashes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, nvl2

from tallyfolio.functions.columns import with_expensive_columns
from tallyfolio.storage.files import is_complete, list_names, mark_complete

_RUN_NAME = re.compile(r"level(\d+)-(\d+)-(\d+)-buckets(\d+)-[0-9a-f]{32}")


class SortedRun(NamedTuple):
    """Metadata for the run holding the lines added by batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    buckets: int
    path: str


@dataclass(frozen=True)
class LineRunStore:
    """A directory of runs: Parquet tables of ``line_hash``, ``owner`` and ``holders``, bucketed and sorted by hash.

    A line's ``owner`` comes from its oldest run, and ``holders`` is summed across runs. Each batch is repartitioned to
    match the buckets and sort-merge joined with each run, so the joins never shuffle the much larger stored data. When
    a level reaches ``fanout`` runs, they are compacted into one run at the next level, which keeps the run count
    logarithmic in the number of batches.

    A run becomes visible only once it is fully written, so an interrupted job can be retried. Runs superseded by
    compaction are ignored but never deleted. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    buckets: int
    fanout: int = 3

    def live(self) -> list[SortedRun]:
        """Return the complete runs that have not been superseded, oldest first."""
        matches = filter(
            None, map(_RUN_NAME.fullmatch, list_names(self.spark, self.folder))
        )
        runs = [
            SortedRun(*map(int, match.groups()), f"{self.folder}/{match[0]}")
            for match in matches
        ]
        live_runs = []
        for run in sorted(runs, key=lambda run: (run.first, -run.last)):
            if (not live_runs or run.first > live_runs[-1].last) and is_complete(
                self.spark, run.path
            ):
                live_runs.append(run)
        return live_runs

    def add(
        self, batch_id: int, lines_df: DataFrame, holder_threshold: int = 1
    ) -> None:
        """Store a batch of distinct lines, skipping those whose ``holders`` reaches ``holder_threshold`` in any run.

        Batch IDs increase from 0. An ID at or below the last stored one is treated as a retry and adds nothing.
        """
        runs = self.live()
        if not runs or batch_id > runs[-1].last:
            new_df = lines_df.select("line_hash", "owner", "holders").repartition(
                self.buckets, "line_hash"
            )
            # Using a generated column stops Spark from pushing the joins below the repartition.
            new_df = with_expensive_columns(new_df, {"enough": lit(holder_threshold)})
            meets_threshold = expr("line_hash = its_hash AND its_holders >= enough")
            for run in runs:
                new_df = new_df.join(self._to_merge(run), meets_threshold, "left_anti")
            self._write(new_df.drop("enough"), 0, batch_id, batch_id)
        self._compact()

    def look_up(self, lines_df: DataFrame) -> DataFrame:
        """Like ``read``, but only for the hashes in ``lines_df``, via sort-merge joins. Unknown hashes get nulls."""
        result_df = (
            lines_df.select("line_hash")
            .distinct()
            .repartition(self.buckets, "line_hash")
        )
        result_df = result_df.withColumns(
            dict.fromkeys(["owner", "holders"], lit(None).cast("long"))
        )
        for run in self.live():
            result_df = result_df.join(
                self._to_merge(run), expr("line_hash = its_hash"), "left"
            ).select(
                "line_hash",
                nvl2("holders", "owner", "its_owner").alias("owner"),
                coalesce(
                    col("holders") + col("its_holders"), "holders", "its_holders"
                ).alias("holders"),
            )
        return result_df

    def read(self) -> DataFrame:
        """Return every stored line hash with its ``owner`` and ``holders``. Counts are exact up to the threshold."""
        empty_query = "SELECT X'' AS line_hash, 0L AS owner, 0L AS holders WHERE false"
        return (
            self._merged(runs) if (runs := self.live()) else self.spark.sql(empty_query)
        )

    def _compact(self) -> None:
        while (
            len(latest := self.live()[-self.fanout :]) == self.fanout > 1
            and latest[0].level == latest[-1].level
        ):
            self._write(
                self._merged(latest),
                latest[0].level + 1,
                latest[0].first,
                latest[-1].last,
            )

    def _to_merge(self, run: SortedRun) -> DataFrame:
        return (
            self._open(run).toDF("its_hash", "its_owner", "its_holders").hint("merge")
        )

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        if len(runs) == 1:
            return self._open(runs[0])
        union_df = reduce(
            DataFrame.unionByName,
            [self._open(run).withColumn("since", lit(run.first)) for run in runs],
        )
        by_line = union_df.repartition(self.buckets, "line_hash").groupBy("line_hash")
        return by_line.agg(
            min_by("owner", "since").alias("owner"), F.sum("holders").alias("holders")
        )

    def _write(
        self, lines_df: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        path = f"{self.folder}/level{level}-{first_batch}-{last_batch}-buckets{self.buckets}-{uuid.uuid4().hex}"
        with self._table_name() as table:
            writer = (
                lines_df.write.format("parquet")
                .bucketBy(self.buckets, "line_hash")
                .sortBy("line_hash")
            )
            writer.option("path", path).saveAsTable(table)
        mark_complete(self.spark, path)

    def _open(self, run: SortedRun) -> DataFrame:
        location = run.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (line_hash binary, owner long, holders long) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing through the catalog. The tables are external, so dropping them keeps their files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
