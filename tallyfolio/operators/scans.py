"""Distributed prefix scans (cumulative calculations) over large or skewed groups.

A standard window processes an entire group in one task, which does not scale to a high-volume account's trades or
a global ranking of accounts. Instead, rows are range-partitioned into evenly sized blocks. Each block is scanned
independently and then combined with a carry value from the group's preceding blocks. Only groups that cross a
block boundary have a carry, so there are fewer carries than blocks and they can be broadcast.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from tallyfolio.functions.columns import last_non_null
from tallyfolio.functions.numbers import zero_if_null
from tallyfolio.storage.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class OrderedScan:
    """A prefix scan over ``rows``, grouped by ``keys`` and sorted ascending by ``order``.

    ``keys`` must be non-null, and ``order`` must be unique within each group.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedScan":
        """Range-partition ``df`` into blocks and materialize them, as sampled boundaries can differ between reads."""
        blocks = df.repartitionByRange(*keys, *order).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        )
        return cls(materialize(blocks, "blocks"), keys, order)

    def running_totals(self, **values: Column) -> "OrderedScan":
        """Add a column per keyword argument with its cumulative sum within the group, including the current row."""
        sums = {name: F.sum(value) for name, value in values.items()}
        return self._running(
            sums,
            sums,
            F.sum,
            lambda local_sum, carry: zero_if_null(local_sum) + zero_if_null(carry),
        )

    def running_latest(self, **values: Column) -> "OrderedScan":
        """Add a column per keyword argument that forward-fills its last non-null value within the group."""
        return self._running(
            {name: last(value, ignorenulls=True) for name, value in values.items()},
            {
                name: last_non_null(value, struct(*self.order))
                for name, value in values.items()
            },
            lambda name: last(name, ignorenulls=True),
            coalesce,
        )

    def recurrence(self, name: str, scale: Column, shift: Column) -> "OrderedScan":
        """Add column ``name`` with the linear recurrence ``scale * previous + shift``, starting from 0 in each group.

        No window function can express this. Affine transforms are closed under composition, so the steps are
        composed first within each block and then across blocks.
        """
        steps = self.rows.withColumns({"_scale": scale, "_shift": shift})
        steps = materialize(
            _compose_affine_steps(steps, [*self.keys, _BLOCK_COLUMN], self.order),
            "steps",
        )
        last_step = max_by(struct("_scale", "_shift"), struct(*self.order))
        block_results = (
            steps.groupBy(*self.keys, _BLOCK_COLUMN)
            .agg(last_step.alias("step"))
            .select(*self.keys, _BLOCK_COLUMN, "step.*")
        )
        block_results = _compose_affine_steps(block_results, self.keys, [_BLOCK_COLUMN])
        df = self._with_carries(steps, block_results, {"_carried": last("_shift")})
        value = col("_scale") * zero_if_null("_carried") + col("_shift")
        return replace(
            self, rows=df.withColumn(name, value).drop("_scale", "_shift", "_carried")
        )

    def _running(
        self,
        window_aggs: dict[str, Column],
        block_aggs: dict[str, Column],
        carry_agg: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedScan":
        block_results = self.rows.groupBy(*self.keys, _BLOCK_COLUMN).agg(
            *[value.alias(name) for name, value in block_aggs.items()]
        )
        carry_exprs = {f"_carried_{name}": carry_agg(name) for name in block_aggs}
        block_window = _cumulative_window(
            [*self.keys, _BLOCK_COLUMN], self.order, Window.currentRow
        )
        df = self._with_carries(self.rows, block_results, carry_exprs).withColumns(
            {
                name: combine(value.over(block_window), col(f"_carried_{name}"))
                for name, value in window_aggs.items()
            }
        )
        return replace(self, rows=df.drop(*carry_exprs))

    def _with_carries(
        self, df: DataFrame, block_results: DataFrame, carry_exprs: dict[str, Column]
    ) -> DataFrame:
        preceding_window = _cumulative_window(self.keys, [_BLOCK_COLUMN], -1)
        carries = block_results.select(
            *self.keys,
            _BLOCK_COLUMN,
            count("*").over(preceding_window).alias("_earlier"),
            *[
                value.over(preceding_window).alias(name)
                for name, value in carry_exprs.items()
            ],
        )
        carries = carries.filter(col("_earlier") > 0).drop("_earlier")
        return df.join(broadcast(carries), [*self.keys, _BLOCK_COLUMN], "left")


def _cumulative_window(
    keys: Sequence[str], order: Sequence[str], frame_end: int
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _compose_affine_steps(
    steps: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Replace each row's ``_scale`` and ``_shift`` with the composition of its group's steps through that row."""
    row_index = row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    steps = (
        steps.repartition(*keys)
        .withColumn("_place", row_index)
        .sortWithinPartitions(*keys, *order)
    )
    return steps.mapInArrow(_prefix_scan_batches, steps.schema).drop("_place")


def _prefix_scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a Hillis-Steele (doubling) prefix scan, prepending the previous batch's last result to each batch."""
    last_scale, last_shift = 1.0, 0.0
    for batch in batches:
        scale = np.concatenate(
            [[last_scale], batch["_scale"].to_numpy(zero_copy_only=False)]
        )
        shift = np.concatenate(
            [[last_shift], batch["_shift"].to_numpy(zero_copy_only=False)]
        )
        index_in_group = np.concatenate([[0], batch["_place"].to_numpy()])
        max_lookback = np.minimum(index_in_group, np.arange(len(index_in_group)))
        stride = 1
        while (active_indices := np.flatnonzero(max_lookback >= stride)).size:
            shift[active_indices] += (
                scale[active_indices] * shift[active_indices - stride]
            )
            scale[active_indices] *= scale[active_indices - stride]
            stride *= 2
        last_scale, last_shift = scale[-1], shift[-1]
        for name, values in (("_scale", scale), ("_shift", shift)):
            batch = batch.set_column(
                batch.schema.get_field_index(name), name, pa.array(values[1:])
            )
        yield batch
