"""Pack document pieces into training sequences using sum-of-squares bin packing.

The algorithm is from Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin packing"
(2006). It keeps the open bins (context windows) spread over many fill levels, so that most pieces find an exact fit.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyfolio.llm.tokens import TOKEN_DTYPE
from tallyfolio.operators.joins import repartition_for_fanout

# Each lane (hash bucket) ends with some partly filled bins: larger lanes need less padding, smaller ones give more tasks.
LANE_PIECES = 8192


class SumOfSquaresPacker:
    """Online bin packer for one stream of pieces. ``levels[h]`` is the number of open bins holding ``h`` tokens."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self.opened = 0
        self._at_level: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the bin that minimizes the sum of squared level counts; return the bin id and offset."""
        level = self._best_level(length)
        if level:
            bin_id = self._at_level[level].pop()
            self.levels[level] -= 1
        else:
            bin_id, self.opened = self.opened, self.opened + 1
        if level + length < self.window:
            self._at_level[level + length].append(bin_id)
            self.levels[level + length] += 1
        return bin_id, level

    def _best_level(self, length: int) -> int:
        """Return the lowest-cost fill level, preferring the highest on ties. The sum excludes empty and full bins."""
        source_counts = self.levels[: self.window - length + 1]
        target_counts = self.levels[length:]
        cost_delta = np.where(source_counts > 0, 1.0 - 2 * source_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * target_counts[:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def pack_pieces(
    pieces: DataFrame, window: int, expected_pieces: int | None = None, seed: int = 0
) -> DataFrame:
    """Assign each piece (``doc_id``, ``start``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    A seeded hash buckets the pieces into lanes of about ``LANE_PIECES``, and each lane is packed online in
    pseudorandom order. The result is therefore independent of input partitioning and deterministic across task retries.
    Pass ``expected_pieces`` (an estimate is fine) to avoid counting the input. Sequence ids are unique but have gaps.

    Duplicate pieces are numbered so that each copy gets its own sort key within the lane, and a model rarely sees the
    same text twice in one sequence. Pieces with a null id are also packed. Pieces whose length is null or outside 1 to
    ``window`` get nulls in both new columns. Other columns pass through, and existing ``sequence_id`` and ``offset``
    columns are replaced. Empty input produces empty output.
    """
    n_lanes = max(
        1,
        math.ceil(
            (pieces.count() if expected_pieces is None else expected_pieces)
            / LANE_PIECES
        ),
    )
    piece_hash = xxhash64(
        lit(seed), "doc_id", "start", "length", *({"token_ids"} & set(pieces.columns))
    )
    rows = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        pmod(piece_hash, lit(n_lanes)).alias("lane"),
        piece_hash.alias("draw"),
        when(col("length").between(1, window), col("length").cast("long")).alias(
            "length"
        ),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane = packer = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for lane, length in zip(
                batch["lane"].to_pylist(), batch["length"].to_pylist()
            ):
                if lane != current_lane:
                    current_lane = lane
                    packer = SumOfSquaresPacker(window)
                bin_id, offset = packer.place(length) if length else (None, None)
                sequence_ids.append(bin_id * n_lanes + lane if length else None)
                offsets.append(offset)
            assignments = [
                pa.array(values, pa.int64()) for values in (sequence_ids, offsets)
            ]
            yield pa.record_batch(
                [batch["row"], *assignments], ["row", "sequence_id", "offset"]
            )

    schema = rows.select("row").schema.add("sequence_id", "long").add("offset", "long")
    copy_number = row_number().over(Window.partitionBy("lane", "draw").orderBy(lit(0)))
    partitioned = repartition_for_fanout(rows, "lane").withColumn(
        "turn", xxhash64("draw", copy_number)
    )
    packed = partitioned.sortWithinPartitions("lane", "turn").mapInArrow(
        pack_partition, schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, padded ``token_ids``, and its pieces' ``doc_ids`` and ``offsets``.

    A sequence is padded to ``window`` unless its length is a power of two, which a trainer can batch as is.
    Null ids are preserved in ``doc_ids``, unassigned pieces are dropped, and empty input produces empty output.
    """
    sequences = packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id")
    sequences = sequences.agg(
        sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padding = lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            token_ids, (padded_length * TOKEN_DTYPE.itemsize).cast("int"), padding
        ).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
