"""Hard negative mining for contrastive training: find rows with other labels that score nearly as high as a positive.

Scores are exact integers, so results do not depend on summation order or partitioning. Every anchor is compared with
every row, in tiles: each task buffers one size-bounded strip of anchors, streams one strip of candidate rows, and
keeps only the top k per anchor. Pairs are never materialized as rows, and strips are assigned by ID hash, so frequent
labels or vectors do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyfolio.llm.packed_products import inner_products, quantize
from tallyfolio.llm.text_arrays import split_ranges_by_size
from tallyfolio.storage.scratch import materialize

QUANTIZATION_SCALE = 256
NUM_POSITIVES = 5
NUM_NEGATIVES = 10

# Percent of the positive's score. Lower scores give little training signal; higher ones are often mislabeled positives.
NEGATIVE_BAND = (30, 90)

# Sizes in vector components; each row counts as its length plus _ROW_OVERHEAD. None of them affects the result.
_ROW_OVERHEAD = 64
HELD_COMPONENTS = 1 << 22
STREAMED_COMPONENTS = 1 << 26
_ANCHOR_CHUNK_SIZE = 1 << 15
_CANDIDATE_CHUNK_SIZE = 1 << 17

_INT64_INFO = np.iinfo(np.int64)
_MATCH_SCHEMA = "anchor_id long, band long, vec_id long, score long"


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = NUM_POSITIVES,
    negatives: int = NUM_NEGATIVES,
    band: tuple[int, int] = NEGATIVE_BAND,
    scale: float = QUANTIZATION_SCALE,
) -> DataFrame:
    """Build training triplets from ``rows`` (``vec_id``, ``embedding``, ``label``) for each row matching ``is_anchor``.

    A row's score is its inner product with the anchor, after quantizing each component ``x`` to ``floor(scale * x)``.
    Rows rank by descending score, then ascending ID. An anchor's positives are the top ``positives`` other rows with
    its label. For each positive, the top ``negatives`` rows with other labels whose score lies within ``band``
    (inclusive) are returned as ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
    ``positive_score`` and ``negative_score``. A positive that scores below zero has no negatives.

    Rows are dropped if the ID, label or vector is null, or if any component is null or non-finite after scaling.
    Rows are deduplicated by ID, keeping the minimum by label and vector. Vectors may differ in length and are treated
    as zero-padded. Pairs whose score overflows a long are skipped. Empty input returns no rows, and extra columns
    are used only to evaluate ``is_anchor``.
    """
    if min(positives, negatives) < 1 or not 0 <= band[0] < band[1] <= 100:
        raise ValueError(
            "Ask for at least one positive and one negative, and for a band within 0 to 100 percent."
        )
    search = _TiledSearch.over(_select_valid_vectors(rows, is_anchor, scale), scale)
    anchors = search.rows.filter("is_anchor")

    unbounded_band = struct(
        lit(_INT64_INFO.min).alias("low"), lit(_INT64_INFO.max).alias("high")
    )
    top_positives = search.best(
        anchors.withColumn("bands", array(unbounded_band)), positives, same_label=True
    )
    sorted_positives = sort_array(
        collect_list(struct("rank", "vec_id", "score"))
    ).alias("positives")
    top_positives = materialize(
        top_positives.groupBy("anchor_id").agg(sorted_positives), "positives"
    )

    def compute_band(positive: Column) -> Column:
        low, high = (
            positive["score"].cast("decimal(20,0)") * percent / 100 for percent in band
        )
        return struct(
            ceil(low).cast("long").alias("low"), floor(high).cast("long").alias("high")
        )

    bands = top_positives.select(
        col("anchor_id").alias("vec_id"),
        transform("positives", compute_band).alias("bands"),
    )
    triplets = search.best(
        anchors.join(bands, "vec_id"), negatives, same_label=False
    ).join(top_positives, "anchor_id")
    positive = get("positives", col("band").cast("int"))
    return triplets.select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        col("score").alias("negative_score"),
    )


def _select_valid_vectors(
    rows: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    is_finite = forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) < float("inf")
    )
    rows = rows.filter(col("vec_id").isNotNull() & col("label").isNotNull() & is_finite)
    min_row = F.min(struct("label", "embedding", is_anchor.alias("is_anchor"))).alias(
        "least"
    )
    return (
        rows.groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(min_row)
        .select("vec_id", "least.*")
    )


@dataclass(frozen=True)
class _TiledSearch:
    """Exhaustive top-k search over materialized ``rows``, tiled into ``anchor_strips`` by ``row_strips`` partitions."""

    rows: DataFrame
    scale: float
    anchor_strips: int
    row_strips: int

    @classmethod
    def over(cls, rows: DataFrame, scale: float) -> _TiledSearch:
        """Materialize the rows and use the largest strips within the size limits, unless cores would be left idle."""
        rows = materialize(rows, "labelled-vectors")
        row_size = size("embedding") + _ROW_OVERHEAD
        anchor_size, total_size = (
            rows.agg(F.sum(when(col("is_anchor"), row_size)), F.sum(row_size))
            .fillna(1)
            .first()
        )
        anchor_strips = math.ceil(anchor_size / HELD_COMPONENTS)
        cores_per_strip = (
            rows.sparkSession.sparkContext.defaultParallelism / anchor_strips
        )
        return cls(
            rows,
            scale,
            anchor_strips,
            math.ceil(max(total_size / STREAMED_COMPONENTS, cores_per_strip)),
        )

    def best(self, anchors: DataFrame, how_many: int, same_label: bool) -> DataFrame:
        """Return the top ``how_many`` rows, with their ``rank``, for each ``band`` in each anchor's ``bands``."""

        def assign_tiles(
            df: DataFrame,
            hash_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            df = df.withColumn(
                hash_col,
                pmod(xxhash64(lit(hash_col), "vec_id"), lit(n_buckets)).cast("int"),
            )
            return df.withColumn(
                replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
            )

        anchor_axis = ("anchor_strip", self.anchor_strips)
        row_axis = ("row_strip", self.row_strips)
        tiled = assign_tiles(anchors, *anchor_axis, *row_axis).unionByName(
            assign_tiles(self.rows, *row_axis, *anchor_axis), True
        )
        tile = (col("anchor_strip") * self.row_strips + col("row_strip")).alias("tile")
        tiled = tiled.select(
            tile,
            col("bands").isNull().alias("streamed"),
            "vec_id",
            "label",
            "embedding",
            "bands",
        )
        tiled = tiled.repartitionById(self.anchor_strips * self.row_strips, "tile")
        search = partial(_search_tiles, self.scale, how_many, same_label)
        anchor_label = when(~col("streamed"), col("label"))
        matches = tiled.sortWithinPartitions(
            "tile", "streamed", anchor_label, "vec_id"
        ).mapInArrow(search, _MATCH_SCHEMA)
        rank = row_number().over(
            Window.partitionBy("anchor_id", "band").orderBy(desc("score"), "vec_id")
        )
        return matches.withColumn("rank", rank).filter(col("rank") <= how_many)


class _VectorBatch:
    """A batch of rows from one tile, quantized for computing inner products."""

    def __init__(self, rows: pa.RecordBatch, scale: float) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"]
        self.groups = quantize(rows["embedding"], scale)


class _TopCandidates:
    """Running top-k candidates per score band for a batch of anchors. Candidates must arrive in ascending ID order."""

    def __init__(
        self, anchors: pa.RecordBatch, scale: float, how_many: int, same_label: bool
    ) -> None:
        self.anchors = _VectorBatch(anchors, scale)
        self.how_many = how_many
        self.same_label = same_label
        self.owner = pc.list_parent_indices(anchors["bands"]).to_numpy()
        self.low, self.high = (
            np.array(bound) for bound in anchors["bands"].flatten().flatten()
        )
        self.band, self.ids, self.scores = np.empty((3, 0), np.int64)

    def offer(self, candidates: _VectorBatch) -> None:
        """Merge candidates into each band's top k. A full band accepts only those above its k-th score, usually few."""
        scores = inner_products(self.anchors.groups, candidates.groups)[self.owner]
        in_band = (scores >= self.low[:, None]) & (scores <= self.high[:, None])
        band, candidate_idx = np.nonzero(
            in_band & self._eligible(candidates)[self.owner]
        )
        scores = np.append(self.scores, scores[band, candidate_idx].astype(np.int64))
        band = np.append(self.band, band)
        ids = np.append(self.ids, candidates.ids[candidate_idx])
        order = np.lexsort((~scores, band))
        rank = np.arange(len(order)) - np.searchsorted(band[order], band[order])
        top_idx = order[rank < self.how_many]
        kth_idx = order[rank == self.how_many - 1]
        self.band, self.ids, self.scores = band[top_idx], ids[top_idx], scores[top_idx]
        self.low[band[kth_idx]] = np.minimum(scores[kth_idx], _INT64_INFO.max - 1) + 1

    def found(self) -> pa.RecordBatch:
        """Return the top candidates, each with the index of its band in the anchor's ``bands``."""
        anchor_idx = self.owner[self.band]
        columns = [
            self.anchors.ids[anchor_idx],
            self.band - np.searchsorted(self.owner, anchor_idx),
            self.ids,
            self.scores,
        ]
        return pa.record_batch(columns, ["anchor_id", "band", "vec_id", "score"])

    def _eligible(self, candidates: _VectorBatch) -> np.ndarray:
        anchor_codes, candidate_codes = (
            pc.index_in(side.labels, self.anchors.labels)
            for side in (self.anchors, candidates)
        )
        labels_match = (
            anchor_codes.to_numpy()[:, None] == candidate_codes.fill_null(-1).to_numpy()
        )
        return (
            labels_match & (self.anchors.ids[:, None] != candidates.ids)
            if self.same_label
            else ~labels_match
        )


def _search_tiles(
    scale: float, how_many: int, same_label: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, chunks in groupby(
        _split_tile_batches(batches), lambda chunk: chunk["tile"][0].as_py()
    ):
        collectors = []
        for chunk in chunks:
            if not chunk["streamed"][0].as_py():
                collectors.append(_TopCandidates(chunk, scale, how_many, same_label))
            elif same_label:
                # Anchors are sorted by label, so each anchor chunk matches only a few of the candidate rows.
                for collector in collectors:
                    if matching_rows := chunk.filter(
                        pc.is_in(chunk["label"], collector.anchors.labels)
                    ):
                        collector.offer(_VectorBatch(matching_rows, scale))
            elif collectors:
                candidates = _VectorBatch(chunk, scale)
                for collector in collectors:
                    collector.offer(candidates)
        yield from (collector.found() for collector in collectors)


def _split_tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of either anchors or candidates from one tile, sized so products fit in CPU cache."""
    for batch in batches:
        tile = batch["tile"].to_numpy()
        streamed = batch["streamed"].to_numpy(zero_copy_only=False)
        sizes = batch["embedding"].value_lengths().to_numpy() + _ROW_OVERHEAD
        boundaries = np.flatnonzero((np.diff(tile) != 0) | np.diff(streamed)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            for chunk_start, chunk_end in split_ranges_by_size(
                sizes[start:end],
                _CANDIDATE_CHUNK_SIZE if streamed[start] else _ANCHOR_CHUNK_SIZE,
            ):
                yield batch[start + chunk_start : start + chunk_end]
