"""Helpers for processing Arrow string arrays within a task, in slices of bounded byte size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Group items into consecutive index ranges whose sizes sum to about ``target_size``. Items are never split."""
    range_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(sizes)]
    )


def text_ranges(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Group whole texts into consecutive index ranges of about ``target_bytes`` bytes each."""
    return split_ranges_by_size(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def positions_in_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and zero-based position in its group, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return all words in order, with the index of each word's text."""
    word_lists = pc.ascii_split_whitespace(texts)
    non_empty = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    return (
        word_lists.flatten().filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to a text column without nulls. It must return one value per input text."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[start:end]) for start, end in text_ranges(texts)]
        )

    return arrow_udf(apply_in_slices, result_type)(text)
