"""Test tokenization against the underlying tokenizer, and sequence packing against a brute-force reference."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tallyfolio.llm import packing, queries, recipe, tokens
from tallyfolio.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.corpus import (
    collect_and_check_passthrough,
    generate_text,
    table,
    to_tuples,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(recipe.TOKENIZER_FILENAME))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def get_sequence_lengths(placements: list[tuple], window: int) -> list[int]:
    """Return sequence lengths from (sequence_id, offset, length) rows, asserting no gaps, overlaps or overflow."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    totals = []
    for pieces in sequences.values():
        *starts, total = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == starts and total <= window
        totals.append(total)
    return totals


def test_each_token_belongs_to_exactly_one_piece(spark, corpus, encode):
    expected = Counter()
    for doc_id, text, _ in corpus.rows:
        token_ids = encode(text)
        for start in range(0, len(token_ids), 2048):
            piece = token_ids[start : start + 2048]
            expected[doc_id, start, len(piece), zlib.crc32(piece), len(token_ids)] += 1
    packed = queries.packed_pieces(spark, corpus.folder).toArrow()
    assert (
        Counter(
            to_tuples(packed, "doc_id", "start", "length", "ids_crc32", "doc_tokens")
        )
        == expected
    )
    lengths = get_sequence_lengths(
        to_tuples(packed, "sequence_id", "offset", "length"), 2048
    )
    assert sum(lengths) >= 0.95 * 2048 * len(lengths)


def test_text_chunking_preserves_token_ids(spark, encode):
    rng = Random(1)
    fragments = [
        *" \n\t\r\x0b\x1c\x85    　.,'sSt1é×Жɏ«€あ\U0001f600",
        "  ",
        "'re",
        "word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    pieces = tokenize_into_pieces(
        table(spark, enumerate(texts)),
        resolve_tokenizer_path(recipe.TOKENIZER_FILENAME),
        2048,
        1,
    )
    assert dict(to_tuples(pieces, "doc_id", "token_ids")) == dict(
        enumerate(encode(text).tobytes() for text in texts)
    )


@pytest.mark.parametrize("block_bytes", [1, 500, 1 << 20])
def test_token_ids_are_independent_of_block_size(monkeypatch, encode, block_bytes):
    monkeypatch.setattr(tokens, "BLOCK_BYTES", block_bytes)
    texts = ["", "", *[generate_text(i, i) for i in range(40)], ""]
    encoder = tokens._CachingEncoder(
        Path(resolve_tokenizer_path(recipe.TOKENIZER_FILENAME)).read_text(
            encoding="utf-8"
        )
    )
    actual = {
        row: [*token_ids[start:end], 1]
        for first_row, token_ids, offsets in encoder.encode(pa.array(texts))
        for row, (start, end) in enumerate(pairwise(offsets), first_row)
    }
    assert actual == {row: encode(text).tolist() for row, text in enumerate(texts)}


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            table(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 8, 1
        )


def test_each_placement_minimizes_sum_of_squares():
    rng, window = Random(2), 16
    packer = packing.SumOfSquaresPacker(window)
    fill_levels = Counter()

    def compute_placement_cost(sequence_id: int, length: int) -> int:
        level_counts = Counter((fill_levels + Counter({sequence_id: length})).values())
        return sum(count**2 for level, count in level_counts.items() if level < window)

    for length in rng.choices(range(1, window + 1), k=300):
        candidates = [
            sequence_id
            for sequence_id in range(len(fill_levels) + 1)
            if fill_levels[sequence_id] + length <= window
        ]
        best = min(
            (compute_placement_cost(sequence_id, length), -fill_levels[sequence_id])
            for sequence_id in candidates
        )
        sequence_id, offset = packer.place(length)
        assert (
            compute_placement_cost(sequence_id, length),
            -offset,
        ) == best and offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length


def test_packing_is_independent_of_input_partitioning(spark, monkeypatch, tiny_batches):
    monkeypatch.setattr(packing, "LANE_PIECES", 100)
    piece_columns = {
        "start": lit(0),
        "length": col("doc_id") * 7 % 31 + 1,
        "offset": lit("replaced"),
    }
    pieces = table(spark, [(i % 500, "") for i in range(600)]).withColumns(
        piece_columns
    )
    columns = ("sequence_id", "offset", "length", "doc_id")
    input_dfs = (pieces, pieces.repartition(5))
    baseline, repartitioned = (
        collect_and_check_passthrough(packing.pack_pieces(df, 32), *columns)
        for df in input_dfs
    )
    assert (
        sorted(baseline) == sorted(repartitioned)
        and len({sequence_id % 6 for sequence_id, *_ in baseline}) == 6
    )
    assert sum(get_sequence_lengths([row[:3] for row in baseline], 32)) == sum(
        n % 500 * 7 % 31 + 1 for n in range(600)
    )


def test_pieces_with_invalid_lengths_get_null_offsets(spark):
    pieces = spark.createDataFrame(
        [(1, 0, size) for size in (None, 0, 9, 8)],
        "doc_id long, start long, length int",
    )
    assert dict(to_tuples(packing.pack_pieces(pieces, 8), "length", "offset")) == {
        None: None,
        0: None,
        9: None,
        8: 0,
    }


def test_documents_round_trip_through_padded_sequences(spark, encode):
    texts = {doc_id: generate_text(doc_id, doc_id) for doc_id in range(30)}
    pieces = tokenize_into_pieces(
        table(spark, texts.items()),
        resolve_tokenizer_path(recipe.TOKENIZER_FILENAME),
        32,
        1,
    )
    packed = packing.pack_pieces(pieces, 32)
    sequences = {}
    for row in packing.assemble_sequences(packed, 32, pad_id=70_000).collect():
        sequences[row.sequence_id] = token_ids = np.frombuffer(
            row.token_ids, "<u4"
        ).tolist()
        assert token_ids[row.n_tokens :] == [70_000] * (
            0 if row.n_tokens.bit_count() == 1 else 32 - row.n_tokens
        )
    reconstructed = defaultdict(list)
    placements = to_tuples(packed, "doc_id", "start", "sequence_id", "offset", "length")
    for doc_id, _, sequence_id, offset, length in sorted(placements):
        reconstructed[doc_id] += sequences[sequence_id][offset : offset + length]
    assert reconstructed == {
        doc_id: encode(text).tolist() for doc_id, text in texts.items()
    }


def test_duplicate_pieces_rarely_share_a_sequence(spark):
    pieces = spark.range(6000).selectExpr(
        "id div 2 AS doc_id", "0 AS start", "pmod(hash(id div 2), 600) + 1 AS length"
    )
    placement_counts = Counter(
        to_tuples(packing.pack_pieces(pieces, 2048), "doc_id", "sequence_id")
    )
    assert sum(copies > 1 for copies in placement_counts.values()) < 15


def test_assemble_sequences_keeps_null_doc_ids_and_handles_empty_input(spark):
    rows = [
        (0, 0, None, 1, bytes(4)),
        (0, 1, 7, 1, bytes(4)),
        (None, None, 8, 9, bytes(36)),
    ]
    packed = spark.createDataFrame(
        rows,
        "sequence_id long, offset long, doc_id long, length long, token_ids binary",
    )
    assert to_tuples(packing.assemble_sequences(packed, 8), "doc_ids", "offsets") == [
        ([None, 7], [0, 1])
    ]
    assert packing.assemble_sequences(packed.limit(0), 8).isEmpty()
