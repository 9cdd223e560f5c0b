"""Tokenize documents and split the token ids into pieces that fit a context window."""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from tallyfolio.llm.documents import doc_id, text_or_empty
from tallyfolio.llm.text_arrays import positions_in_groups, text_ranges

TOKEN_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_CHUNK_BYTES_PER_CALL = 1 << 13

# Words are deduplicated within blocks of about this size, which bounds task memory regardless of batch size.
BLOCK_BYTES = 1 << 24

# Matches chunks that the pre-tokenizer would not split further, so they can be passed directly to the BPE model.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, window: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the ids into full windows plus a shorter remainder.

    Each piece has ``doc_id``, its ``start`` offset within the document's ``doc_tokens`` ids, its ``length``, and
    ``token_ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only the EOS token, and a long
    text yields as many pieces as needed. Duplicate rows and rows with a null id are tokenized as usual.

    The file must define a byte-level BPE tokenizer. It is broadcast, so executors do not need a local copy. Empty
    input returns no pieces, and other input columns are ignored.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token.")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level(Tokenizer.from_str(tokenizer_json))
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _CachingEncoder(broadcast_json.value)
            for first, ids, offsets in encoder.encode(batch["text"]):
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][first:], ids_with_eos, np.diff(offsets) + 1, window
                )

    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        tokenize, _PIECE_SCHEMA
    )


def _require_byte_level(tokenizer: Tokenizer) -> None:
    pre_tok = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tok, pre_tokenizers.ByteLevel)
        and pre_tok.use_regex
        and not pre_tok.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    added_valid = all(
        re.fullmatch(r"<[^\s.,]+>", tok.content) and not (tok.lstrip or tok.rstrip)
        for tok in added_tokens
    )
    if not is_byte_level or not added_valid or tokenizer.normalizer:
        raise ValueError(
            "The tokenizer must be byte-level, with no normalizer and only added tokens such as <end>."
        )


class _CachingEncoder:
    """Produces the same ids as the tokenizer, but encodes each distinct word only once per block of texts.

    A byte-level tokenizer always starts a token at the whitespace before a word, and at a full stop or comma after a
    letter. Texts can therefore be split into chunks at those boundaries and the chunks' ids concatenated.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The vocabulary maps printable bytes to themselves and all other bytes to consecutive code points from 256.
        printable = set(pre_tokenizers.ByteLevel.alphabet())
        substitutes = map(chr, count(256))
        self.alphabet = "".join(
            chr(byte) if chr(byte) in printable else next(substitutes)
            for byte in range(256)
        )
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.unsure_leads = list(_UNICODE_SPACE_LEAD_BYTES)
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())
            self.unsure_leads.append(token.content.encode()[0])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the first text's index, the concatenated token ids and the per-text offsets for each range of texts."""
        for start, end in text_ranges(texts, BLOCK_BYTES):
            pa.default_memory_pool().release_unused()
            yield from self._encode_block(texts[start:end], start)

    def _encode_block(
        self, texts: pa.Array, first: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        ranges = list(text_ranges(texts))
        chunks, text_offsets = zip(
            *[
                _split_into_chunks(texts[start:end], self.unsure_leads)
                for start, end in ranges
            ]
        )
        indices, dictionary = _dictionary_encode(pa.chunked_array(chunks))
        del chunks
        token_cache = self._encode_each(dictionary)
        cursor = 0
        for (start, _), offsets in zip(ranges, text_offsets):
            chunk_tokens = token_cache.take(
                indices[cursor : cursor + offsets[-1]].to_numpy()
            )
            cursor += offsets[-1]
            yield first + start, chunk_tokens.values.to_numpy(), chunk_tokens.offsets.to_numpy()[
                offsets
            ]

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        parts = [
            self._listed(chunks.filter(plain), self._by_model),
            self._listed(chunks.filter(~plain), self._in_full),
        ]
        return pa.concat_arrays(parts).take(
            np.where(plain, plain.cumsum(), plain.sum() + (~plain).cumsum()) - 1
        )

    def _by_model(self, words: list[str]) -> list[int]:
        byte_chars, _ = codecs.charmap_decode(
            "\n".join(words).encode(), "strict", self.alphabet
        )
        tokenize = self.tokenizer.model.tokenize
        return [
            token.id
            for word in byte_chars.split(self.alphabet[ord("\n")])
            for token in tokenize(word)
        ]

    def _in_full(self, chunks: list[str]) -> list[int]:
        return self.tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def _listed(
        self, chunks: pa.Array, encode: Callable[[list[str]], list[int]]
    ) -> pa.Array:
        """Return a list of token ids per chunk, recovering chunk boundaries from the tokens' byte lengths."""
        parts = [np.empty(0, TOKEN_DTYPE)]
        for start, end in text_ranges(chunks, _CHUNK_BYTES_PER_CALL):
            parts.append(
                np.array(
                    encode(chunks[start:end].to_numpy(zero_copy_only=False).tolist()),
                    TOKEN_DTYPE,
                )
            )
        ids = np.concatenate(parts)
        byte_ends = np.cumsum(pc.binary_length(chunks).to_numpy())
        token_ends = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), byte_ends, side="right"
        )
        return pa.LargeListArray.from_arrays(np.append(0, token_ends), ids)


def _split_into_chunks(
    texts: pa.Array, ambiguous_lead_bytes: list[int]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries and return the chunks with each text's offset into them.

    Whitespace followed by one of ``ambiguous_lead_bytes`` might not precede a word, so it is not a split point.
    """
    texts = pa.concat_arrays([texts]).cast(pa.string())
    _, offsets, buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = np.frombuffer(buffer, np.uint8, offsets[-1])
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (data[spaces + 1] > ord(" ")) & ~np.isin(
        data[spaces + 1], ambiguous_lead_bytes
    )
    is_boundary[punctuation] = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    # Never split at a text's last byte, because the lookahead byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), buffer
    ), np.searchsorted(splits, offsets)


def _dictionary_encode(chunks: pa.ChunkedArray) -> tuple[pa.ChunkedArray, pa.Array]:
    """Return the indices and the dictionary. Uses the system pool because Arrow's own would retain the hash table."""
    parts = pc.dictionary_encode(chunks, memory_pool=pa.system_memory_pool()).chunks
    dictionary = parts[-1].dictionary if parts else pa.array([], pa.string())
    return pa.chunked_array([part.indices for part in parts], pa.int32()), dictionary


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, window: int
) -> pa.RecordBatch:
    doc_index, piece_index = positions_in_groups(-(-doc_tokens // window))
    start = piece_index * window
    length = np.minimum(doc_tokens[doc_index] - start, window)
    offsets = (np.append(0, np.cumsum(length)) * TOKEN_DTYPE.itemsize).astype(np.int32)
    token_ids = pa.Array.from_buffers(
        pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
    columns = [doc_ids.take(doc_index), start, length, doc_tokens[doc_index], token_ids]
    return pa.record_batch(
        columns, ["doc_id", "start", "length", "doc_tokens", "token_ids"]
    )
