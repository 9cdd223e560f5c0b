"""Token blocks, n-gram extraction and a backoff automaton for n-gram language model scoring."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyfolio.llm.text_arrays import split_words

# End-of-text token, which also marks the start of the next text. Hashed as the empty string, which is never a word.
END_KEY = xxhash.xxh64_intdigest(b"")

_ROOT_STATE = 0
_TOKENS_PER_LANE = 128


class NgramLevel(NamedTuple):
    """A block's distinct n-grams of one length, with their 64-bit hash ``keys``, in order of first occurrence.

    ``history`` and ``suffix`` index the previous level, giving the n-gram without its last ``word`` and without its
    first word, respectively. ``ending_at`` maps each token position to the n-gram ending there, or -1 if too few
    tokens precede it in the text.
    """

    keys: np.ndarray
    history: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    ending_at: np.ndarray


class TokenBlock(NamedTuple):
    """Concatenated texts, each followed by an end token. ``tokens`` indexes the word hashes in ``vocabulary``."""

    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> tuple[TokenBlock, np.ndarray]:
        """Tokenize ``texts`` with ASCII lowercasing, and return the block and each text's token count."""
        words, text_indices = split_words(pc.ascii_lower(texts))
        words = words.dictionary_encode()
        unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocabulary = np.array(
            [*map(xxhash.xxh64_intdigest, unique_words), END_KEY], np.uint64
        )
        tokens = np.full(len(words) + len(texts), len(unique_words))
        tokens[np.arange(len(words)) + text_indices] = words.indices.to_numpy()
        return (
            cls(vocabulary, tokens),
            np.bincount(text_indices, minlength=len(texts)) + 1,
        )

    def levels(self, order: int) -> Iterator[NgramLevel]:
        """Yield the n-grams of lengths 1 to ``order``. The only context for a text's first token is an end token."""
        end_token = self.tokens[-1]
        zeros = np.zeros(len(self.vocabulary), np.int64)
        level = NgramLevel(
            self.vocabulary, zeros, np.arange(len(self.vocabulary)), zeros, self.tokens
        )
        yield level
        for length in range(2, order + 1):
            history = np.roll(level.ending_at, 1)
            positions = np.flatnonzero(
                (history >= 0)
                & ((length == 2) | (np.roll(self.tokens, 1) != end_token))
            )
            hashes = (
                pd.util.hash_array(level.keys)[history[positions]]
                + self.vocabulary[self.tokens[positions]]
            )
            ngram_ids, keys = pd.factorize(hashes)
            ending_at = np.full(len(self.tokens), -1)
            example_pos = np.empty(len(keys), np.int64)
            ending_at[positions], example_pos[ngram_ids] = ngram_ids, positions
            level = NgramLevel(
                keys,
                history[example_pos],
                self.tokens[example_pos],
                level.ending_at[example_pos],
                ending_at,
            )
            yield level


def backoff_mass(history_counts: np.ndarray) -> np.ndarray:
    """Return the pseudo-count that each history reserves for backing off to the lower-order model.

    Witten-Bell smoothing uses the number of distinct words following the history. Here it is estimated from the
    history's count using Heaps' law, so the model needs only counts. Any positive value gives a normalized distribution.
    """
    return 1 + 4 * history_counts**0.75


class BackoffAutomaton:
    """The subset of an n-gram model reachable from a token block, as a weighted automaton with failure arcs.

    Each state is a history seen in training, and the root is the empty history. Each observed n-gram is an arc
    weighted by its interpolated probability. Other words follow the failure arc to the next shorter history. The root
    has an arc for every word, using add-one smoothing. See Allauzen, Mohri and Roark, "Generalized algorithms for
    constructing statistical language models" (2003).
    """

    def __init__(
        self,
        levels: Sequence[NgramLevel],
        counts: Sequence[np.ndarray],
        add_one_total: int,
    ) -> None:
        """Build the automaton. ``counts`` holds the corpus count of each n-gram, with one array per level."""
        self.order = len(levels)
        self.words = len(levels[0].keys)
        self.end = levels[0].ending_at[-1]
        arcs = []
        failure_arcs = [(np.array([_ROOT_STATE]), np.zeros(1))]
        states = targets = np.array([_ROOT_STATE])
        probability = (counts[0] + 1) / add_one_total
        num_states = 1
        for length, (level, count) in enumerate(zip(levels, counts), 1):
            if length > 1:
                history_counts = counts[length - 2]
                mass = backoff_mass(history_counts)[level.history]
                probability = (count + mass * probability[level.suffix]) / (
                    history_counts[level.history] + mass
                )
            labels = states[level.history] * self.words + level.word
            targets = targets[level.suffix]
            if length < self.order:
                failure_arcs.append(
                    (targets, -np.log10(1 + count / backoff_mass(count)))
                )
                states = num_states + np.arange(len(count))
                num_states = num_states + len(count)
                targets = np.where(
                    (count > 0) & ((level.word != self.end) | (length == 1)),
                    states,
                    targets,
                )
            has_arc = (count > 0) | (length == 1)
            arcs.append(
                (labels[has_arc], targets[has_arc], np.log10(probability[has_arc]))
            )
        labels, self.arc_target, self.arc_weight = map(np.concatenate, zip(*arcs))
        self.failure_target, self.failure_weight = map(
            np.concatenate, zip(*failure_arcs)
        )
        self._arcs = pd.Index(labels)

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, backing off until an arc matches. Return the next states and log10 weights."""
        states = states.copy()
        weights = np.zeros(len(words))
        pending = np.arange(len(words))
        while pending.size:
            arcs = self._arcs.get_indexer(states[pending] * self.words + words[pending])
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.arc_weight[arcs]
            states[matched] = self.arc_target[arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in a single left-to-right pass.

        A state depends only on the last ``order - 1`` tokens, so the sequence is split into vectorized lanes that
        each start with that many tokens of context. The number of steps is therefore independent of text length.
        """
        context_size = self.order - 1
        padded = np.pad(
            tokens,
            (context_size, -len(tokens) % _TOKENS_PER_LANE),
            constant_values=self.end,
        )
        starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        states = np.full(len(starts), _ROOT_STATE)
        weights = np.empty((context_size + _TOKENS_PER_LANE, len(starts)))
        for offset in range(len(weights)):
            states, weights[offset] = self.step(states, padded[starts + offset])
        return weights[context_size:].T.ravel()[: len(tokens)]
