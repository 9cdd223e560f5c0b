"""Estimate password strength as the number of guesses needed, in bits.

This follows Wheeler, "zxcvbn: low-budget password strength estimation" (2016): the cost of a value is that of its
minimum-cost segmentation into patterns an attacker would try first, with brute force for the remaining characters.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np

from tallyfolio.llm.periodic_runs import find_runs

# Common passwords, then the placeholders and status words that follow a credential name in documentation and logs.
COMMON_VALUES = """
    password 123456 qwerty admin welcome letmein monkey dragon football baseball iloveyou master sunshine princess
    login shadow superman trustno1 hunter secret token test root user guest default changeme change example sample
    your my the here key api access private pass word value string text name placeholder redacted hidden dummy fake
    none null true false empty undefined required optional missing invalid incorrect wrong expired correct enter
    insert replace new old too short long weak strong not set reset stored encrypted protected todo foo bar
""".split()

# Leetspeak substitutions: digits and symbols mapped to the letters they replace.
LEET_TRANSLATION = str.maketrans("4@3105$7", "aaeiosst")

# US keyboard rows as (unshifted keys, shifted keys, row indent in half-key widths).
KEYBOARD_LAYOUT = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
_KEY_POSITIONS = {
    key: (row, indent + 2 * column)
    for row, (*layers, indent) in enumerate(KEYBOARD_LAYOUT)
    for layer in layers
    for column, key in enumerate(layer)
}
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEARS = ("(?:19|20)[0-9]{2}", "[0-9]{2}")
_DATE_ORDERS = [
    date
    for year in _YEARS
    for date in ((year, _MONTH, _DAY), (_DAY, _MONTH, year), (_MONTH, _DAY, year))
]
# One (regex, number of possible values) pair per date format.
_DATE_PATTERNS = [
    (re.compile(rf"(?=({a}([-/._]?){b}\2{c}))"), 366 * 200) for a, b, c in _DATE_ORDERS
]
_DATE_PATTERNS.append((re.compile("(?=((?:19|20)[0-9]{2}))"), 200))

# Repeat units up to this length are scored eagerly, and longer ones lazily. This does not affect results.
_SHORT_UNIT_LENGTH = 16

# Bits needed to encode which of the four pattern types comes next.
_PATTERN_BITS = 2.0
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_letters,
    string.printable,
)
_FALLBACK_ALPHABET_SIZE = 256
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Segment(NamedTuple):
    """The span ``[start, end)`` of a value, matched as a single ``pattern``."""

    pattern: str
    start: int
    end: int
    bits: float


def brute_force_bits(character: str) -> float:
    """Return the brute-force cost of one character, based on the smallest standard alphabet that contains it."""
    return math.log2(
        next(
            (len(alphabet) for alphabet in _ALPHABETS if character in alphabet),
            _FALLBACK_ALPHABET_SIZE,
        )
    )


def spelling_variants(value: str) -> list[str]:
    """Return the variants used for dictionary matching: lowercased, and lowercased with leetspeak decoded."""
    lowered = value.translate(_LOWER_ASCII)
    return list(dict.fromkeys([lowered, lowered.translate(LEET_TRANSLATION)]))


class _RunStartCandidates:
    """Candidate start positions for a keyboard walk or repeat that is still being extended.

    A run beginning at ``start`` has a fixed cost plus the logarithm of its length. A start is pruned once a later one
    has no higher fixed cost, or an earlier one has no higher total cost, since it can never be optimal again.
    """

    def __init__(self) -> None:
        self._starts: list[tuple[int, float]] = []

    def cheapest(self, start: int, fixed_cost: float, end: int) -> tuple[int, float]:
        """Add the latest possible start, and return the lowest-cost start for ``end`` with its cost."""
        candidates = [
            *(candidate for candidate in self._starts if candidate[1] < fixed_cost),
            (start, fixed_cost),
        ]
        self._starts, min_cost = [], math.inf
        for start, fixed_cost in candidates:
            if (cost := fixed_cost + math.log2(end - start)) < min_cost:
                self._starts.append((start, fixed_cost))
                min_cost = cost
        return self._starts[-1][0], min_cost


class GuessModel:
    """Model of an attacker who tries ``COMMON_VALUES`` first, then additional words in order of 1-based ``ranks``."""

    def __init__(self, ranks: Mapping[str, float] | None = None) -> None:
        extra_ranks = {
            word: len(COMMON_VALUES) + rank for word, rank in (ranks or {}).items()
        }
        self._dictionary = ahocorasick.Automaton()
        self._unit_bits = {}
        for word, rank in (
            extra_ranks | {word: rank for rank, word in enumerate(COMMON_VALUES, 1)}
        ).items():
            self._dictionary.add_word(word, (len(word), math.log2(rank)))
        self._dictionary.make_automaton()

    def bits(self, value: str) -> float:
        """Return log2 of the number of guesses needed to find ``value``."""
        return sum(segment.bits for segment in self.segments(value))

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``.

        A repeat unit can have any length, and each of its rotations is a separate unit with its own cost. Long units
        therefore start with a lower bound and are scored exactly only when selected. If the exact costs match the
        bounds, the segmentation is optimal. Otherwise the search reruns with the newly cached costs.
        """
        matches_by_end = defaultdict(list)
        periods = _find_square_periods(value)
        max_unit_length = _SHORT_UNIT_LENGTH
        for match in self.matches(value):
            matches_by_end[match.end].append(match)
        while True:
            segmentation = _min_cost_segmentation(
                value,
                matches_by_end,
                periods,
                partial(self._known_bits, max_unit_length),
            )
            repeats = [
                (value[start:end], bits)
                for pattern, start, end, bits in segmentation
                if pattern == "repeat"
            ]
            if sum(self._repeat_bits(text) - bits for text, bits in repeats) < 1e-6:
                return segmentation
            max_unit_length *= 2

    def matches(self, value: str) -> Iterator[Segment]:
        """Yield the dictionary and date matches in ``value``. Matches may overlap."""
        for match in chain(self._words(value), _match_dates(value)):
            yield match._replace(bits=match.bits + _PATTERN_BITS)

    def _words(self, value: str) -> Iterator[Segment]:
        lowered = spelling_variants(value)[0]
        for variant in spelling_variants(value):
            for last_index, (length, rank_bits) in self._dictionary.iter(variant):
                span = slice(last_index + 1 - length, last_index + 1)
                n_uppercase = sum(map(str.__ne__, value[span], lowered[span]))
                n_substitutions = sum(map(str.__ne__, variant[span], lowered[span]))
                case_bits = (
                    min(n_uppercase, 1) if value[span].isupper() else n_uppercase
                )
                yield Segment(
                    "word",
                    span.start,
                    span.stop,
                    rank_bits + case_bits + n_substitutions,
                )

    def _known_bits(self, max_unit_length: float, unit: str) -> float | None:
        if unit not in self._unit_bits and len(unit) <= max_unit_length:
            self._unit_bits[unit] = self.bits(unit)
        return self._unit_bits.get(unit)

    def _repeat_bits(self, text: str) -> float:
        """Return the exact cost of a repeat, from its shortest repeating unit and the number of copies."""
        period = (2 * text).index(text, 1)
        return (
            self._known_bits(math.inf, text[:period])
            + math.log2(len(text) / period)
            + _PATTERN_BITS
        )


def _min_cost_segmentation(
    value: str, matches_by_end: Mapping, periods: Mapping, get_unit_bits: Callable
) -> list[Segment]:
    """Segment ``value`` by dynamic programming over prefixes, given matches and square periods keyed by end offset."""
    costs, backpointers = [0.0], [None]
    runs = zip(
        _match_repeats(value, costs, periods, get_unit_bits),
        _match_keyboard_walks(value, costs),
    )
    for end, (repeats, walks) in enumerate(runs, 1):
        brute_force = Segment("brute", end - 1, end, brute_force_bits(value[end - 1]))
        candidates = [*matches_by_end.get(end, ()), *repeats, *walks, brute_force]
        backpointers.append(
            min(
                candidates,
                key=lambda candidate: costs[candidate.start] + candidate.bits,
            )
        )
        costs.append(costs[backpointers[end].start] + backpointers[end].bits)
    segments, end = [], len(value)
    while end:
        segment = backpointers[end]
        end = backpointers[end].start
        if segments and segment.pattern == segments[-1].pattern == "brute":
            next_segment = segments.pop()
            segment = segment._replace(
                end=next_segment.end, bits=segment.bits + next_segment.bits
            )
        segments.append(segment)
    return segments[::-1]


def _find_square_periods(value: str) -> dict[int, list[int]]:
    """Map each end offset to the periods of the squares (two consecutive copies of a unit) that end there."""
    periods = defaultdict(list)
    for start, length, period in find_runs(
        np.array([-1, *map(ord, value), -2]), 2, 2
    ).T.tolist():
        for end in range(start - 1 + 2 * period, start + length):
            periods[end].append(period)
    return periods


def _match_repeats(
    value: str, costs: list[float], periods: Mapping, get_unit_bits: Callable
) -> Iterator[list[Segment]]:
    """For each prefix, yield the lowest-cost repeat of each unit ending there, given the ``costs`` of shorter prefixes.

    If ``get_unit_bits`` has no cost for a unit, the cost added by its first copy is used as a lower bound.
    """
    active_runs: dict[tuple[int, int], tuple[_RunStartCandidates, float]] = {}
    for end in range(1, len(value) + 1):
        repeats = []
        for period in periods.get(end, ()):
            latest_start = end - 2 * period
            if (end, period) not in active_runs:
                unit_bits = (
                    get_unit_bits(value[end - period : end])
                    or costs[end - period] - costs[latest_start]
                )
                active_runs[end, period] = _RunStartCandidates(), unit_bits
            run, unit_bits = active_runs[end + period, period] = active_runs.pop(
                (end, period)
            )
            start, cost = run.cheapest(latest_start, costs[latest_start], end)
            bits = cost - costs[start] - math.log2(period) + unit_bits + _PATTERN_BITS
            repeats.append(Segment("repeat", start, end, bits))
        yield repeats


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, count in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Segment("date", *match.span(1), math.log2(count))


def key_direction(first: str, second: str) -> tuple[int, int] | None:
    """Return the keyboard offset from ``first`` to ``second``, or None if their keys are not adjacent."""
    a = _KEY_POSITIONS.get(first)
    b = _KEY_POSITIONS.get(second)
    return (
        offset
        if a and b and (offset := (b[0] - a[0], b[1] - a[1])) in _ADJACENT_KEY_OFFSETS
        else None
    )


def _match_keyboard_walks(value: str, costs: list[float]) -> Iterator[list[Segment]]:
    """For each prefix, yield the lowest-cost keyboard walk ending there, given the ``costs`` of shorter prefixes.

    A walk is three or more adjacent keys. Its cost covers the first key, the length, and one direction per turn.
    """
    run = _RunStartCandidates()
    prev_direction = None
    turn_bits = 0.0
    initial_bits = (
        math.log2(len(_KEY_POSITIONS) * len(_ADJACENT_KEY_OFFSETS)) + _PATTERN_BITS
    )
    for index, character in enumerate(value):
        direction = key_direction(value[index - 1], character) if index else None
        if direction and prev_direction:
            start, cost = run.cheapest(index - 2, costs[index - 2] - turn_bits, index)
            turn_bits += (direction != prev_direction) * math.log2(
                len(_ADJACENT_KEY_OFFSETS)
            )
            yield [
                Segment(
                    "walk",
                    start,
                    index + 1,
                    cost - costs[start] + turn_bits + initial_bits,
                )
            ]
        else:
            run, turn_bits = _RunStartCandidates(), 0.0
            yield []
        prev_direction = direction
