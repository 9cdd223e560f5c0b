"""Tests for secret scanning and guess cost estimation. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import math
import re
import time
from functools import cache
from itertools import combinations, groupby, pairwise, takewhile
from random import Random

import pytest
from tallyfolio.llm.guessing import GuessModel, Segment, brute_force_bits, key_direction
from tests.llm.corpus import folder, table, to_tuples

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FIXED_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
STRONG_PASSWORD = "Zq8#vT2!mX5^"
MODEL = GuessModel({"horse": 1, "battery": 2, "staple": 3})


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("correcthorsebatterystaple", "word word word word"),
        ("P@ssw0rd", "word"),
        ("monkey1987-06-24", "word date"),
        ("zxcvbnm2019", "walk date"),
        ("q7Zq7Zq7Zq7Z", "repeat"),
        (f"{STRONG_PASSWORD}dragon", "brute word"),
        ("passwordfghjkl", "word walk"),
        ("dragonbvcxz", "word walk"),
        ("", ""),
    ],
)
def test_values_are_segmented_by_pattern(value, patterns):
    assert [segment.pattern for segment in MODEL.segments(value)] == patterns.split()


def enumerate_walks_and_repeats(value: str):
    for start, end in combinations(range(len(value) + 1), 2):
        substring = value[start:end]
        if len(
            directions := [key_direction(*keys) for keys in pairwise(substring)]
        ) > 1 and all(directions):
            yield Segment(
                "walk",
                start,
                end,
                2
                + math.log2(94 * len(directions) * 6 ** len(list(groupby(directions)))),
            )
        if repeat_match := re.fullmatch(r"(.+?)\1+", substring):
            yield Segment(
                "repeat",
                start,
                end,
                2
                + MODEL.bits(repeat_match[1])
                + math.log2(len(substring) / len(repeat_match[1])),
            )


def test_very_long_walks_and_repeats_are_scored_as_one_segment():
    assert MODEL.bits("a" * 50_000) == pytest.approx(2 + math.log2(26 * 50_000))
    assert MODEL.bits("as" * 25_000) == pytest.approx(2 + math.log2(26 * 26 * 25_000))


def test_segmentation_has_minimum_cost():
    rng = Random(2)
    fragments = [
        "pass",
        "Word",
        "1999",
        "0102",
        "asdf",
        "aaa",
        "h0rse",
        "é",
        "#",
        "7",
        "fghjk",
        "rewq",
        "admin",
        "ssss",
    ]
    for _ in range(600):
        value = "".join(rng.choices(fragments, k=4))
        segments, matches = MODEL.segments(value), [
            *MODEL.matches(value),
            *enumerate_walks_and_repeats(value),
        ]

        @cache
        def enumerate_costs(start: int, value=value, matches=matches) -> set[float]:
            if start == len(value):
                return {0.0}
            transitions = [(start + 1, brute_force_bits(value[start]))] + [
                (m.end, m.bits) for m in matches if m.start == start
            ]
            return {
                bits + suffix_bits
                for end, bits in transitions
                for suffix_bits in enumerate_costs(end)
            }

        assert MODEL.bits(value) == pytest.approx(min(enumerate_costs(0)))
        assert (segments[0].start, segments[-1].end) == (0, len(value))
        assert all(a.end == b.start for a, b in pairwise(segments))


@cache
def plain_bits(value: str) -> float:
    """Return the minimum guess cost over all words, dates, keyboard walks and repeats, scoring repeat units recursively."""
    candidates = list(MODEL.matches(value))
    for start in range(len(value)):
        walk_end = (
            start
            + 1
            + len(
                list(
                    takewhile(
                        lambda keys: key_direction(*keys), pairwise(value[start:])
                    )
                )
            )
        )
        walks = (
            segment
            for segment in enumerate_walks_and_repeats(value[start:walk_end])
            if segment.pattern == "walk" and not segment.start
        )
        candidates += [
            segment._replace(start=start, end=start + segment.end) for segment in walks
        ]
        for period in range(1, (len(value) - start) // 2 + 1):
            unit = value[start : start + period]
            repeat_count = 2
            while (
                value.startswith(unit * repeat_count, start)
                and unit not in (2 * unit)[1:-1]
            ):
                bits = 2 + plain_bits(unit) + math.log2(repeat_count)
                candidates.append(
                    Segment("repeat", start, start + period * repeat_count, bits)
                )
                repeat_count += 1
    candidates += [
        Segment("brute", i, i + 1, brute_force_bits(char))
        for i, char in enumerate(value)
    ]
    costs = [0.0] + [math.inf] * len(value)
    for segment in sorted(candidates, key=lambda segment: segment.start):
        costs[segment.end] = min(
            costs[segment.end], costs[segment.start] + segment.bits
        )
    return costs[-1]


def test_repeats_of_long_units_match_reference():
    assert MODEL.bits(("password" * 4 + "1") * 4) == pytest.approx(13.32, abs=0.01)
    rng, fragments = Random(5), [
        "password",
        "1999",
        "asdf",
        "aaaaa",
        "h0rse",
        "é",
        "#",
        "7",
        "xyxyxy",
        "24.06.87",
    ]
    for length in (17, 33, 34, 47, 64, 90, 131, 200):
        unit = "".join(rng.choices(fragments, k=length))[:length]
        for value in (unit * 3, "admin" + (unit * 4)[7 : -length // 2] + "2020"):
            assert GuessModel({"horse": 1}).bits(value) == pytest.approx(
                plain_bits(value)
            )


def test_very_long_repeats_are_scored_within_time_limit():
    start_time = time.process_time()
    unit = Random(6).randbytes(4500).hex()
    assert MODEL.bits(unit * 5) == pytest.approx(MODEL.bits(unit) + 2 + math.log2(5))
    assert MODEL.bits((unit * 6)[:50_000]) < 1.6 * MODEL.bits(unit)
    assert MODEL.bits(("a" * 9999 + "#") * 5) == pytest.approx(
        4 + math.log2(26 * 9999 * 100 * 5)
    )
    assert time.process_time() - start_time < 60
