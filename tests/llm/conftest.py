"""Corpus fixtures shared by all document operator tests."""

from __future__ import annotations

from typing import NamedTuple

import pytest

from tests.llm.corpus import folder, make_edge_case_rows, read_sample_rows


class Corpus(NamedTuple):
    folder: str
    rows: list[tuple]


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, sample_dir, tmp_path_factory) -> Corpus:
    if request.param == "sample":
        return Corpus(sample_dir, read_sample_rows(sample_dir))
    rows = make_edge_case_rows() if request.param == "odd" else []
    return Corpus(folder(tmp_path_factory.mktemp(request.param), rows), rows)


@pytest.fixture
def tiny_batches(settings):
    """Use small Arrow batches, so that groups span batch boundaries as they do at scale."""
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        yield
