"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyfolio.llm import quality, recipe
from tests.llm.corpus import (
    folder,
    make_edge_case_rows,
    collect_and_check_passthrough,
    generate_text,
    table,
    to_tuples,
    words,
)


def read_stage_results(output_dir, *columns: str) -> list[list[tuple]]:
    return [
        to_tuples(pq.read_table(max((output_dir / name).iterdir())), *columns)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]


def test_stages_preserve_schema_and_pack_all_mixed_rows(spark, corpus, tmp_path):
    pieces = corpus_pipeline.run(spark, corpus.folder, str(tmp_path)).collect()
    docs = spark.read.parquet(f"{corpus.folder}/documents.parquet")
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / name / "attempt-1"))
        assert stage_df.dtypes == docs.dtypes
        assert (
            "n_chars" not in docs.columns
            or stage_df.filter("n_chars != length(text)").isEmpty()
        )
    filtered, line_deduped, near_deduped, mixed = map(
        Counter, read_stage_results(tmp_path, "doc_id")
    )
    assert (
        filtered == line_deduped >= near_deduped
        and mixed.keys() <= near_deduped.keys()
        and bool(mixed) == bool(corpus.rows)
    )
    assert Counter((piece.doc_id,) for piece in pieces if piece.start == 0) == mixed
    assert sum(len(piece.token_ids) for piece in pieces) == 4 * sum(
        p.doc_tokens for p in pieces if p.start == 0
    )


def test_applies_each_stage_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch, capsys
):
    footer = "Subscribe to our made-up newsletter"
    original = generate_text(0, 4000).replace("\n", " ")
    rows = [
        (doc_id, f"{generate_text(doc_id)}\n{footer}", "small") for doc_id in (1, 2, 3)
    ]
    rows += [
        (4, "spam " * 50, "small"),
        (5, original, "large"),
        (6, f"{original} more", "large"),
    ]
    data_dir = folder(tmp_path, rows)
    output_dir = tmp_path / "out"

    def interrupt_stage(spark, docs, sf_dir):
        (output_dir / "source_mixing/attempt-1").mkdir(parents=True)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:3], ("source_mixing", interrupt_stage)],
        )
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    corpus_pipeline.run(spark, data_dir, str(output_dir))
    assert [
        len(list((output_dir / name).iterdir())) for name, _ in corpus_pipeline.STAGES
    ] == [1, 1, 1, 2, 1]

    filtered, line_deduped, near_deduped, mixed = read_stage_results(
        output_dir, "doc_id", "text"
    )
    assert sorted(dict(filtered)) == [1, 2, 3, 5, 6] and sorted(dict(near_deduped)) == [
        1,
        2,
        3,
        5,
    ]
    assert [doc_id for doc_id, text in line_deduped if footer in text] == [3]
    assert sorted(doc_id for doc_id, _ in mixed if doc_id < 5) == [1, 1, 2, 2, 3, 3]

    corpus_pipeline.main(["--input", data_dir, "--output", str(output_dir)])
    reported_counts = {
        name: int(count)
        for name, count in map(str.split, capsys.readouterr().out.splitlines())
    }
    pieces, sequences = (
        pq.read_table(output_dir / name / "attempt-1")
        for name in ("packing", "sequences")
    )
    assert list(reported_counts.values()) == [
        6,
        5,
        5,
        4,
        len(mixed),
        len(pieces),
        len(sequences),
    ]
    assert sum(sequences["n_tokens"].to_pylist()) == sum(pieces["length"].to_pylist())
    assert not (output_dir / "packing/attempt-2").exists()


def test_input_or_config_change_forces_rerun_and_persists_quality_ledger(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    output_dir = tmp_path / "out"
    for num_docs in (3, 5):
        data_dir = folder(
            tmp_path,
            [
                (0, "too short"),
                *[(doc_id, generate_text(doc_id)) for doc_id in range(1, num_docs + 1)],
            ],
        )
        assert corpus_pipeline.run(spark, data_dir, str(output_dir)).count() == num_docs
    for window in (recipe.WINDOW, 512):
        monkeypatch.setattr(recipe, "WINDOW", window)
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    assert len(list((output_dir / "quality_rules").iterdir())) == 3
    ablations_df = quality.compute_rule_ablations(
        spark.read.parquet(str(output_dir / "quality_ledger/attempt-3"))
    )
    assert dict(to_tuples(ablations_df.filter("regained > 0"), "rule", "regained")) == {
        "too_short": 1
    }


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    rows = make_edge_case_rows()
    assert stage(spark, table(spark, []), "").isEmpty()
    result_df = stage(spark, table(spark, rows), "")
    if name == "packing":
        assert Counter(to_tuples(result_df.filter("start = 0"), "doc_id")) == Counter(
            row[:1] for row in rows
        )
        return
    actual = Counter(collect_and_check_passthrough(result_df))
    blank_rows = Counter(row for row in actual.elements() if not words(row[1]))
    emptied_rows = Counter([(None, "", None), (-(2**63), "", "B")])
    assert actual.keys() <= {*rows, *emptied_rows}
    assert {
        "quality_rules": not blank_rows and actual[8, generate_text(8), "a"] == 2,
        "line_dedup": blank_rows
        == Counter(row for row in rows if not words(row[1])) + emptied_rows,
        "simhash_near_dedup": blank_rows == Counter([(1, None, "a")])
        and max(actual.values()) == 1,
        "source_mixing": actual[1, None, "a"] == 2
        and actual[8, generate_text(8), "a"] == 4,
    }[name]
