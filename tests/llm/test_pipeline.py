"""Test the output of each corpus pipeline stage and resuming an interrupted run."""

import random

import pytest

import corpus_pipeline
from tests.building import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.building import (
    make_corpus_dir,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    spaced_words,
)

# The insult and the password are synthetic test values.
INSULT = "grumblewort"
SECRET = "password=made-up-for-a-test"
BENCHMARK_QUESTION = "Which of these four rivers does not flow into the northern sea?"


def test_interrupted_run_resumes_and_applies_every_stage(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 80) + f" {INSULT}." * (doc_id >= 100)
        for doc_id in range(140)
    ]
    texts[1], texts[2] = f"{texts[0]} again", texts[0].upper()
    texts[3] += f" {BENCHMARK_QUESTION}"
    texts[4] += f" {SECRET}"
    rows = make_document_rows(texts) + make_edge_case_rows()
    labels = [(doc_id, 1, int(doc_id >= 100)) for doc_id in range(140)]
    data_dir = make_corpus_dir(
        tmp_path / "data", rows, labels, [(1, BENCHMARK_QUESTION)]
    )
    output_dir = tmp_path / "out"

    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], ("stop", interrupt)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, str(output_dir), "a")
    completed_stages = [(name, interrupt) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[2:])
    mix = corpus_pipeline.run(spark, data_dir, str(output_dir), "a").collect()

    def assert_stage_output(name: str, expected: list[tuple]) -> None:
        stage_df = spark.read.parquet(str(output_dir / "corpus_a" / name / "*"))
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        assert_same_rows(
            collect_rows(stage_df.select("doc_id", "text", "source")), expected
        )

    rows = [row for row in rows if INSULT not in (row[1] or "")]
    assert_stage_output("1_toxicity", rows)
    rows = [row for row in dict.fromkeys(rows) if row[0] not in (1, 2)]
    assert_stage_output("2_near_dedup", rows)
    rows = [row for row in rows if row[0] != 3]
    assert_stage_output("3_decontamination", rows)
    rows = [
        (doc_id, text and text.replace(SECRET, "[REDACTED]"), source)
        for doc_id, text, source in rows
    ]
    assert_stage_output("4_secret_scan", rows)

    total_words = sum(len(spaced_words(text)) for _, text, _ in rows)
    assert sum(len(spaced_words(chunk.text)) for chunk in mix) == pytest.approx(
        total_words, rel=0.001
    )
    assert {chunk.doc_id for chunk in mix if chunk.source == "plain"} == {
        0,
        *range(4, 100),
    }


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, make_corpus_dir(tmp_path, [])).isEmpty()
