"""Tests for the toxicity and quality models on held-out documents."""

import random
import statistics
import zlib

import pytest

from beatbook.llm.quality import grade_quality, train_quality_model
from beatbook.llm.queries import quality_grades, toxicity_model, toxicity_scores
from beatbook.llm.toxicity import drop_toxic, score_toxicity
from beatbook.llm.training import SampleLimits, draw_labelled_sample
from tests.building import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.building import (
    make_corpus_dir,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

# These insults are made up for the tests.
INSULTS = ["grumblewort", "snarfhead", "blörk"]
TOXIC_TEXT = "You Grumblewort snarfhead"


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_toxic_corpus() -> tuple[list[tuple], list[tuple]]:
    """Build document and label rows with an insult in one sentence of every fourth document."""
    rng, texts = random.Random(0), []
    for doc_id in range(600):
        sentences = [generate_text(rng, 8) for _ in range(rng.randint(1, 30))]
        if doc_id % 4 == 0:
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}"
        texts.append(". ".join(sentences))
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(600)]
    labels += [
        (None, 1, 1),
        (1, None, None),
        (2, 1, 7),
        (9001, 1, 1),
        (123456, 1, 1),
        labels[4],
    ]
    return make_document_rows(texts) + make_edge_case_rows(f"! {TOXIC_TEXT}?"), labels


def test_detects_held_out_toxic_documents_and_sentences(spark, tmp_path):
    rows, labels = make_toxic_corpus()
    scored_rows = toxicity_scores(
        spark, make_corpus_dir(tmp_path / "a", rows, labels)
    ).collect()
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            int(any(word in (text or "") for word in INSULTS)),
        )
        for doc_id, text, _ in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.held_out, row.predicted) for row in scored_rows], expected
    )
    toxic_texts = {
        doc_id: text for (doc_id, text, _), row in zip(rows, expected) if row[2]
    }
    for row in scored_rows:
        assert 0 <= row.score <= 1 and len(row.sentences) == row.predicted
        for start, end, _ in row.sentences:
            text = toxic_texts[row.doc_id]
            assert text[start:end] in [TOXIC_TEXT, *text.split(". ")]
            assert text[start:end].endswith(tuple(INSULTS))

    flipped_labels = [
        (n, q, 1 - t if is_held_out(n) and t in (0, 1) else t) for n, q, t in labels
    ]
    rescored_df = toxicity_scores(
        spark, make_corpus_dir(tmp_path / "b", rows[::-1], flipped_labels)
    )
    assert_same_rows(
        collect_rows(rescored_df.select("doc_id", "score")),
        [row[:3:2] for row in scored_rows],
    )


def test_drop_toxic_keeps_clean_documents_of_any_length(spark, tmp_path):
    model = toxicity_model(
        spark, make_corpus_dir(tmp_path / "labelled", *make_toxic_corpus())
    )
    rows = make_edge_case_rows(TOXIC_TEXT) + [
        (1, generate_text(random.Random(1), 200_000).replace("y ", "y. "), None)
    ]
    docs = documents(spark, tmp_path, rows)
    clean_df = drop_toxic(docs, model)
    assert clean_df.dtypes == docs.dtypes
    expected = [row[:2] for row in rows if TOXIC_TEXT not in (row[1] or "")]
    assert_same_rows(collect_rows(clean_df.select("doc_id", "text")), expected)


def test_detects_insults_regardless_of_case_and_unicode_punctuation(spark, tmp_path):
    model = toxicity_model(
        spark, make_corpus_dir(tmp_path / "labelled", *make_toxic_corpus())
    )
    expected_sentences = {
        "DU BLÖRK": ["DU BLÖRK"],
        "such a “snarfhead” again": ["such a “snarfhead” again"],
        "¡snarfhead!": ["snarfhead"],
        "you\u00a0blörk😀": ["you\u00a0blörk"],
        "İẞ 漢字。you blörk！漢字": ["you blörk"],
        "“Élan” — ¿qué? 😀": [],
    }
    scored_df = score_toxicity(
        documents(spark, tmp_path, make_document_rows(expected_sentences)), model
    )
    actual_sentences = {
        text: [text[start:end] for start, end, _ in row.sentences]
        for text, row in zip(expected_sentences, sorted(scored_df.collect()))
    }
    assert actual_sentences == expected_sentences


def test_sample_respects_limits_favours_minority_class_and_keeps_whole_texts(
    spark, tmp_path
):
    docs = documents(
        spark, tmp_path, make_document_rows(["long " * 1000] + ["ten bytes."] * 999)
    )
    labels_df = spark.range(1000).selectExpr("id AS doc_id", "int(id < 100) AS label")
    row_limited = draw_labelled_sample(docs, labels_df, 2, SampleLimits(rows=80))
    assert len(row_limited.texts) == 80 and 25 < row_limited.labels.sum() < 55
    assert (
        row_limited.weights @ row_limited.labels / row_limited.weights.sum()
        == pytest.approx(0.1)
    )
    byte_limited = draw_labelled_sample(
        docs, labels_df, 2, SampleLimits(text_bytes=305)
    )
    assert byte_limited.texts.to_pylist() == ["ten bytes."] * 30


def generate_corrupted_text(rng: random.Random, noise_rate: float) -> str:
    """Generate deliberately corrupted text, adding symbols to each word with probability ``noise_rate``."""
    words = generate_text(rng, 150).split()
    return " ".join(word + "#$" * (rng.random() < noise_rate) for word in words)


def test_quality_model_distinguishes_five_ordinal_grades(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        generate_corrupted_text(rng, [0.95, 0.6, 0.3, 0.1, 0][doc_id % 5])
        for doc_id in range(1000)
    ]
    docs = documents(spark, tmp_path, make_document_rows(texts))
    labels_df = spark.createDataFrame(
        [(n, n % 5) for n in range(700)], "doc_id long, label int"
    )
    model = train_quality_model(docs, labels_df, grades=5)
    assert list(model.thresholds) == sorted(set(model.thresholds))

    held_out_rows = grade_quality(
        docs.filter("doc_id >= 700"), model, least_grade=3
    ).collect()
    assert (
        statistics.mean(
            abs(row.expected_grade - row.doc_id % 5) for row in held_out_rows
        )
        < 0.2
    )
    assert (
        statistics.mean(row.kept == (row.doc_id % 5 >= 3) for row in held_out_rows)
        > 0.97
    )
    tail_probs = [
        row.tail_probability
        for row in sorted(held_out_rows, key=lambda row: row.expected_grade)
    ]
    assert tail_probs == pytest.approx(sorted(tail_probs))


def test_rejects_low_quality_documents_and_grades_edge_case_rows(spark, tmp_path):
    rng = random.Random(1)
    rows = (
        make_document_rows(
            generate_corrupted_text(rng, doc_id % 3 == 0) for doc_id in range(300)
        )
        + make_edge_case_rows()
    )
    labels = [(doc_id, int(doc_id % 3 > 0), 0) for doc_id in range(300)] + [
        (9000, None, 1)
    ]
    graded_rows = quality_grades(
        spark, make_corpus_dir(tmp_path, rows, labels)
    ).collect()
    assert_same_rows([row[:1] for row in graded_rows], [row[:1] for row in rows])
    assert all(
        0 <= row.expected_grade <= 2 and 0 <= row.tail_probability <= 1
        for row in graded_rows
    )
    by_id = {row.doc_id: row for row in graded_rows}
    assert all(by_id[doc_id].kept == (doc_id % 3 > 0) for doc_id in range(300))
    assert by_id[9003].kept and by_id[9000][1:3] == by_id[9001][1:3] == by_id[9002][1:3]
