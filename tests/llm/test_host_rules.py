"""Tests for text quality metrics against a pure Python reference, and for host-level filtering."""

import random
from collections import Counter

import pytest

from beatbook.llm.host_rules import (
    apply_host_rules,
    extract_host,
    smoothed_failure_rates,
)
from beatbook.llm.queries import rule_verdicts
from tests.building import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.building import (
    make_corpus_dir,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    spaced_words,
)


def expected_text_stats(doc_id: int | None, text: str | None) -> tuple:
    words = tuple(spaced_words(text))
    ngrams = [words[start : start + 5] for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_text_stats_match_python_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "A ", "a\n", "😀#\n", " \n", "a\r\n", "a\u00a0<>\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    texts += [
        f"{'v w x y z ' * 2}{generate_text(rng, n_filler_words)}"
        for n_filler_words in (39, 40)
    ]
    rows = (
        make_document_rows([*texts, "x " * 5, "x " * 6, "x " * 50_000])
        + make_edge_case_rows()
    )
    actual = rule_verdicts(spark, make_corpus_dir(tmp_path, rows)).collect()
    assert_same_rows(
        [row[:7] for row in actual], [expected_text_stats(*row[:2]) for row in rows]
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_smooths_failure_rates_with_method_of_moments_prior(spark):
    # Rates of 0.1, 0.3 and 0.5 have mean 0.3 and variance 0.04, of which 0.021 is sampling variance.
    rows = [(host, i < host) for host in (1, 3, 5) for i in range(10)] + [(None, True)]
    rates_df = smoothed_failure_rates(
        spark.createDataFrame(rows, "host int, rule_failed boolean")
    )
    prior_strength = 0.21 * 0.9 / 0.019 - 1
    expected = [
        (failures + 0.3 * prior_strength) / (10 + prior_strength)
        for failures in (1, 3, 5)
    ]
    assert [row[-1] for row in sorted(collect_rows(rates_df))] == pytest.approx(
        expected
    )


def test_rejects_good_documents_from_large_but_not_small_low_quality_hosts(spark):
    good_text = generate_text(random.Random(0), 30)
    junk_text = " | ".join(map(str, range(30))) + " ||"
    pages = [
        (f"https://fine{n % 30}.example/{n}", junk_text if n < 60 else good_text)
        for n in range(600)
    ]
    pages += [("https://WWW.Farm.example/a", junk_text)] * 400 + [
        ("http://farm.example:80", good_text)
    ] * 200
    pages += [
        ("https://tiny.example", text) for text in (junk_text, junk_text, good_text)
    ]
    pages += [(None, junk_text)] * 50 + [("not a url", good_text)]
    docs = spark.createDataFrame(
        [(0, *page) for page in pages], ["doc_id", "url", "text"]
    )
    result_df = apply_host_rules(docs, extract_host("url"))
    outcomes = set(collect_rows(result_df.select("host", "rule_failed", "kept")))
    assert {host for host, failed, kept in outcomes if kept == failed} == {
        "farm.example"
    }
    assert {("tiny.example", False, True), (None, False, True)} <= outcomes
