"""Test source mixing against sequential block allocation and target word counts."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from beatbook.llm.mixing import MixConfig, apply_mix, plan_mix
from beatbook.llm.queries import source_mix
from tests.building import LARGE_DATA_SETTINGS, collect_rows, settings
from tests.comparison import assert_same_rows
from tests.llm.building import (
    make_corpus_dir,
    documents,
    make_edge_case_rows,
    generate_text,
    spaced_words,
)


def test_targets_are_capped_at_three_epochs_and_excess_is_redistributed(
    spark, tmp_path
):
    # Sorted by code point with nulls last, the sources get weights 1, 2, 3, 1, 2 and 3.
    sizes = {
        "B": [600, 300],
        "a": [20, 30],
        "b": [10],
        "z": [0],
        "é": [160],
        None: [100, 180],
    }
    rows = [(None, "w " * size, source) for source in sizes for size in sizes[source]]
    mix_df = source_mix(spark, make_corpus_dir(tmp_path, rows))
    assert_same_rows(
        collect_rows(mix_df.groupBy("source", "source_size", "target").sum("taken")),
        [
            ("B", 900, 1220 / 6, 203),
            ("a", 50, 150.0, 150),
            ("b", 10, 30.0, 30),
            ("z", 0, 0.0, 0),
            ("é", 160, 1220 / 3, 407),
            (None, 280, 610.0, 610),
        ],
    )


def test_mix_with_edge_case_rows_meets_targets_and_is_deterministic(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, rng.randrange(600)), rng.choice("aaabcdef"))
        for n in range(400)
    ]
    rows += make_edge_case_rows()
    actual = source_mix(spark, make_corpus_dir(tmp_path / "a", rows)).collect()
    expected_sizes = [(doc_id, len(spaced_words(text))) for doc_id, text, _ in rows]
    assert_same_rows([row[:2] for row in actual], expected_sizes)
    sampled_words = Counter()
    for row in actual:
        sampled_words[row.source, row.target] += row.taken
        assert row.taken <= 3 * row.size
        assert (
            not row.size
            or abs(row.taken / row.size - row.target / row.source_size) <= 1
        )
    assert all(
        count == pytest.approx(target, abs=0.5)
        for (_, target), count in sampled_words.items()
    )

    with settings(spark, LARGE_DATA_SETTINGS):
        rerun_df = source_mix(spark, make_corpus_dir(tmp_path / "b", rows[::-1]))
        assert_same_rows(collect_rows(rerun_df), list(map(tuple, actual)))


def test_blocks_are_allocated_by_highest_quotient_and_only_last_blocks_are_partial(
    spark, tmp_path
):
    rng = random.Random(1)
    weights = {"a": 5, "b": 2, "c": 2, "d": 1, "e": 0}
    rows = [
        (n, f" {generate_text(rng, 25)}\n{generate_text(rng, 15)}", "abcde"[n % 5])
        for n in range(50)
    ]
    docs = documents(spark, tmp_path, rows)
    weight_col = lit(list(weights.values()))[(col("source_rank") - 1).cast("int")]
    config = MixConfig(block_words=16, least_blocks=1, shard_blocks=7)
    plan = plan_mix(docs, weight_col, config)

    remaining_words = {source: 200 * weight for source, weight in weights.items()}
    allocated_blocks = Counter()
    quotas = Counter()
    expected_sizes = {}
    for block in range(124 + 2):
        next_sizes = {
            source: min(16, count) for source, count in remaining_words.items() if count
        }
        selected = max(
            next_sizes,
            key=lambda source: weights[source]
            / (32 * allocated_blocks[source] + next_sizes[source]),
        )
        allocated_blocks[selected] += 1
        remaining_words[selected] -= next_sizes[selected]
        quotas[block // 7, selected] += 1
        expected_sizes[block, selected] = next_sizes[selected]
    assert_same_rows(
        collect_rows(plan.quotas),
        [(*key, n_blocks) for key, n_blocks in quotas.items()],
    )

    block_sizes = Counter()
    sampled_texts = defaultdict(str)
    for chunk in apply_mix(docs, plan).orderBy("mix.first_word").collect():
        block_sizes[chunk.mix.block, chunk.source] += len(spaced_words(chunk.text))
        sampled_texts[chunk.doc_id, chunk.mix.epoch] += chunk.text
        assert (chunk.n_chars, chunk.row) == (len(chunk.text), "row")
    assert (
        block_sizes == expected_sizes
        and sorted(expected_sizes.values()) == [8] * 2 + [16] * 124
    )
    assert all(
        rows[doc_id][1].startswith(text) for (doc_id, _), text in sampled_texts.items()
    )
    assert (
        sum(rows[doc_id][1] != text for (doc_id, _), text in sampled_texts.items()) <= 4
    )

    reseeded_df = plan_mix(docs, weight_col, config._replace(seed=1)).pieces.select(
        "doc.doc_id", "epoch"
    )
    assert set(collect_rows(reseeded_df)) != set(sampled_texts)


def test_sources_smaller_than_one_block_meet_their_targets(spark, tmp_path):
    rows = [(0, "w " * 1000, "large")] + [
        (n, "w w w", f"small {n}") for n in range(1, 41)
    ]
    config = MixConfig(block_words=10, most_small_blocks=1)
    plan = plan_mix(documents(spark, tmp_path, rows), lit(1), config)
    small_sources = [source for _, _, source in rows[1:]]
    assert set(collect_rows(plan.documents.select("target"))) == {(760.0,), (9.0,)}
    sampled_words = dict(collect_rows(plan.pieces.groupBy("source").sum("n_words")))
    assert sampled_words == {"large": 760, **dict.fromkeys(small_sources, 9)}
    assert_same_rows(
        collect_rows(plan.quotas),
        [(0, "large", 76), *((0, name, 1) for name in small_sources)],
    )


def test_every_source_meets_its_target_with_large_corpus_block_size(spark, tmp_path):
    sizes = {"large": 30_000, "middling": 1300, "small": 500, "tiny": 1}
    docs = documents(
        spark, tmp_path, [(size, "w " * size, name) for name, size in sizes.items()]
    )
    plan = plan_mix(docs, lit(1), MixConfig(most_small_blocks=1))
    sampled_words, block_sizes = Counter(), Counter()
    for chunk in apply_mix(docs, plan).collect():
        sampled_words[chunk.source] += len(spaced_words(chunk.text))
        block_sizes[chunk.mix.block, chunk.source] += len(spaced_words(chunk.text))
    assert dict(sampled_words) == {
        "large": 26_398,
        "middling": 3900,
        "small": 1500,
        "tiny": 3,
    }
    assert [block for block, _ in sorted(block_sizes)] == list(range(17))
    assert [
        block_sizes[key] for key in sorted(block_sizes) if key[1] == "middling"
    ] == [2048, 1852]
