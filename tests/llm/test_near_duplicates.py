"""Test near-duplicate clustering against brute-force pairwise comparison of full shingle sets."""

import itertools
import random

import pytest

from beatbook.llm import near_duplicates
from beatbook.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from beatbook.llm.queries import near_duplicate_groups
from beatbook.llm.sketches import SimilarityConfig
from tests.building import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.building import (
    make_corpus_dir,
    documents,
    lower,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    spaced_words,
)


def brute_force_clusters(rows: list[tuple], shingle_size: int) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = tuple(spaced_words(lower(text)))
        return {
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}

    shingle_sets = [build_shingles(text) for _, text, _ in rows]
    clusters = [{index} for index in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            for index in merged:
                clusters[index] = merged
    min_ids = (
        min({rows[index][0] for index in cluster} - {None}, default=None)
        for cluster in clusters
    )
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def mutate_text(rng: random.Random, text: str, mutation_rate: float) -> str:
    return " ".join(
        generate_text(rng, 1) if rng.random() < mutation_rate else word
        for word in text.split()
    )


def make_borderline_rows() -> list[tuple]:
    """Build variants above and below the similarity threshold, a long transitive chain and texts sharing a passage."""
    rng, texts = random.Random(0), []
    for size in [1, 2, 3, 6, 10, 20, 40, 60, 70, 150, 150, 600]:
        original = generate_text(rng, size)
        texts += [mutate_text(rng, original, rng.uniform(0, 0.09)) for _ in range(25)]
    chain_words = generate_text(rng, 400).split()
    passage = generate_text(rng, 60)
    texts += [" ".join(chain_words[start : start + 91]) for start in range(0, 300, 10)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 60))}" for _ in range(60)]
    texts += [
        "a b c d e",
        "A B\tC d e f",
        "u v w x",
        "u v w x y",
        "É",
        "é",
        "x x",
        "x x x x",
    ]
    rng.shuffle(texts)
    return make_document_rows(texts) + make_edge_case_rows() + [(None, texts[7], None)]


def test_clusters_match_brute_force(spark, tmp_path):
    rows = make_borderline_rows()
    expected = brute_force_clusters(rows, 2)
    assert 100 < sum(row[-1] for row in expected) < 300
    assert_same_rows(
        collect_rows(near_duplicate_groups(spark, make_corpus_dir(tmp_path, rows))),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_splitting_posting_lists_into_many_cells_preserves_clusters(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_CELL_NODES", 4)
    rows = make_borderline_rows()
    clusters_df = group_near_duplicates(
        documents(spark, tmp_path, rows), SimilarityConfig(shingle_words=3)
    )
    assert_same_rows(collect_rows(clusters_df), brute_force_clusters(rows, 3))


def test_deduplication_keeps_one_row_per_cluster_including_large_clusters(
    spark, tmp_path
):
    """Pairwise comparison of the large cluster would take 200 million comparisons in each of 30 posting lists."""
    original = generate_text(random.Random(1), 60)
    large_cluster = [(10_000 + i, f"{original} {i}", None) for i in range(20_000)]
    edge_cases = make_edge_case_rows()
    duplicates = [
        (7, f"{edge_cases[3][1]} more", "a"),
        (7, f"{edge_cases[3][1]} more", "b"),
        (None, original, None),
    ]
    docs = documents(spark, tmp_path, large_cluster + edge_cases + duplicates)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [large_cluster[0], duplicates[0], *edge_cases[:3], *edge_cases[5:]]
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "text", "source")), expected
    )


def test_near_misses_of_large_cluster_are_pruned_without_losing_matches(
    spark, tmp_path, monkeypatch
):
    def make_variant(prefix: str, n_shared: int, n_added: int) -> str:
        return " ".join(
            [
                *(f"w{i}" for i in range(n_shared)),
                *(f"{prefix}x{i}" for i in range(n_added)),
            ]
        )

    large_cluster = [make_variant(f"c{n}", 90, 1) for n in range(200)]
    near_misses = [make_variant(f"m{n}", 78, 12) for n in range(400)]
    # Each is exactly 80% similar to one near miss, except the last ten, which are just below the threshold.
    neighbors = [
        f"{make_variant(f'm{n}', 78, 2)} {make_variant(f'p{n}', 0, 10)}"
        for n in range(10)
    ]
    neighbors += [
        f"{make_variant(f'm{n}', 78, 10)} {make_variant(f'p{n}', 0, 20)}"
        for n in range(10, 20)
    ]
    neighbors += [
        f"{make_variant(f'm{n}', 78, 10)} {make_variant(f'p{n}', 0, 21)}"
        for n in range(20, 30)
    ]
    rows = make_document_rows(large_cluster + near_misses + neighbors)
    original_links = near_duplicates._links
    candidate_counts = []

    def spy_on_links(docs, blocks, similarity):
        candidate_counts.append(
            blocks.selectExpr("sum(size(probes) + size(targets))").first()[0]
        )
        return original_links(docs, blocks, similarity)

    monkeypatch.setattr(near_duplicates, "_CELL_NODES", 16)
    monkeypatch.setattr(near_duplicates, "_links", spy_on_links)
    clusters_df = group_near_duplicates(
        documents(spark, tmp_path, rows), SimilarityConfig(shingle_words=1)
    )
    expected = brute_force_clusters(rows, 1)
    assert sum(row[-1] for row in expected) == 1 + len(near_misses) + 10
    assert_same_rows(collect_rows(clusters_df), expected)
    assert max(candidate_counts) <= 4 * len(rows)


def test_rejects_sketch_size_too_small_for_false_negative_rate():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=4)
