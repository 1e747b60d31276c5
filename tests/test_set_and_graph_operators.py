"""Test connected components, set similarity, itemsets and fuzzy matching against brute force."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import collect_list, sort_array

from beatbook.operators.components import connected_components
from beatbook.operators.itemsets import frequent_itemsets
from beatbook.operators.similarity import candidate_pairs, find_most_similar
from beatbook.operators.spelling import find_closest_spelling
from tests.building import collect_rows, settings
from tests.comparison import assert_same_rows


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    nodes = list(range(4000))
    random.Random(0).shuffle(nodes)
    expected = nodes[:1500], sorted(nodes[1500:3000]), nodes[3000:-1], nodes[-1:]
    shuffled, ordered, star, self_loop = expected
    edges = [
        *itertools.pairwise(shuffled),
        *itertools.pairwise(ordered),
        (*self_loop, *self_loop),
    ]
    edges += [(star[0], leaf) for leaf in star[1:]]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long")
        )
    actual = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in actual) == sorted(map(sorted, expected))


def test_candidate_pairs_share_at_least_three_items(spark):
    rng = random.Random(0)
    vocabulary = [f"{code:03}" for code in range(800)]
    sets = [
        sorted(rng.sample(vocabulary, rng.choice([12, 12, 30]))) for _ in range(8000)
    ]
    sets[1] = sets[0][1:]
    rows = [
        (set_id, codes, set_id if set_id % 2 else None)
        for set_id, codes in enumerate(sets)
    ]
    df = spark.createDataFrame(rows, "set long, codes array<string>, target long")
    pairs = collect_rows(candidate_pairs(df))
    assert (0, 1) in pairs and len(set(pairs)) == len(pairs) < 4000
    assert all(len({*sets[query]} & {*sets[target]}) >= 3 for query, target in pairs)


def test_most_similar_matches_brute_force_for_all_set_sizes(spark):
    rng = random.Random(1)
    vocabulary = [f"{code:03}" for code in range(150)]
    bases = [
        rng.sample(vocabulary, size)
        for size in [*range(1, 26), 36, 48, 90]
        for _ in range(2)
    ]

    def generate_variants(num_per_base: int) -> list[tuple]:
        def perturb(base):
            retained = rng.sample(base, len(base) - rng.randint(0, len(base) // 4))
            added = rng.sample(vocabulary, rng.randint(0, len(base) // 6 + 1))
            return tuple(sorted({*retained, *added}))

        return sorted({perturb(base) for base in bases for _ in range(num_per_base)})

    queries = generate_variants(12)
    targets = generate_variants(4)
    expected = []
    for query in map(set, queries):
        scores = [
            Fraction(len(query & {*target}), len(query | {*target}))
            for target in targets
        ]
        if max(scores) >= Fraction(3, 4):
            best_index = scores.index(max(scores))
            overlap = len(query & {*targets[best_index]})
            expected.append((sorted(query), best_index, overlap, float(max(scores))))
    result_df = find_most_similar(
        spark.createDataFrame([(codes,) for codes in queries], "codes array<string>"),
        spark.createDataFrame(list(enumerate(targets)), "id long, codes array<string>"),
        "id",
    )
    assert 100 < len(expected) < len(queries)
    assert_same_rows(collect_rows(result_df), expected)


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(2)
    baskets = [
        (sorted(rng.sample("abcdefgh", rng.randint(0, 5))), 1) for _ in range(80)
    ]
    baskets += [(list("abcxyz"), 4), (list("abcxyz"), 2), (list("qr"), 5)]
    counts = Counter()
    for items, weight in baskets:
        for size in range(1, len(items) + 1):
            counts.update(dict.fromkeys(itertools.combinations(items, size), weight))
    df = spark.createDataFrame(baskets, "items array<string>, weight long")
    expected = [(list(items), count) for items, count in counts.items() if count >= 6]
    assert_same_rows(
        collect_rows(frequent_itemsets(df, "items", "weight", least=6)), expected
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("many_words", [False, True])
def test_closest_spelling_minimizes_edit_distance(spark, request, many_words):
    if many_words:
        request.getfixturevalue("as_if_large")
    rng = random.Random(3)
    words = {"".join(rng.choices("ABÑD😀", k=rng.randint(1, 14))) for _ in range(60)}
    misspelled = {
        word[:2] + word[3:] + rng.choice(["", "A", "XY"]) for word in sorted(words)
    }
    names = misspelled | {"", "ZZZ"}
    result_df = find_closest_spelling(
        spark.createDataFrame([(name,) for name in names], "name string"),
        "name",
        spark.createDataFrame([(word,) for word in (*words, None)], "word string"),
    )
    closest = {
        name: min((edit_distance(name, word), word) for word in words) for name in names
    }
    assert_same_rows(
        collect_rows(result_df),
        [(name, word, distance) for name, (distance, word) in closest.items()],
    )
