"""Tests for index-based contamination detection against a brute-force n-gram scan."""

import hashlib
import random

import pytest

from beatbook.llm.corpus import read_benchmark, read_documents
from beatbook.llm.decontamination import drop_contaminated, find_contamination
from beatbook.llm.phrase_index import build_index
from beatbook.llm.queries import benchmark_overlap
from tests.building import LARGE_DATA_SETTINGS, collect_rows, settings
from tests.comparison import assert_same_rows
from tests.llm.building import (
    make_corpus_dir,
    documents,
    make_document_rows,
    make_edge_case_rows,
    plain_words,
)

PASSAGE = "One two three four five six seven eight nine ten eleven"


def expected_overlap(
    doc_id: int | None, text: str | None, benchmark: list[tuple]
) -> tuple:
    words = tuple(plain_words(text))
    matched_positions = set()
    matched_ids = set()
    for item_id, item in benchmark:
        item = tuple(plain_words(item))
        ngram_size = min(len(item), 10)
        ngrams = {
            item[i : i + ngram_size] for i in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words) - ngram_size + 1):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    digest = hashlib.sha256(",".join(sorted_ids).encode()).hexdigest()
    return (
        doc_id,
        len(words),
        len(matched_positions),
        len(sorted_ids),
        digest,
        bool(matched_positions),
    )


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> tuple[str, list[tuple]]:
    """Build a corpus with a tiny vocabulary so that n-grams overlap, repeat and nearly match."""
    rng = random.Random(0)

    def generate_repetitive_text(n_words: int) -> str:
        return "".join(rng.choice(["a ", "A, ", "b-", "é\n"]) for _ in range(n_words))

    benchmark = [
        (item_id, generate_repetitive_text(rng.randint(8, 16)))
        for item_id in range(5, 15)
    ]
    benchmark += [(1, PASSAGE), (1, "Lone"), (100, PASSAGE), (2, "c " * 12), (3, "É x")]
    benchmark += [(None, "no name"), (20, None), (21, "?!"), (22, "never seen at all")]
    texts = [generate_repetitive_text(rng.randint(0, 200)) for _ in range(60)]
    texts += [
        "c " * 9,
        "c " * 500,
        "LONE",
        "alone",
        "é x",
        "É X",
        "has no name",
        PASSAGE[4:-7],
    ]
    texts += ["lone lone", "x lone Lone LONE x lone"]
    rows = make_document_rows(texts) + make_edge_case_rows(PASSAGE.upper())
    # Two texts with the same ID, which would falsely match an n-gram if their postings were merged.
    rows += [
        (500, PASSAGE.replace("two", "x"), None),
        (500, PASSAGE.replace("six", "x"), None),
    ]
    folder = make_corpus_dir(
        tmp_path_factory.mktemp("leaks"), rows, benchmark=benchmark
    )
    return folder, [
        expected_overlap(doc_id, text, benchmark) for doc_id, text, _ in rows
    ]


@pytest.mark.parametrize(
    "sizes", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_overlap_matches_brute_force_scan(spark, corpus, sizes):
    folder, expected = corpus
    assert 20 < sum(row[-1] for row in expected) < len(expected) - 20
    with settings(spark, sizes):
        assert_same_rows(
            collect_rows(benchmark_overlap(spark, folder).drop("n_near_items")),
            expected,
        )


def test_drop_contaminated_keeps_only_clean_rows(spark, corpus):
    folder, expected = corpus
    docs = read_documents(spark, folder)
    clean_df = drop_contaminated(docs, read_benchmark(spark, folder))
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_rows(clean_df.select("doc_id")),
        [row[:1] for row in expected if not row[-1]],
    )


def test_finds_spans_and_near_matches_with_stored_index(spark, tmp_path):
    texts = ["x red green blue pink x", "red blue green pink", "red green x blue pink"]
    texts += ["red green x x x blue pink", "red green pink"]
    docs = documents(spark, tmp_path, make_document_rows(texts))
    index = build_index(docs, str(tmp_path / "index"))
    assert index.count() == 25
    benchmark = spark.createDataFrame(
        [("colours", "red green blue pink")], ["item_id", "text"]
    )
    assert sorted(
        collect_rows(find_contamination(docs, benchmark, slop=1, index=index))
    ) == [
        (0, 6, [(1, 5)], ["colours"], []),
        (1, 4, [], [], ["colours"]),
        (2, 5, [], [], ["colours"]),
        (3, 7, [], [], []),
        (4, 3, [], [], []),
    ]
