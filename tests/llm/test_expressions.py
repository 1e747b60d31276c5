"""Tests for span expressions and batch hashing against pure Python equivalents."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit, transform

from beatbook.llm import batches
from beatbook.llm.expressions import match_spans, replace_spans, prefix_sums
from tests.llm.building import make_edge_case_rows, plain_words, spaced_words


def test_prefix_sums_across_block_boundaries(spark):
    arrays = [list(range(size)) for size in [*range(20), 1000]]
    df = spark.createDataFrame([(numbers,) for numbers in arrays], "numbers array<int>")
    actual = [totals for (totals,) in df.select(prefix_sums(col("numbers"))).collect()]
    assert actual == [
        list(itertools.accumulate(numbers, initial=0)) for numbers in arrays
    ]


def test_span_matching_and_replacement_use_code_point_offsets(spark):
    texts = ["", "none", "12", "😀1é22 \ufeff3\ufeff", "\ufeffa1", "7 " * 50_000]
    spans = match_spans(col("text"), "[0-9]+")
    replacements = transform(
        spans, lambda span: span.withField("replacement", lit("<№>"))
    )
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, matches, new_text in df.select(
        "text", spans, replace_spans(df.text, replacements)
    ).collect():
        assert list(map(tuple, matches)) == [
            match.span() for match in re.finditer("[0-9]+", text)
        ]
        assert new_text == re.sub("[0-9]+", "<№>", text)


def test_batch_tokenization_matches_regex_tokenization():
    texts = [text for _, text, _ in make_edge_case_rows("It's A-OK.")] * 2
    for word_bytes, tokenize in (batches.NOT_SPACE, spaced_words), (
        batches.ALPHANUMERIC,
        plain_words,
    ):
        actual = []
        for batch in batches.iter_text_batches(pa.array(texts)):
            starts, ends, offsets = batch.words(word_bytes)
            words = [word.lower() for word in batch.slices(starts, ends)]
            actual += [words[start:end] for start, end in itertools.pairwise(offsets)]
        assert actual == [
            [word.encode().lower() for word in tokenize(text)] for text in texts
        ]


def test_hashes_match_only_for_identical_byte_ranges():
    rng = random.Random(0)
    chunks = [b"\0", b"a", b"aaaaaaaa", b"bbbbbbbb"]
    words = [b"".join(rng.choices(chunks, k=rng.randint(1, 7))) for _ in range(30_000)]
    offsets = batches.counts_to_offsets(np.array([len(word) for word in words]))
    hashes = batches.hash_ranges(b"".join(words), offsets[:-1], offsets[1:]).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))
