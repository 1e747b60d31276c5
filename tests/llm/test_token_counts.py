"""Test token counts against encoding each full text directly with the tokenizer."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from beatbook.llm.queries import token_counts
from beatbook.llm.token_counts import count_tokens
from tests.building import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.building import (
    make_corpus_dir,
    documents,
    make_document_rows,
    make_edge_case_rows,
)

# Pre-tokenizer edge cases: contractions, whitespace variants, digits and a special token.
FRAGMENTS = [
    *(
        "the",
        "The",
        "'s",
        "'",
        "ll",
        "42",
        "é",
        "ß",
        "漢",
        "😀",
        ".",
        "...",
        "|",
        "<",
        "-",
        "_",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u2003",
    ),
    *("\u3000", "\u180e", "\u200b", "<|endoftext|>", "<|endof"),
]


@pytest.fixture(scope="module")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizers' files", False
        )
    return Path(os.environ["TOKENIZER_DIR"])


def make_fuzz_rows() -> list[tuple]:
    rng = random.Random(0)
    return make_document_rows(
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3000)
    )


def expected_token_counts(rows: list[tuple], tokenizer_path: Path) -> list[tuple]:
    texts = [text or "" for _, text, _ in rows]
    if tokenizer_path.suffix == ".model":
        tokens = SentencePieceProcessor(model_file=str(tokenizer_path)).encode(texts)
    else:
        tokenizer = Tokenizer.from_file(str(tokenizer_path))
        tokens = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    return [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, tokens)
    ]


def test_counts_match_reference_tokenizer(spark, tmp_path, tokenizer_dir):
    rows = (
        make_fuzz_rows()
        + make_edge_case_rows("x" * 50_000)
        + [(1, " a" * 512, None), (2, " a" * 513, None)]
    )
    expected = expected_token_counts(rows, tokenizer_dir / "byte_bpe_50k.json")
    counts_df = token_counts(spark, make_corpus_dir(tmp_path, rows))
    assert_same_rows(
        collect_rows(counts_df), [(*row, row[2] > 512) for row in expected]
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_each_tokenizer_with_high_lookup_miss_rate(
    spark, tmp_path, tokenizer_dir, capsys, name
):
    rows = make_fuzz_rows() + [(None, None, None)]
    tokenizer_path = tokenizer_dir / name
    docs = documents(spark, tmp_path, rows)
    counts_df = count_tokens(docs, str(tokenizer_path), table_size=3, sample_rows=50)
    assert_same_rows(
        collect_rows(counts_df), expected_token_counts(rows, tokenizer_path)
    )
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
