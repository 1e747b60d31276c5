"""Helpers for building small test corpora. All texts are synthetic."""

import itertools
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names the operators use internally, added to every test corpus to catch name collisions.
CLASHING_COLUMNS = (
    "_salt blob changed doc findings host kept key label mix n_words origin position replacements "
    "row rules score size source_size spans target term text_hash weight words"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_VOCABULARY = [
    "".join(word) for word in itertools.product("gklmnprst", "aiou", "lmnrstz", "iouy")
]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(_VOCABULARY, k=n_words))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def make_edge_case_rows(injected_text: str = "") -> list[tuple]:
    """Build edge-case (doc_id, text, source) rows, some of which contain ``injected_text``."""
    rng = random.Random(0)
    duplicate_row = (9004, f"{generate_text(rng, 30)} {injected_text}", "odd")
    return [
        (9000, None, None),
        (9001, "", "odd"),
        (9002, " \t\r\n\x0b\x0c", ""),
        (9003, f"{generate_text(rng, 120_000)} {injected_text}", "odd"),
        duplicate_row,
        duplicate_row,
        (9004, generate_text(rng, 30), None),
        (None, f"\ufeff😀 İÉß\u00a0\x00 漢字 {injected_text}", "odd"),
        (None, generate_text(rng, 20), None),
        (None, None, None),
    ]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "plain") for doc_id, text in enumerate(texts)]


def _to_arrow_table(rows: list[tuple]) -> pa.Table:
    ids, texts, sources = zip(*rows) if rows else ([], [], [])
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array([source and "en" for source in sources], pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **{
            name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
        },
        "odd.name": pa.array(
            [[("k", 1)]] * len(rows), pa.map_(pa.string(), pa.int64())
        ),
    }
    return pa.table(columns)


def documents(spark: SparkSession, folder: Path, rows: list[tuple]) -> DataFrame:
    """Write (doc_id, text, source) rows to the documents table in ``folder`` and read it back."""
    return spark.read.parquet(f"{make_corpus_dir(folder, rows)}/documents.parquet")


def make_corpus_dir(
    folder: Path, rows: list[tuple], labels: list = (), benchmark: list = ()
) -> str:
    """Create a corpus data folder with the documents split across three Parquet files."""
    (folder / "documents.parquet").mkdir(parents=True)
    for part in range(3):
        pq.write_table(
            _to_arrow_table(rows[part::3]),
            folder / "documents.parquet" / f"{part}.parquet",
        )
    tables = {
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (benchmark, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, (table_rows, column_types) in tables.items():
        records = [dict(zip(column_types, row)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            folder / f"{name}.parquet",
        )
    return str(folder)
