"""Test the corpus queries on the sample corpus and on empty tables."""

import pytest

from beatbook.llm import queries
from beatbook.llm.corpus import read_labels
from beatbook.plain_sql import sql_for
from beatbook.workspace import run_concurrently
from tests.building import collect_rows
from tests.comparison import assert_matches_sql
from tests.llm.building import make_corpus_dir, make_document_rows

ALL_QUERIES = [
    queries.secret_findings,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.quality_grades,
    queries.token_counts,
    queries.source_mix,
    queries.near_duplicate_groups,
    queries.license_labels,
    queries.pseudonymized_documents,
    queries.rule_verdicts,
]


def test_queries_match_reference_sql_on_sample_corpus(spark, city_dir):
    def check_query(query) -> None:
        assert_matches_sql(query(spark, city_dir), sql_for(query), city_dir)

    assert (
        len(
            run_concurrently(
                spark, check_query, [query for query in ALL_QUERIES if sql_for(query)]
            )
        )
        == 3
    )


@pytest.mark.parametrize(
    "query, right",
    [
        (queries.toxicity_scores, "predicted = toxic"),
        (queries.quality_grades, "int(kept) = quality"),
    ],
)
def test_held_out_accuracy_on_sample_corpus(spark, city_dir, query, right):
    held_out_df = (
        query(spark, city_dir)
        .filter("held_out")
        .join(read_labels(spark, city_dir), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({right}))").first()[0] >= 0.93


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = make_corpus_dir(tmp_path, [])
    assert run_concurrently(
        spark, lambda query: collect_rows(query(spark, data_dir)), ALL_QUERIES
    ) == [[]] * len(ALL_QUERIES)


def test_no_documents_are_rejected_without_labels_or_benchmark(spark, tmp_path):
    data_dir = make_corpus_dir(tmp_path, make_document_rows(["Some words.", None]))
    pass_conditions = {
        queries.toxicity_scores: "predicted = 0",
        queries.quality_grades: "kept",
        queries.benchmark_overlap: "NOT contaminated",
    }
    pass_counts = run_concurrently(
        spark,
        lambda q: q(spark, data_dir).filter(pass_conditions[q]).count(),
        list(pass_conditions),
    )
    assert pass_counts == [2, 2, 2]
