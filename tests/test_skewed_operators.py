"""Check that joins, row numbering and run collapsing stay correct and balanced under key skew."""

import itertools
import random

import pytest
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, spark_partition_id

from beatbook.operators.joins import lookup_join, many_to_many_join, salted_join
from beatbook.operators.ordering import with_position, with_running_total
from beatbook.operators.runs import collapse_runs
from beatbook.operators.sizing import (
    BROADCAST_BYTES_SETTING,
    COLLECTED_ROWS_SETTING,
    collect_if_small,
    fits_broadcast,
)
from beatbook.plans.income.per_person import compute_income_per_person
from tests.building import collect_rows, settings
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def facts(spark):
    key_expr = "CASE WHEN id % 10 < 8 THEN 0 WHEN id % 100 = 8 THEN NULL ELSE id % 700 END AS key"
    return spark.range(4000, numPartitions=4).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(600).selectExpr("nullif(id % 500, 9) AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, how):
    expected_df = facts.join(lookup, "key", how)
    assert_same_rows(
        collect_rows(salted_join(facts, lookup, ["key"], how)),
        collect_rows(expected_df),
    )


def test_large_lookup_join_skips_broadcast_and_distributes_hot_key(
    facts, lookup, capsys
):
    joined_df = lookup_join(facts, lookup, ["key"])
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    baseline_df = facts.join(lookup, "key")
    assert (
        largest_partition_share(joined_df) < 0.5 < largest_partition_share(baseline_df)
    )


def test_size_checks_respect_byte_and_row_limits(spark):
    with settings(
        spark, {BROADCAST_BYTES_SETTING: "1000", COLLECTED_ROWS_SETTING: "3"}
    ):
        assert fits_broadcast(spark.range(3))
        assert not fits_broadcast(spark.range(3).selectExpr("repeat('x', 500)"))
        assert collect_if_small(spark.range(3)).num_rows == 3
        assert collect_if_small(spark.range(4)) is None


def test_positions_are_consecutive_and_ties_span_partitions(facts):
    numbered_df = with_position(
        facts.select("key"), [asc_nulls_last("key")], "position"
    )
    keys = sorted(
        (key for key, _ in facts.collect()), key=lambda key: (key is None, key)
    )
    assert collect_rows(numbered_df) == list(enumerate(keys, start=1))
    assert largest_partition_share(numbered_df) < 0.5


def test_partition_count_is_capped(facts, monkeypatch):
    monkeypatch.setattr("beatbook.operators.ordering.MOST_SLICES", 3)
    numbered_df = with_position(facts.select("id"), ["id"], "position")
    assert collect_rows(numbered_df) == [(i + 1, i) for i in range(4000)]
    assert numbered_df.select(spark_partition_id()).distinct().count() == 3


@pytest.mark.parametrize("partition", [[], ["key"]])
def test_running_totals_carry_across_partitions(facts, partition):
    df = facts.dropna().withColumn("weight", col("id") % 7)
    totals, expected = {}, []
    for key, row_id, weight in sorted(df.collect(), key=lambda row: row.id):
        group = key if partition else None
        expected.append((key, row_id, weight, totals.get(group, 0)))
        totals[group] = totals.get(group, 0) + weight
    result_df = with_running_total(df, ["id"], "weight", "sum", partition)
    assert_same_rows(collect_rows(result_df), expected)


def test_runs_are_merged_across_partitions(spark):
    rng = random.Random(0)
    values = {
        "hot": rng.choices("ab", [9, 1], k=400)
        + ["c"] * 500
        + rng.choices("ab", k=200),
        "quiet": ["b", "b", "a"],
        "single": ["a"],
    }
    expected = []
    for key, series in values.items():
        start = 0
        for run_no, (value, run) in enumerate(itertools.groupby(series), start=1):
            end = start + len(list(run))
            next_start = end if end < len(series) else None
            expected.append((key, run_no, value, start, next_start, end - start))
            start = end
    rows = [
        (key, i, value)
        for key, series in values.items()
        for i, value in enumerate(series)
    ]
    df = spark.createDataFrame(rows, "key string, at int, value string")
    assert_same_rows(collect_rows(collapse_runs(df, "key", ["at"], "value")), expected)


def test_many_to_many_join_matches_plain_join_with_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr("beatbook.operators.joins.TILE_SIDE", 4)
    counts = {
        "both": (30, 41),
        "left": (90, 1),
        "right": (2, 70),
        "lone": (50, 0),
        None: (9, 9),
    }
    counts["rare"] = (2, 1)
    sides = (
        [(key, n) for key in counts for n in range(counts[key][side])]
        for side in (0, 1)
    )
    left, right = (
        spark.createDataFrame(rows, ["key", name]) for rows, name in zip(sides, "ab")
    )
    assert_same_rows(
        collect_rows(many_to_many_join(left, right, "key")),
        collect_rows(left.join(right, "key")),
    )


def test_income_join_distributes_zip_code_skewed_on_both_sides(spark):
    zip_codes_df = spark.range(6000).selectExpr(
        "string(if(id % 3 = 0, 99999, id)) AS zip_code"
    )
    census_df = zip_codes_df.withColumn(
        "average_household_size", expr("string(1 + rand(0))")
    )
    income_df = zip_codes_df.withColumn("estimated_median_income", lit("$1,000"))
    joined_df = compute_income_per_person(census_df, income_df).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 2000**2 + 4000
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 3
