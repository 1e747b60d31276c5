"""Test that approximate aggregates and station siting stay within their error bounds of exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from beatbook.plain_sql import sql_for, with_definitions
from beatbook.plans.preparation.enrichment import nearest_division_station
from beatbook.plans.sketches import estimates
from beatbook.plans.stations.siting import best_station_site, relocate_stations
from beatbook.sources.schemas import EXTRACTS
from tests.building import make_data_dir, make_report, collect_rows, write_tables
from tests.comparison import as_tuples, assert_same_rows, run_sql
from tests.geometry import pairwise_distances


@pytest.fixture(params=["city_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(statement: str, data_dir: str) -> list[tuple]:
    return as_tuples(run_sql(with_definitions(statement), data_dir))


def test_distinct_counts_are_within_five_percent(spark, data_dir, tmp_path):
    statement = """
        SELECT area, year, count(*), count(DISTINCT dr_no), count(DISTINCT place) FROM reports
        WHERE area IS NOT NULL AND year IS NOT NULL GROUP BY CUBE (area, year)
    """
    exact_counts = {row[:3]: row[3:] for row in run_reference_sql(statement, data_dir)}
    actual = collect_rows(
        estimates.approx_distinct_counts(spark, data_dir, str(tmp_path))
    )
    assert_same_rows([row[:3] for row in actual], list(exact_counts))
    for row in actual:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)

    sketches_df = spark.read.parquet(str(tmp_path / "distinct_summaries.parquet"))
    for area, year, row_count, *distinct_counts in collect_rows(
        estimates.estimate_distinct(sketches_df.union(sketches_df))
    ):
        assert distinct_counts == pytest.approx(
            exact_counts[area, year, row_count // 2], rel=0.05, abs=2
        )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    reports_df = spark.range(9000, numPartitions=1).selectExpr(
        "string(id) AS dr_no",
        "string(id % 4000) AS address",
        "'North' AS area_name",
        "'01/01/2020 12:00:00 AM' AS date_rptd",
    )
    results = {
        tuple(row[3:])
        for df in (reports_df, reports_df.union(reports_df).repartition(3))
        for row in estimates.estimate_distinct(
            estimates.build_distinct_sketches(df)
        ).collect()
    }
    assert list(results) == [pytest.approx((9000, 4000), rel=0.05)]


def test_distance_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    nearest_pdf = run_sql(sql_for(nearest_division_station), data_dir).to_pandas()
    sorted_distances = (
        nearest_pdf.dropna(subset="distance_km")
        .groupby("division")["distance_km"]
        .agg(sorted)
    )
    actual = collect_rows(estimates.approx_distance_percentiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == sorted_distances.map(len).to_dict()
    for division, n, *percentiles in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            lower_bound = sorted_distances[division][
                max(math.floor((quantile - 0.005) * n), 1) - 1
            ]
            upper_bound = sorted_distances[division][
                min(math.ceil((quantile + 0.005) * n), n) - 1
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_finds_heavy_hitter_addresses_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    exact_counts = Counter(
        {f"{count} BUSY ST": count for count in (50, 99, 100, 150, 199, 200, 201, 5000)}
    )
    exact_counts.update(
        f"{number} QUIET ST" for number in range(200_000 - exact_counts.total())
    )
    addresses = np.random.default_rng(0).permutation(
        [*exact_counts.elements(), " ", ""]
    )
    rows = [{"address": address.lower()} for address in addresses]
    input_dir = write_tables(
        tmp_path, **dict(zip(EXTRACTS, (rows[:150_000], rows[150_000:])))
    )
    actual = collect_rows(estimates.approx_busiest_addresses(spark, input_dir))
    heavy_hitters = {address for address, _, _ in actual}
    assert (
        {a for a in exact_counts if exact_counts[a] >= 200}
        <= heavy_hitters
        <= {a for a in exact_counts if exact_counts[a] >= 100}
    )
    for address, estimate, total in actual:
        assert total == 200_000 and abs(estimate - exact_counts[address]) <= 100


def test_estimates_on_empty_input(spark, tmp_path):
    input_dir = make_data_dir(tmp_path)
    assert collect_rows(estimates.approx_distinct_counts(spark, input_dir)) == [
        (None, None, 0, 0, 0)
    ]
    assert collect_rows(estimates.approx_busiest_addresses(spark, input_dir)) == []


def test_best_site_minimizes_mean_distance_among_incidents_and_nearby_points(
    spark, data_dir
):
    statement = """
        SELECT area, list([lat, lon]) FROM reports
        WHERE weapon AND valid_point AND area IS NOT NULL GROUP BY area
    """
    points_by_area = {
        area: np.array(points)
        for area, points in run_reference_sql(statement, data_dir)
    }
    actual = collect_rows(best_station_site(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        area: len(points_by_area[area]) for area in points_by_area
    }
    offsets = (
        np.random.default_rng(0).normal(size=(600, 2))
        * np.logspace(-5, 1, 600)[:, None]
    )
    for area, _, lat, lon, mean_km in actual:
        candidates = np.vstack([(lat, lon), (lat, lon) + offsets, points_by_area[area]])
        mean_distances = pairwise_distances(candidates, points_by_area[area]).mean(
            axis=1
        )
        assert mean_km == pytest.approx(mean_distances[0], abs=1e-8)
        assert mean_km - mean_distances.min() <= max(mean_distances.min() / 1000, 0.001)


def test_relocation_matches_ten_reference_k_means_iterations(spark, data_dir):
    sites = np.array(
        sorted(run_reference_sql("SELECT site_lat, site_lon FROM sites", data_dir))
    )
    points = np.array(
        run_reference_sql("SELECT lat, lon FROM reports WHERE valid_point", data_dir)
    )
    points = points[pairwise_distances(points, sites).min(axis=1) <= 50]
    centroids = sites.copy()
    for _ in range(10):
        assignments = pairwise_distances(points, centroids).argmin(axis=1)
        for cluster_id in set(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    distances = pairwise_distances(points, centroids)
    actual = sorted(collect_rows(relocate_stations(spark, data_dir)))
    assert len(actual) == len(sites)
    for cluster_id, row in enumerate(actual):
        cluster_distances = distances[
            distances.argmin(axis=1) == cluster_id, cluster_id
        ]
        assert row[:5] == pytest.approx(
            (*sites[cluster_id], *centroids[cluster_id], len(cluster_distances)),
            rel=1e-9,
        )
        assert row[5] == (
            pytest.approx(cluster_distances.mean(), rel=1e-9)
            if len(cluster_distances)
            else None
        )


def test_centroid_of_empty_cluster_is_unchanged(spark, tmp_path):
    stations = [("1", "A", "-118", "34"), ("2", "B", "-118", "34.4")]
    reports = [make_report(lat="34.125"), make_report(lat="-34.125")]
    relocated_df = relocate_stations(
        spark, make_data_dir(tmp_path, reports, police_stations=stations), 1
    )
    assert sorted(collect_rows(relocated_df)) == [
        (34.0, -118.0, 34.125, -118.0, 1, 0.0),
        (34.4, -118.0, 34.4, -118.0, 0, None),
    ]
