"""Test nearest-neighbor search, proximity joins and geometric medians against brute force."""

import numpy as np
import pytest

from beatbook.operators.medians import geometric_medians
from beatbook.operators.nearest import nearest_in_group, nearest_site, nearest_sites
from beatbook.operators.proximity import SpatiotemporalWindow, join_sites_within_radius
from tests.building import collect_rows
from tests.geometry import pairwise_distances, enumerate_points, generate_points

# Cover a city, both sides of the antimeridian, and each pole at two longitudes.
PLACES = [(41.7, -108.1), (-16, 180), (89.99, 0), (89.99, 140), (-89.99, 9), (-90, 99)]
POINTS_SCHEMA = "point long, lat double, lon double"
SITES_SCHEMA = "site_no long, site_lat double, site_lon double"


@pytest.mark.parametrize("many_sites", [False, True])
def test_finds_two_nearest_sites(spark, request, many_sites):
    if many_sites:
        request.getfixturevalue("as_if_large")
    rng = np.random.default_rng(0)
    points = np.vstack(
        [generate_points(rng, PLACES, 40, 0.05), generate_points(rng, [(0, 0)], 60, 70)]
    )
    sites = generate_points(rng, [*PLACES[:2], (89.5, 0.0)], 25, 0.05)
    result_df = nearest_sites(
        spark.createDataFrame(enumerate_points(points), POINTS_SCHEMA),
        spark.createDataFrame(enumerate_points(sites), SITES_SCHEMA),
        k=2,
    )
    expected = np.argsort(pairwise_distances(points, sites), axis=1)[:, :2].tolist()
    actual = collect_rows(result_df.select("point", "nearest.site.site_no"))
    assert sorted(actual) == list(enumerate(expected))


def test_nearest_site_breaks_ties_by_site_columns(spark):
    point_df = spark.createDataFrame([(0, 34.0, -118.0)], POINTS_SCHEMA)
    for west, east in ((1, 2), (2, 1)):
        sites_df = spark.createDataFrame(
            [(west, 34.25, -118.5), (east, 34.25, -117.5)], SITES_SCHEMA
        )
        assert nearest_site(point_df, sites_df).first().site_no == 1


@pytest.mark.parametrize("sites_per_group", [2, 15])
def test_nearest_in_group_ignores_sites_in_other_groups(spark, sites_per_group):
    rng = np.random.default_rng(1)
    points = generate_points(rng, PLACES[:1], 60, 0.1)
    sites = generate_points(rng, PLACES[:1], 2 * sites_per_group, 0.1)
    result_df = nearest_in_group(
        spark.createDataFrame(enumerate_points(points), POINTS_SCHEMA).selectExpr(
            "*", "point % 3 AS team"
        ),
        spark.createDataFrame(enumerate_points(sites), SITES_SCHEMA).selectExpr(
            "*", "site_no % 2 AS team"
        ),
        "team",
    )
    distances = pairwise_distances(points, sites)
    expected = [
        (p, p % 3 + 2 * distances[p, p % 3 :: 2].argmin())
        for p in range(60)
        if p % 3 < 2
    ]
    assert sorted(collect_rows(result_df.select("point", "site_no"))) == expected


@pytest.mark.parametrize("reach_km", [2.0, 9000.0])
def test_radius_join_returns_each_pair_exactly_once(spark, reach_km):
    rng = np.random.default_rng(2)
    points = generate_points(rng, PLACES, 40, 0.015)
    sites = generate_points(rng, PLACES, 5, 0.015)
    result_df = join_sites_within_radius(
        spark.createDataFrame(enumerate_points(points), POINTS_SCHEMA),
        spark.createDataFrame(enumerate_points(sites), SITES_SCHEMA),
        reach_km,
    )
    expected = list(zip(*np.nonzero(pairwise_distances(points, sites) <= reach_km)))
    assert sorted(collect_rows(result_df.select("point", "site_no"))) == expected


def test_spatiotemporal_window_returns_each_pair_exactly_once(spark):
    points = generate_points(np.random.default_rng(3), PLACES, 80, 0.012)
    days = np.arange(len(points)) * 7 % 40 - 20
    events_df = spark.createDataFrame(enumerate_points(points), POINTS_SCHEMA)
    events_df = events_df.selectExpr(
        "*", "point * 7 % 40 - 20 AS day", "point % 2 AS kind"
    )
    result_df = SpatiotemporalWindow(1.0, -6, 2).pairs(events_df, events_df, ["kind"])
    expected = [
        (a, b)
        for a, b in zip(*np.nonzero(pairwise_distances(points, points) <= 1.0))
        if a % 2 == b % 2 and -6 <= days[b] - days[a] <= 2
    ]
    assert sorted(collect_rows(result_df.select("point", "other_point"))) == expected


def grid_search_min_mean_distance(points: np.ndarray, weights: np.ndarray) -> float:
    """Estimate the minimum weighted mean distance with a coarse-to-fine grid search.

    Start from the best few candidates among the input points and a global grid.
    """

    def compute_mean_distances(candidates):
        return pairwise_distances(candidates, points) @ weights / weights.sum()

    unit_grid = np.mgrid[-1:1:15j, -1:1:15j].reshape(2, -1).T
    start_points = np.vstack([points, unit_grid * (90, 180)])
    results = []
    for center in start_points[np.argsort(compute_mean_distances(start_points))[:6]]:
        for degrees in 60 * 0.7 ** np.arange(50):
            candidates = center + unit_grid * degrees
            center = candidates[compute_mean_distances(candidates).argmin()]
        results.append(compute_mean_distances(center[None])[0])
    return min(results)


def test_geometric_medians_are_within_tolerance_of_grid_search_optimum(spark):
    rng = np.random.default_rng(4)
    city = (41.7, -108.1)
    groups = {
        "one point": ([city], [3]),
        "nearly even pair": ([city, (41.8, -108.0)], [1000, 1010]),
        "two even pairs": (
            [city, (41.7, -108.099), (41.8, -108.1), (41.8, -108.099)],
            [1] * 4,
        ),
        "heavy but not the median": (
            [city, (41.8, -108.11), (41.8, -108.09)],
            [19, 10, 10],
        ),
        "lost sign": (
            [*generate_points(rng, [city], 200, 0.02), (41.7, 108.1)],
            [1] * 201,
        ),
        "across the date line": (
            generate_points(rng, [(-16.0, 180.0)], 50, 0.1),
            [1] * 50,
        ),
        "around the pole": ([(89.0, 0.0), (89.0, 120.0), (89.0, -120.0)], [1, 1, 1]),
        "opposite points": ([(10.0, 20.0), (-10.0, -160.0)], [2, 3]),
    }
    for i in range(24):
        size = rng.integers(3, 30)
        degrees = (0.0001, 0.05, 80)[i % 3]
        groups[f"random {i}"] = generate_points(
            rng, [city], size, degrees
        ), rng.integers(1, 30, size)
        centers = generate_points(rng, [city], 2, 0.05)
        groups[f"two even clusters {i}"] = (
            generate_points(rng, centers, 2, 0.0003),
            [1] * 4,
        )
    rows = [
        (name, float(lat), float(lon), int(weight))
        for name, (points, weights) in groups.items()
        for (lat, lon), weight in zip(points, weights)
    ]
    df = spark.createDataFrame(rows, "name string, lat double, lon double, n long")
    medians = collect_rows(geometric_medians(df, "name", "n"))
    assert sorted(median[0] for median in medians) == sorted(groups)
    for name, weight, lat, lon, mean_km in medians:
        points, weights = map(np.array, groups[name])
        true_mean = np.average(
            pairwise_distances(np.array([[lat, lon]]), points)[0], weights=weights
        )
        min_mean_km = grid_search_min_mean_distance(points, weights)
        assert (weight, mean_km) == (
            weights.sum(),
            pytest.approx(true_mean, abs=1e-3),
        ), name
        assert mean_km - min_mean_km <= max(min_mean_km / 1000, 0.001), name
