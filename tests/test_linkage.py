"""Test linkage jobs, which avoid enumerating report pairs, against pairwise reference SQL."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from beatbook.operators import proximity
from beatbook.operators.box_tree import BoxTree
from beatbook.plain_sql import sql_for
from beatbook.plans.linkage import chains
from beatbook.plans.linkage.chains import crime_series
from beatbook.plans.linkage.double_filing import double_filed_reports
from beatbook.plans.linkage.near_repeats import near_repeat_reports
from tests.building import make_data_dir, format_report_date, make_report, collect_rows
from tests.comparison import assert_matches_sql


def random_report_date(rng: random.Random, days: int) -> str:
    return format_report_date(date(2020, 3, 1) + timedelta(days=rng.randrange(days)))


@pytest.fixture(scope="module")
def thinly_linked(tmp_path_factory) -> str:
    """Build sparsely linked reports, so that any missed link splits a series.

    Some report numbers are duplicated.
    """
    rng = random.Random(0)
    codes = [f"{code:04}" for code in range(20)]
    rows = [
        make_report(
            str(rng.randrange(4000)),
            date_occ=random_report_date(rng, 80),
            mocodes=" ".join(rng.sample(codes, rng.choice([3, 4, 5] * 15 + [13]))),
            lat=f"{34 + rng.gauss(0, 0.007):.4f}",
            lon=f"{-118 + rng.gauss(0, 0.007):.4f}",
        )
        for _ in range(900)
    ]
    rows += [{**row, "dr_no": f"{row['dr_no']}b"} for row in rng.sample(rows, 90)]
    return make_data_dir(tmp_path_factory.mktemp("thin"), rows)


@pytest.mark.parametrize("crowded_block", [0, 40, 10_000])
def test_series_match_sql_at_any_block_threshold(
    spark, thinly_linked, monkeypatch, crowded_block
):
    monkeypatch.setattr(chains, "CROWDED_BLOCK", crowded_block)
    series_df = crime_series(spark, thinly_linked)
    assert series_df.select("series_id").distinct().count() > 50
    assert_matches_sql(series_df, sql_for(crime_series), thinly_linked)


def test_series_in_large_blocks_handle_coordinate_edge_cases(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(chains, "CROWDED_BLOCK", 2)
    assert_matches_sql(
        crime_series(spark, awkward_dir), sql_for(crime_series), awkward_dir
    )


@pytest.mark.parametrize("job", [double_filed_reports, near_repeat_reports])
def test_matches_are_deduplicated_by_report_number(spark, tmp_path, job):
    rng = random.Random(1)
    rows = [
        make_report(
            str(dr_no),
            date_occ=random_report_date(rng, 3),
            time_occ=rng.choice(["1200", "1230", "1300", "1331"]),
            vict_age=rng.choice(["30", None]),
        )
        for dr_no in range(300)
        for _ in range(rng.choice([1, 1, 2, 3, 8]))
    ]
    data_dir = make_data_dir(tmp_path, rows)
    assert_matches_sql(job(spark, data_dir), sql_for(job), data_dir)


def test_links_dense_clusters_of_distinct_points(spark, tmp_path, monkeypatch):
    """Clusters are about one link radius apart, and each is searched by multiple tasks."""
    monkeypatch.setattr(proximity, "DENSE_BLOCK", 100)
    monkeypatch.setattr(proximity, "TREE_EVENTS", 300)
    rng = random.Random(3)
    rows = [
        make_report(
            f"{cluster_id}-{rng.randrange(9000)}",
            date_occ=random_report_date(rng, 30),
            mocodes="0100 0200 0300",
            lat=f"{34 + lat_offset + rng.uniform(0, 0.004):.7f}",
            lon=f"{-118 + rng.uniform(0, 0.004):.7f}",
        )
        for cluster_id, lat_offset in enumerate([0, 0.0084, 0.017, 0.0254])
        for _ in range(600)
    ]
    data_dir = make_data_dir(tmp_path, rows)
    assert_matches_sql(
        near_repeat_reports(spark, data_dir), sql_for(near_repeat_reports), data_dir
    )

    # Traversing this many edges in SQL takes minutes, so compute the expected series in NumPy.
    lat, lon = (
        np.radians([float(row[axis]) for row in rows])[:, None]
        for axis in ("lat", "lon")
    )
    day = np.array([int(row["date_occ"][3:5]) for row in rows])[:, None]
    dr_nos, ids = np.unique([row["dr_no"] for row in rows], return_inverse=True)
    lon_term = np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    km = 12742 * np.arcsin(np.sqrt(np.sin((lat - lat.T) / 2) ** 2 + lon_term))
    adjacency = (km <= 0.5) & (abs(day - day.T) <= 10) | (ids[:, None] == ids)
    labels = ids
    while (
        (new_labels := np.where(adjacency, labels, len(rows)).min(axis=1)) < labels
    ).any():
        labels = new_labels
    actual = collect_rows(crime_series(spark, data_dir).drop("series_size"))
    assert sorted(actual) == sorted(set(zip(dr_nos[ids], dr_nos[labels])))
    assert 1 < len(set(labels)) <= 4


@pytest.mark.parametrize("job", [crime_series, near_repeat_reports])
def test_box_tree_handles_coordinate_edge_cases(spark, awkward_dir, monkeypatch, job):
    monkeypatch.setattr(chains, "CROWDED_BLOCK", 0)
    monkeypatch.setattr(proximity, "DENSE_BLOCK", 1)
    assert_matches_sql(job(spark, awkward_dir), sql_for(job), awkward_dir)


def test_box_tree_search_scales_sublinearly():
    def count_visited_boxes(num_events: int) -> int:
        rng = np.random.default_rng(0)
        lat = rng.uniform(34, 34.01, num_events)
        lon = rng.uniform(-118.01, -118, num_events)
        day = rng.integers(0, 28, num_events)
        ones = np.ones(num_events, dtype=np.int64)
        tree = BoxTree((lat, lon, day), ones - 1, ones, km=0.25, days=14)
        return tree.search(lat[:200], lon[:200], day[:200] - 14).boxes

    assert count_visited_boxes(16 * 4000) < 16 ** (2 / 3) * count_visited_boxes(4000)


def test_double_filings_match_sql_for_dense_timestamps_at_one_location(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        make_report(
            str(rng.randrange(3000)),
            time_occ=str(rng.randrange(3) * 100 + rng.randrange(60)),
            vict_age=rng.choice(["30"] * 9 + ["31"]),
        )
        for _ in range(1500)
    ]
    data_dir = make_data_dir(tmp_path, rows)
    assert_matches_sql(
        double_filed_reports(spark, data_dir), sql_for(double_filed_reports), data_dir
    )


def test_counts_large_duplicate_groups_without_enumerating_pairs(spark, tmp_path):
    """A pairwise self-join of these rows would take more than a billion comparisons."""
    copies = 30_000
    shared = {"mocodes": "0100 0200 0300"}
    days = [format_report_date(date(2020, 3, day)) for day in (1, 2)]
    rows = [
        make_report(f"{n:05}", date_occ=days[n // copies], **shared)
        for n in range(2 * copies)
    ]
    data_dir = make_data_dir(tmp_path, rows)

    duplicates_df = double_filed_reports(spark, data_dir)
    assert duplicates_df.filter(
        "matches = int(dr_no) - int(duplicate_of)"
    ).count() == 2 * (copies - 1)
    repeat_groups = near_repeat_reports(spark, data_dir).groupBy(
        "forerunners", "shortest_gap_days"
    )
    assert collect_rows(repeat_groups.count()) == [(copies, 1, copies)]
    series_groups = crime_series(spark, data_dir).groupBy("series_id", "series_size")
    assert collect_rows(series_groups.count()) == [("00000", 2 * copies, 2 * copies)]
