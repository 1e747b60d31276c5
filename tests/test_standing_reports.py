"""Test the four standard reports and their output files against hand-calculated results."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from beatbook.plans.batch.standing_reports import run_all_reports
from beatbook.plans.closure import ranking
from beatbook.plans.income import per_person
from beatbook.plans.victims import age_groups
from beatbook.plans.weapons import by_division
from beatbook.sources.tables import MissingInputError, read_reports
from tests.building import (
    make_data_dir,
    make_report,
    collect_rows,
    write_tables,
    read_output_lines,
)


def read_parquet_rows(directory) -> list[tuple]:
    """Return the rows of a Parquet directory, reading its part files in filename order."""
    tables = map(pq.read_table, sorted(directory.glob("part-*")))
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


@pytest.fixture
def victims(tmp_path):
    ages = ["25", " 30 ", "40", "64", "64", "-1", "0", "17", "17", "18", "24", "65"]
    ages += ["n/a", "24.9", None]
    other_reports = [
        make_report(crm_cd_desc=offense)
        for offense in ("aggravated assault", "THEFT", None)
    ]
    return make_data_dir(
        tmp_path / "data", [make_report(vict_age=age) for age in ages] + other_reports
    )


@pytest.mark.parametrize(
    "invalid, smaller_groups",
    [
        ("null", [("young_adult", 2), (None, 2), ("senior", 1)]),
        ("drop", [("young_adult", 2), ("senior", 1)]),
        ("last", [("senior", 3), ("young_adult", 2)]),
    ],
)
def test_non_integer_ages_follow_invalid_policy(
    spark, victims, invalid, smaller_groups
):
    reports_df = read_reports(spark, victims)
    labels = age_groups.ENGLISH_LABELS
    counts_df = age_groups.count_victims_by_age_group(
        reports_df, labels=labels, invalid=invalid
    )
    assert collect_rows(counts_df) == [("adult", 5), ("child", 4), *smaller_groups]


def test_applies_custom_age_group_rule(spark, victims):
    counts_df = age_groups.assault_victims_custom_rule(
        spark, victims, lambda age: f"{len(age)} digits" if age.isdigit() else None
    )
    assert collect_rows(counts_df) == [("2 digits", 9), (None, 4), ("1 digits", 1)]


def test_victim_text_report_is_sorted_and_never_overwritten(spark, victims, tmp_path):
    age_groups.assault_victims_text_report(spark, victims, str(tmp_path), "a")
    with pytest.raises(AnalysisException, match="already exists"):
        age_groups.assault_victims_text_report(
            spark, make_data_dir(tmp_path), str(tmp_path), "a"
        )
    assert read_output_lines(tmp_path / "assault_victims_text_report_a") == [
        "('Ενήλικοι', 5)",
        "('Παιδιά', 4)",
        "('Νεαροί ενήλικοι', 2)",
        "('Ηλικιωμένοι', 1)",
    ]


@pytest.fixture
def cases(tmp_path):
    groups = [
        ("12/31/2020 11:59:59 PM", "Alpha", 3, 4),
        ("1/2/2020 1:00:00 AM", "Bravo", 1, 2),
        ("06/15/2020 12:00:00 AM", "Charlie", 2, 4),
        ("06/15/2020 12:00:00 AM", "Delta", 1, 2),
        ("01/01/2021 12:00:00 AM", "Alpha", 23, 2560),
        ("01/01/2021 12:00:00 AM", "Bravo", 1, 512),
        ("02/30/2020 12:00:00 AM", "Echo", 1, 1),
    ]
    rows = [
        make_report(
            date_rptd=report_date,
            area_name=area,
            status_desc="Arrest" if i < closed_count else "UNK",
        )
        for report_date, area, closed_count, total_count in groups
        for i in range(total_count)
    ]
    return make_data_dir(tmp_path / "data", rows)


def test_top_precincts_round_half_up_and_break_ties_by_name(spark, cases, tmp_path):
    result_rows = collect_rows(
        ranking.top_precincts_by_closure(spark, cases, str(tmp_path), "a")
    )
    assert result_rows == read_parquet_rows(tmp_path / "top_precincts_by_closure_a")
    assert result_rows == [
        (2020, "Alpha", 75.0, 1),
        (2020, "Bravo", 50.0, 2),
        (2020, "Charlie", 50.0, 3),
        (2021, "Alpha", 0.898438, 1),
        (2021, "Bravo", 0.195313, 2),
    ]


def test_top_k_and_open_statuses_are_configurable(spark, cases):
    top_df = ranking.top_precincts_by_closure(
        spark, cases, k=1, open_statuses=["Arrest"]
    )
    assert collect_rows(top_df) == [
        (2020, "Bravo", 50.0, 1),
        (2021, "Bravo", 99.804688, 1),
    ]


def test_precinct_text_report_rounds_half_to_even(spark, cases, tmp_path):
    ranking.top_precincts_text_report(spark, cases, str(tmp_path), "a")
    lines = read_output_lines(tmp_path / "top_precincts_text_report_a")
    assert lines[0] == "2020\tAlpha\t75.000000\t1"
    assert lines[3:] == ["2021\tAlpha\t0.898438\t1", "2021\tBravo\t0.195312\t2"]


def test_custom_sql_result_is_returned_and_written(spark, cases, tmp_path):
    query = (
        "SELECT year, count_if(closed) AS n FROM cases GROUP BY year ORDER BY year DESC"
    )
    result_df = ranking.closure_ranking_from_sql(
        spark, cases, str(tmp_path), "a", query
    )
    assert collect_rows(result_df) == [(2021, 24), (2020, 7)]
    assert read_parquet_rows(tmp_path / "closure_ranking_from_sql_a") == [
        (2021, 24),
        (2020, 7),
    ]


def test_income_reports_differ_on_negative_values_and_rounding(spark, tmp_path):
    sizes = {
        "501": "3",
        "90001": "128",
        "90003": "0",
        "90005": "2",
        "90006": "NaN",
        "123456": "2",
    }
    incomes = {
        "00501": "$100,000",
        "90001": "$1",
        "90003": "$1",
        "90005": "-$1,000",
        "12345": "1",
    }
    data_dir = make_data_dir(
        tmp_path / "data",
        zip_census=[
            (code, "1", "1", size) for code, size in {**sizes, None: "2"}.items()
        ],
        zip_income=[
            (code, "", income) for code, income in {**incomes, None: "$1"}.items()
        ],
    )
    result_df = per_person.income_per_person(spark, data_dir)
    assert sorted(collect_rows(result_df)) == [
        ("00501", 33333.333333),
        ("90001", 0.007813),
    ]
    per_person.income_per_person_text_report(spark, data_dir, str(tmp_path), "a")
    assert sorted(read_output_lines(tmp_path / "income_per_person_text_report_a")) == [
        "('00501', 33333.333333)",
        "('90001', 0.007812)",
        "('90005', -500.000000)",
    ]


def test_income_from_csv_keeps_leading_zeros(spark, tmp_path):
    census_path = tmp_path / "census.csv"
    income_path = tmp_path / "income.csv"
    census_path.write_text("Average Household Size,Zip Code\n4,005010001\n2,\n")
    header = "Zip Code,Community,Estimated Median Income"
    income_path.write_text(f'{header}\n005010001,"A, B","$1,000"\n,,1\n')
    paths = map(str, (census_path, income_path, tmp_path))
    result_df = per_person.income_per_person_from_csv(spark, *paths, run_id="a")
    assert collect_rows(result_df) == [("005010001", 250.0)]
    lines = read_output_lines(tmp_path / "income_per_person_csv_a")
    assert lines == ["zip_code,income_per_person", "005010001,250.0"]


@pytest.fixture
def incidents(tmp_path):
    """Create incidents and stations on one meridian, where a degree of latitude is 111.194927 km."""
    rows = [
        ("1", "North", "0100 0200", "34.1"),
        ("2", "north", "0300  0900", "34.3"),
        ("3", "South", "0200", "34.2"),
        ("3", "South", "0200", "34.0"),
        ("4", "Equator", "0100", "0.5"),
        ("5", "North", "0100", "0"),
        ("6", "North", "0900 100", "34.1"),
        ("7", "North", None, "34.1"),
        ("8", "East", "0100", "34.1"),
        ("9", "Unmapped", "0100", "34.1"),
    ]
    stations = [("NORTH", "34"), ("North", "34.5"), ("NORTH", None), ("SOUTH", "33")]
    stations += [("EQUATOR", "0.6"), ("UNMAPPED", None)]
    lines = [
        "0100 Handgun shown",
        "\t0200 Other WEAPON ",
        "0300 Fire begun",
        "0900  Window broken",
    ]
    return make_data_dir(
        tmp_path / "data",
        [
            make_report(dr_no, area_name=area, mocodes=codes, lat=lat)
            for dr_no, area, codes, lat in rows
        ],
        police_stations=[("1", division, "-118", lat) for division, lat in stations],
        mo_code_lines=[(line,) for line in lines],
    )


def test_weapon_incidents_join_to_stations_by_division(spark, incidents, tmp_path):
    result_df = by_division.weapon_incidents_by_division(
        spark, incidents, str(tmp_path), "a"
    )
    assert collect_rows(result_df) == read_parquet_rows(
        tmp_path / "weapon_incidents_by_division_a"
    )
    assert collect_rows(result_df) == [
        ("NORTH", 2, pytest.approx(16.679239)),
        ("EQUATOR", 1, pytest.approx(11.119493)),
        ("SOUTH", 1, pytest.approx(111.194927)),
        ("UNMAPPED", 1, None),
    ]


def test_funnel_accounts_for_every_row(spark, incidents):
    funnel_df = by_division.weapon_job_funnel(spark, incidents).select(
        "remaining", "lost"
    )
    assert collect_rows(funnel_df) == [(10, 0), (9, 1), (7, 2), (6, 1), (5, 1), (4, 1)]


def test_restart_reruns_only_incomplete_reports(spark, incidents, tmp_path):
    output_dir = tmp_path / "out"

    def list_part_files() -> set:
        return set(output_dir.glob("*/part-*"))

    run_all_reports(
        spark, incidents, str(output_dir), "other", ["top_precincts_by_closure"]
    )
    first_run_rows = collect_rows(
        run_all_reports(spark, incidents, str(output_dir), "a")
    )
    files_before = list_part_files()
    (output_dir / "top_precincts_by_closure_a" / "_SUCCESS").unlink()
    assert (
        collect_rows(run_all_reports(spark, incidents, str(output_dir), "a"))
        == first_run_rows
    )
    assert {file.parent.name for file in files_before ^ list_part_files()} == {
        "top_precincts_by_closure_a"
    }


def test_run_fails_before_writing_if_input_table_is_missing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", crime_2010_2019=[make_report()], crime_2020_2025=[]
    )
    with pytest.raises(MissingInputError, match="zip_census"):
        run_all_reports(spark, data_dir, str(tmp_path / "out"), "a")
    assert not (tmp_path / "out").exists()
