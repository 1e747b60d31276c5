"""Check that the physical plans of the standing reports scale to large inputs."""

import re

import pytest

from beatbook.plans.batch.standing_reports import STANDING_REPORTS
from beatbook.plans.preparation.enrichment import (
    nearest_division_station,
    report_mo_codes,
)


@pytest.fixture
def plan_of(spark, city_dir, capsys):
    def explain(job) -> str:
        job(spark, city_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def scanned_report_columns(plan: str) -> list[set]:
    schemas = re.findall(
        r"Location: .*crime_20.*\n(?:.*\n)?ReadSchema: struct<(.*)>", plan
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    "name, columns",
    [
        ("assault_victims_by_age_group", {"crm_cd_desc", "vict_age"}),
        ("top_precincts_by_closure", {"date_rptd", "area_name", "status_desc"}),
        (
            "weapon_incidents_by_division",
            {"dr_no", "area_name", "mocodes", "lat", "lon"},
        ),
    ],
)
def test_each_extract_is_scanned_once_with_column_pruning(plan_of, name, columns):
    plan = plan_of(STANDING_REPORTS[name].plan)
    assert scanned_report_columns(plan) == [columns, columns]
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_offense_filter_is_pushed_down_to_both_scans(plan_of):
    plan = plan_of(STANDING_REPORTS["assault_victims_by_age_group"].plan)
    assert plan.count("StringContains(crm_cd_desc,AGGRAVATED ASSAULT)") == 2


def test_dates_are_parsed_once_and_rank_limit_is_applied_before_shuffle(plan_of):
    plan = plan_of(STANDING_REPORTS["top_precincts_by_closure"].plan)
    assert not re.search("Condition : .*RLIKE", plan)
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize("job", [nearest_division_station, report_mo_codes])
def test_enrichment_does_not_shuffle_reports(plan_of, job):
    assert not re.search(r"Exchange\nInput .*dr_no", plan_of(job))
