"""Test jobs on small synthetic datasets against hand-calculated results.

The examples cover ties, nulls and boundary values for each job. They run concurrently, and each
test then checks the result of its own example.
"""

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from beatbook.catalog import JOBS
from tests.building import (
    FEED_START,
    make_change,
    make_data_dir,
    format_report_date,
    make_report,
    collect_rows,
)
from tests.comparison import assert_same_rows

CLOSED = {"status_desc": "Arrest Made"}
CODEBOOK = [
    ("0100 Handgun",),
    ("0200 Other WEAPON",),
    ("0300 Work begun",),
    ("0900 Door",),
]
# Along a meridian, distance is proportional to the difference in latitude.
KM_PER_DEGREE = 6371 * math.pi / 180


class Example(NamedTuple):
    """A job's input tables and options, and its expected rows after an optional ``view``."""

    expected: list[tuple]
    reports: list[dict] = []
    tables: dict[str, list] = {}
    options: dict = {}
    view: Callable = lambda df: df
    ordered: bool = False


def date_at_day(number: int) -> date:
    return date(2020, 1, 1) + timedelta(days=number)


def timestamp_at_hour(number: int) -> datetime:
    return FEED_START + timedelta(hours=number)


def make_report_filed_on(number: int, **fields: str | None) -> dict:
    return make_report(date_rptd=format_report_date(date_at_day(number)), **fields)


def make_report_occurred_on(number: int, **fields: str | None) -> dict:
    return make_report(date_occ=format_report_date(date_at_day(number)), **fields)


def make_delayed_report(number: int, delay_days: int, **fields: str | None) -> dict:
    return make_report_occurred_on(
        number, date_rptd=format_report_date(date_at_day(number + delay_days)), **fields
    )


def make_report_in_year(year: int, area: str, **fields: str | None) -> dict:
    return make_report(
        date_rptd=format_report_date(date(year, 6, 1)), area_name=area, **fields
    )


def make_reports_with_codes(*code_lists: str | None) -> list[dict]:
    return [make_report(str(i), mocodes=codes) for i, codes in enumerate(code_lists)]


def make_station(division: str | None, lat: str | None = "34") -> dict:
    return {"station_id": "1", "division": division, "x": "-118", "y": lat}


def columns(*names: str) -> Callable:
    return lambda df: df.select(*names)


# The cell at 34.1 has all six reports in the last two days; the cell at 34.2 has one per day for ten days.
RISING_REPORTS = [make_report_filed_on(8 + n % 2) for n in range(6)] + [
    make_report_filed_on(n, lat="34.2") for n in range(10)
]
RISING_OPTIONS = {"recent_days": 2, "earlier_days": 8, "least_z": 2.0}
# Half of all reports are filed a day late, so only half of the last day's reports have arrived.
HALF_DELAYED_REPORTS = [
    make_delayed_report(n, days) for n in range(10) for days in (0, 1) if n + days < 10
]
OUTLIER_DATE_REPORTS = [make_delayed_report(11_700, 0)] * 30

EXAMPLES = {
    "premises_by_frequency": Example(
        [("SHOP", 3), ("BAR", 2), ("PARK", 2), (None, 2), ("ALLEY", 1)],
        [
            make_report(premis_desc=p)
            for p in ["ALLEY", "SHOP", *[None, "PARK", "BAR", "SHOP"] * 2]
        ],
        ordered=True,
    ),
    "daily_caseloads": Example(
        [
            (area, date_at_day(n), 1)
            for area in ("North", "South", "north")
            for n in range(5)
        ],
        [
            make_report_filed_on(n, area_name=a)
            for n in (3, 0, 4, 1, 2)
            for a in ("north", "South", "North")
        ],
        ordered=True,
    ),
    "vehicle_offenses": Example(
        [
            ("CAR TAKEN",),
            ("goods taken from car",),
            ("HIT BY CAR, FLED",),
            ("MOTORCYCLE",),
        ],
        [
            make_report(crm_cd_desc=offense)
            for offense in [
                "CAR TAKEN",
                "goods taken from car",
                "HIT BY CAR, FLED",
                "MOTORCYCLE",
            ]
            + ["PAYMENT CARD MISUSED", "SCAR", "", None]
        ],
        view=columns("crm_cd_desc"),
    ),
    "houses_and_streets": Example(
        [("12", "MAIN  ST"), ("7", "ELM"), ("9", None), ("", None)],
        [
            make_report(address=address)
            for address in ("  12 MAIN  ST ", "\t7   ELM", "9", " ", None)
        ],
        view=columns("house", "street"),
    ),
    "emerging_hotspot_cells": Example(
        [(6820, -23600, 6, 6, 3.0, 3 / 1.5**0.5)],
        RISING_REPORTS + OUTLIER_DATE_REPORTS,
        options=RISING_OPTIONS,
    ),
    "emerging_hotspot_cells as of a day": Example(
        [], RISING_REPORTS, options={**RISING_OPTIONS, "as_of": "2020-01-08"}
    ),
    "expected_late_reports": Example(
        [("AGGRAVATED ASSAULT", date_at_day(0), 5, 1.0)],
        HALF_DELAYED_REPORTS + OUTLIER_DATE_REPORTS,
        options={"horizon_days": 3},
    ),
    "steadied_closure_ranking": Example(
        [
            ("BIG", 8, 5800 / 110, 1),
            ("TINY", 1, 5100 / 101, 2),
            ("LOW", 0, 5000 / 107, 3),
        ],
        [make_report(area_name="Big", **CLOSED)] * 8
        + [make_report(area_name="big ")] * 2
        + [make_report(area_name="Tiny", **CLOSED)]
        + [make_report(area_name="Low")] * 7,
        view=columns("precinct", "closed_cases", "steadied_rate", "rank"),
    ),
    "repaired_weapon_incidents": Example(
        [("NORTH", 3, 1, 1, 0.15 * KM_PER_DEGREE)],
        [
            make_report("1"),
            make_report("2", area_name="Nrth", lat="34.2"),
            make_report("3", lat="-34"),
        ]
        + [
            make_report("1"),
            make_report("4", area_name="Harbour"),
            make_report("5", mocodes="0900"),
        ],
        {"police_stations": [make_station("NORTH")]},
    ),
    "misplaced_points": Example(
        [
            ("2", "swapped", 34.1, -118.0),
            ("3", "lon_sign", 34.1, -118.0),
            ("4", None, None, None),
        ]
        + [("5", "lon_sign", 34.1, -118.0)],
        [
            make_report("1"),
            make_report("2", lat="-118", lon="34.1"),
            make_report("3", lon="118"),
        ]
        + [
            make_report("4", lat="10"),
            make_report("5", lon="118.0"),
            make_report("6", lat="0"),
        ],
        {"police_stations": [make_station("NORTH")]},
        view=columns("dr_no", "slip", "meant_lat", "meant_lon"),
    ),
    "feed_health": Example(
        [
            (timestamp_at_hour(0).date(), 3, 1, 0, 1, 1),
            (timestamp_at_hour(24).date(), 2, 0, 1, 0, 0),
        ],
        [make_report("old")],
        {
            "report_feed": [
                make_change(1, 0, "insert", "a", 24),
                make_change(2, 0, "insert", "b", 25),
            ]
            + [make_change(3, 1, "update", "a")] * 2
            + [
                make_change(4, 2, "update", "old"),
                make_change(5, 3, "delete", "unknown"),
            ]
        },
    ),
    "daily_case_states": Example(
        [
            ("open", timestamp_at_hour(0).date(), 2, 0, 2),
            ("open", timestamp_at_hour(24).date(), 0, 1, 1),
        ]
        + [("closed", timestamp_at_hour(24).date(), 1, 0, 1)],
        tables={
            "report_feed": [
                make_change(1, 0, "insert", "a"),
                make_change(2, 1, "insert", "b"),
            ]
            + [
                make_change(3, 24, "update", "a", **CLOSED),
                make_change(4, 25, "update", "b"),
            ]
        },
    ),
    "closure_speed_by_area": Example(
        # Of three cases, one closes on day 7, one is censored after 10 days and one closes on day 30.
        [("NORTH", 3, 2, 1 / 3, 1.0, 1.0)],
        tables={
            "report_feed": [
                make_change(1, 0, "insert", "a"),
                make_change(2, 168, "update", "a", **CLOSED),
            ]
            + [
                make_change(3, 0, "insert", "b"),
                make_change(4, 720, "update", "b", **CLOSED),
            ]
            + [make_change(5, 480, "insert", "c")]
        },
    ),
    "ingest_mo_codebook": Example(
        [("0100", " Two é"), ("0200\tTab", "here"), ("0300", "a"), ("0300", "a")],
        tables={
            "mo_code_lines": [
                ("\t0100  Two é ",),
                ("0200\tTab here",),
                ("0400 ",),
                ("",),
            ]
            + [("0300 a",)] * 2
        },
    ),
    "typed_reports": Example(
        [
            (
                date(2020, 3, 9),
                datetime(2020, 3, 8, 0, 5),
                -1,
                ["1", "2", "1"],
                34.1,
                None,
            )
        ]
        + [(None, None, None, [], None, -118.0)],
        [make_report(time_occ="5", vict_age=" -1 ", mocodes=" 1  2 1", lon="0.0")]
        + [
            make_report(
                date_rptd="pending",
                time_occ="2400",
                vict_age="24.9",
                mocodes=None,
                lat="NaN",
            )
        ],
        view=columns("reported_on", "occurred_at", "age", "mo_codes", "lat", "lon"),
    ),
    "dedup_reports": Example(
        [("1", "Z", "crime_2020_2025", 4), ("2", "B", "crime_2010_2019", 2)],
        [
            make_report("1", area_name="A"),
            make_report("2", area_name="a"),
            make_report("2", area_name="B"),
        ],
        {
            "crime_2020_2025": [make_report("1", area_name=a) for a in (None, "Z", "Z")]
            + [make_report(None)]
        },
        view=columns("dr_no", "area_name", "source_table", "copies"),
    ),
    "column_profile": Example(
        [
            ("zip_census", "zip_code", 3, 0, 1, 3, 2, 2, 3, "int"),
            ("zip_census", "total_population", 3, 0, 0, 2, 3, 2, 10, "double"),
            ("zip_census", "total_households", 3, 3, 0, 0, 0, 0, None, "string"),
            ("zip_census", "average_household_size", 3, 1, 0, 2, 1, 0, 3, "string"),
        ],
        tables={
            "zip_census": [
                ("1", "2147483648", None, "NaN"),
                (" +1", "7", None, "1e3"),
                ("\t", "7"),
            ]
        },
        view=lambda df: df.filter("table_name = 'zip_census'"),
    ),
    "conflicting_report_numbers": Example(
        [("1", 2, 1, False, []), ("2", 2, 2, True, ["area_name", "lon"])],
        [
            *[make_report("1", lat=None), make_report(None)] * 2,
            make_report("2", lon=None),
            make_report("3"),
        ],
        {"crime_2020_2025": [make_report("2", area_name="north", lon="")]},
    ),
    "unmatched_areas": Example(
        [("NORTH ", 2, "NORTH", 1), ("SORTH", 1, "NORTH", 1), ("SÖUTH", 1, "SOUTH", 1)],
        [
            make_report(area_name=a)
            for a in ("north", "North ", "NORTH ", "Sorth", "Söuth", "", None)
        ],
        {
            "police_stations": [
                make_station("south"),
                make_station("NORTH"),
                make_station(None),
            ]
        },
    ),
    "mo_code_usage": Example(
        [
            ("0100", 2, 3, date_at_day(1), date_at_day(5)),
            ("100", 0, 1, None, None),
            ("0200", 1, 0, None, None),
        ],
        [
            make_report_filed_on(1, mocodes="0100 0100"),
            make_report_filed_on(5),
            make_report(date_rptd="", mocodes="100 0100"),
        ],
        {
            "mo_code_lines": [
                ("0100 Gun",),
                ("0100 gun",),
                ("0100 Gun",),
                ("0200 Door",),
            ]
        },
    ),
    "zip_join_audit": Example(
        [("00001", 0, 1, 0, 1, "no_census"), ("00002", 1, 0, 0, 0, "no_income")]
        + [("00003", 1, 1, 0, 0, "bad_size"), ("00004", 1, 1, 1, 0, "bad_income")]
        + [("00005", 2, 1, 2, 1, "multiplied"), ("00006", 2, 1, 1, 1, "ok")],
        tables={
            "zip_census": [
                (code, None, None, size) for code, size in zip("2345566", "0x22220")
            ],
            "zip_income": [
                (code, None, "$1,000") for code in ("1", "05", "00006", None)
            ]
            + [("3", None, "---"), ("4", None, "$250,000+")],
        },
    ),
    "fill_missing_coordinates": Example(
        [("a", "1 MAIN ST", 34.2, -118.0, 2), ("b", "2 ELM", None, None, 0)]
        + [("c", None, None, None, 0)],
        [make_report(lat=lat) for lat in ("34.1", "34.3", "34.3", "34.2", "34.20")]
        + [
            make_report("a", address=" 1  main\tst", lat="91"),
            make_report("b", address="2 Elm", lon="0"),
        ]
        + [make_report("c", address=" ", lat=None), make_report(address=None)],
    ),
    "offense_mix_drift": Example(
        [
            ("", 2, 0, 0.5, 0.0, 0.0),
            ("A", 2, 1, 0.5, 0.25, 0.5),
            ("a", 0, 3, 0.0, 0.75, None),
        ],
        [make_report(crm_cd_desc=offense) for offense in (None, "", "A", "A")],
        {"crime_2020_2025": [make_report(crm_cd_desc=offense) for offense in "Aaaa"]},
    ),
    "case_status_history": Example(
        [
            ("a", 1, "open", timestamp_at_hour(0), timestamp_at_hour(2), 2),
            ("a", 2, "closed", timestamp_at_hour(2), timestamp_at_hour(2), 1),
        ]
        + [
            ("a", 3, "deleted", timestamp_at_hour(2), timestamp_at_hour(3), 1),
            ("a", 4, "unknown", timestamp_at_hour(3), None, 1),
        ],
        tables={
            "report_feed": [make_change(1, 3, "update", "a", status_desc="")]
            + [make_change(5, 2, "delete", "a")]
            + [
                make_change(4, 2, "update", "a", status_desc="unk"),
                make_change(2, 0, "insert", "a"),
            ]
            + [make_change(3, 1, "update", "a", status_desc="UNK")] * 2
        },
    ),
    "closure_year_over_year": Example(
        [(2018, "D", 100.0, 1, None, None, 1), (2019, "D", 0.0, 3, 100.0, 1, 2)]
        + [(2020, "D", 0.0, 4, 0.0, 3, 0), (2022, "D", 0.0, 1, None, None, 1)],
        [make_report_in_year(2018, "D", **CLOSED), make_report_in_year(2022, "D")]
        + [make_report_in_year(2019, area) for area in "ABD"]
        + [make_report_in_year(2020, area) for area in "ABCD"],
        view=lambda df: df.filter("precinct = 'D'"),
    ),
    "case_mix_adjusted_closure": Example(
        [
            (2020, "A", 2, 1, 0.25, 4.0),
            (2020, "B", 3, 0, 0.75, 0.0),
            (2021, "A", 1, 0, 0.0, None),
        ],
        [
            make_report_in_year(2020, "A", crm_cd_desc=None, **CLOSED),
            make_report_in_year(2020, "A"),
        ]
        + [make_report_in_year(2020, "B", crm_cd_desc=None)] * 3
        + [make_report_in_year(2021, "A", crm_cd_desc=None)],
    ),
    "closure_by_weapon_and_age": Example(
        [("Παιδιά", True, 3, 2, 66.666667), ("Νεαροί ενήλικοι", False, 1, 0, 0.0)],
        [
            make_report(vict_age="17", **CLOSED),
            make_report(vict_age="-1", mocodes="0300 0200", **CLOSED),
        ]
        + [
            make_report(vict_age="0", date_rptd=None),
            make_report(vict_age=" 18", mocodes=None),
        ]
        + [make_report(vict_age="24.9"), make_report(status_desc="")]
        + [make_report(crm_cd_desc="aggravated assault")],
    ),
    "assault_age_crosstab": Example(
        [(2020, "North", 2, 2, 2, 1, 2), (2020, "north", 0, 0, 1, 0, 0)],
        [
            make_report(vict_age=age)
            for age in ("0", "17", "18", "24", "25", "64", "65", "n/a", None)
        ]
        + [
            make_report(area_name="north"),
            make_report(area_name=""),
            make_report(date_rptd="pending"),
        ],
    ),
    "weapon_share_by_year": Example(
        [("NORTH", 2020, 5, 3, 2, 0.6)],
        make_reports_with_codes("0100 0200", "0200", "0300", "100 0900", None),
    ),
    "top_offenses_per_area": Example(
        [("NORTH", 2020, 1, "F", 3, 0.375)]
        + [
            ("NORTH", 2020, rank, name, 1, 0.125)
            for rank, name in enumerate("ABCD", start=2)
        ],
        [make_report(crm_cd_desc=offense) for offense in [*"EDCBAFff", "", None]],
    ),
    "monthly_trend": Example(
        [
            ("NORTH", date(2020, month, 1), 2 * (month == 1), 2, None)
            for month in range(1, 13)
        ]
        + [("NORTH", date(2021, 1, 1), 0, 0, 2)],
        [
            make_report_filed_on(0),
            make_report_filed_on(30),
            make_report_filed_on(366, area_name="South"),
            make_report_filed_on(900, area_name=""),
        ],
        view=lambda df: df.filter("area = 'NORTH'"),
    ),
    "daily_spikes": Example(
        # Day 28 is exactly three times its trailing mean. Day 57's window excludes day 28.
        [("NORTH", date_at_day(28), 6, 56), ("NORTH", date_at_day(57), 5, 4)],
        [
            make_report_occurred_on(n)
            for n in [0] * 26 + [27] * 30 + [28] * 6 + [56] * 4 + [57] * 5
        ],
    ),
    "weekday_hour_profile": Example(
        [("NORTH", 7, 0, 3, 2, 0.75), ("NORTH", 1, 23, 1, 1, 0.25)],
        [
            make_report_occurred_on(4, time_occ=time)
            for time in ("0", "59", "60", "2400", None)
        ]
        + [
            make_report_occurred_on(4, time_occ="0030", mocodes=None),
            make_report_occurred_on(5, time_occ="2359"),
        ],
    ),
    "reporting_delay_percentiles": Example(
        [("AGGRAVATED ASSAULT", 10, 4, 8, 9, 9)],
        [make_delayed_report(5, days) for days in range(-2, 10)],
    ),
    "open_case_backlog": Example(
        [("North", 4, 1, 2, 1, date_at_day(34))],
        [
            make_report_filed_on(400, area_name="South", **CLOSED),
            make_report_filed_on(999, status_desc=""),
        ]
        + [make_report_filed_on(400 - age) for age in (30, 31, 365, 366)],
    ),
    "mo_code_pairs": Example(
        [("10", "9", 2, 2, 3, 4 / 3)],
        make_reports_with_codes("9 10 9", "9", "9", "7", None)
        + [make_report("1", mocodes="10"), make_report(None, mocodes="7 9")],
    ),
    "frequent_mo_sets": Example(
        [
            ("a b", 2, 9, 0.9),
            ("a c", 2, 5, 0.5),
            ("b c", 2, 5, 0.5),
            ("a b c", 3, 5, 0.5),
        ],
        make_reports_with_codes(*["c b a"] * 5, *["a b d"] * 4, "d", None) * 2,
    ),
    "similar_mo_reports": Example(
        [("0", "10", 3, 0.75), ("2", "8", 4, 0.8)],
        make_reports_with_codes("a b c d", "a b c", "e f g h", "a b c x y")
        + [
            make_report("9", mocodes="a b c", **CLOSED),
            make_report("10", mocodes="b c d", **CLOSED),
        ]
        + [
            make_report("7", mocodes="e f g", **CLOSED),
            make_report("8", mocodes="e f", **CLOSED),
        ]
        + [make_report("8", mocodes="g h i")],
    ),
    "repeat_address_episodes": Example(
        [("1 MAIN ST", date_at_day(0), date_at_day(60), 3, 3)],
        [
            make_report_occurred_on(n, dr_no=dr_no)
            for n, dr_no in zip((0, 0, 30, 60, 91, 92, 93), "abacdee")
        ],
    ),
    "income_deciles": Example(
        [(1, 2, 10, 100.0, 0.1 / 1.9), (2, 1, 90, 200.0, 1.8 / 1.9)],
        tables={
            "zip_census": [
                (code, n, None, "2") for code, n in zip("12334", "9 1 90 5 0".split())
            ],
            "zip_income": [
                (code, None, f"${n}00") for code, n in zip("12334", "22419")
            ],
        },
    ),
    "nearest_station_citywide": Example(
        [(34.0, -118.0, 4, 2, 0.1 * KM_PER_DEGREE), (35.0, -118.0, 0, 0, None)],
        [make_report(area_name=area) for area in ("North", "west", "South", None)]
        + [make_report(lat="95")],
        {
            "police_stations": [
                make_station("NORTH"),
                make_station("West", "34.0"),
                make_station("SOUTH", "35"),
            ]
        },
    ),
    "station_closure_impact": Example(
        [
            (
                34.0,
                -118.0,
                2,
                0.2 * KM_PER_DEGREE,
                0.8 * KM_PER_DEGREE,
                0.9 * KM_PER_DEGREE,
            )
        ],
        [make_report(lat="34.1"), make_report(lat="34.3"), make_report(lat="0")],
        {
            "police_stations": [
                make_station("A"),
                make_station("B"),
                make_station(None, "35"),
                make_station("C", None),
            ]
        },
    ),
    "weapon_hotspot_cells": Example(
        [(2020, 1, 6801, -23600, 2, 3), (2020, 2, 6802, -23601, 1, 3)]
        + [(2020, 3, 6804, -23600, 2, 2)],
        [make_report(lat=lat) for lat in ("34.005", "34.0099", "34.02", "34.02")]
        + [
            make_report(lat="34.01", lon="-118.0001"),
            make_report(lat="34.02", mocodes="0900"),
        ],
    ),
    "hotspot_zones": Example(
        # With 18 reports across nine cells, the hotspot threshold is four reports per cell.
        [(200, 200, 4, 200, 200, 2, 8), (201, 199, 4, 200, 200, 2, 8)]
        + [(203, 200, 4, 203, 200, 1, 4)],
        [
            make_report(lat=y, lon=x)
            for y, x in [("1", "1"), ("1.005", "0.995"), ("1.015", "1")] * 4
        ]
        + [make_report(lat=lat, lon="1") for lat in ("1.01", "2", "3", "4", "5", "6")],
    ),
    "crime_rate_by_zip": Example(
        [("00009", 2, 500, 4.0), ("00010", 0, None, None)],
        [make_report(lat=lat) for lat in ("34", "34.089", "34.091")],
        {
            "zip_points": [
                ("10", "34", "-118"),
                *[("9", "34", "-118")] * 2,
                ("11", "0", "0"),
            ],
            "zip_census": [("009", "500"), ("9", "20"), ("10", "0")],
        },
    ),
    "crime_by_income_quintile": Example(
        [(1, 1, 500, 0, 0, 0.0, 0.0), (3, 1, 500, 2, 1, 4.0, 2.0)],
        [
            make_report(lat="1"),
            make_report(lat="1", mocodes="0900"),
            make_report(lat="3"),
        ],
        {
            "zip_points": [(code, code, "-118") for code in "123"],
            "zip_census": [(code, "500", None, "2") for code in "123"],
            "zip_income": [("1", None, "$900"), ("2", None, "$100")],
        },
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> dict[str, Future]:
    def run_example(name: str, data_dir: str) -> list[tuple]:
        example = EXAMPLES[name]
        job = JOBS[name.split()[0]]
        return collect_rows(example.view(job(spark, data_dir, **example.options)))

    def write_inputs(example: Example) -> str:
        tables = {"mo_code_lines": CODEBOOK, **example.tables}
        return make_data_dir(
            tmp_path_factory.mktemp("example"), example.reports, **tables
        )

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_example, name, write_inputs(EXAMPLES[name]))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(outcomes, name):
    example = EXAMPLES[name]
    rows = outcomes[name].result()
    assert_same_rows(rows, example.expected)
    assert not example.ordered or rows == example.expected
