"""Synthetic edge-case tables with deliberately corrupted values.

Values are sampled from small pools so that ties, duplicates and near matches are common. Reports
are clustered in a few weeks and locations, including a pole and both sides of the antimeridian.
"""

import csv
import io
import random
from datetime import date, timedelta

from beatbook.sources.schemas import REPORT_HEADERS
from tests.building import make_change, format_report_date

BASE_COORDINATES = [
    (41.755, -108.135),
    (41.77, -108.1),
    (-16.5, 179.999),
    (89.998, 10.0),
    (0.001, 0.001),
]
CODES = ["0100", "0200", "0300", "0400", "0500", "0600", "0700", "0900"]

VALID_VALUES = {
    "time_occ": ["1200", "1230", "1231", "1259", "1301", "0", "5", "30", "130", "2359"],
    "area_name": ["North", "north", "Peñaverde", "South", "East", "Harbour", "Quay"],
    "crm_cd_desc": ["AGGRAVATED ASSAULT", "ARMED, AGGRAVATED ASSAULT", "CAR TAKEN"],
    "vict_age": ["0", "0", "0", "0", "17", "18", "24", "25", "64", "65"],
    "vict_sex": ["F", "M", "X"],
    "premis_desc": ["PARK", "CAFÉ, OUTSIDE", 'KIOSK ("POP-UP")', "BACK\\SLASH\\"],
    "status_desc": ["Invest Cont", "UNK", "Arrest Made"],
    "address": ["1 MAIN ST", " 1  main\tst ", "2 AÑIL RD", "3 QUAY"],
}
BAD_DATES = [
    "2020-03-09",
    "02/30/2020 12:00:00 AM",
    "02/29/2021 12:00:00 AM",
    "2/29/2020 1:05:09 pm",
    "003/09/2020 12:00:00 AM",
    "03/09/2020 00:00:00 AM",
    "03/09/2020 13:00:00 PM",
    "03/09/2020 12:00:60 AM",
    "03/09/0000 12:00:00 AM",
    "03/09/2020 12:00:00 AM\n",
    " 03/09/2020 12:00:00 AM",
    "pending",
]
BAD_NUMBERS = [
    "0",
    "-0.0",
    "NaN",
    "Infinity",
    "1e999",
    "41.7f",
    "0x1p3",
    "n/a",
    "1.2.3",
    ".",
]
BAD_VALUES = {
    "dr_no": [" ", "7 "],
    "date_rptd": BAD_DATES,
    "date_occ": BAD_DATES,
    "time_occ": ["2400", "1275", "60", "01200", " 1200", "-5", "night"],
    "area_name": ["North ", "Nrth", "Peñverde", "O'Hara", " ", "two\nlines"],
    "crm_cd_desc": ["aggravated assault", "\t", 'SAID "NO", LEFT'],
    "mocodes": [
        "  ",
        "100",
        "0100,0200",
        "0100  0100 0300 ",
        "0100\t0200",
        "9999 0400",
    ],
    "vict_age": [
        "-1",
        "+30",
        " 30\t",
        "000000000030",
        "24.9",
        "n/a",
        "2147483648",
        "1_0",
        "٣",
    ],
    "vict_sex": ["f", "-"],
    "premis_desc": [" padded ", "#hash", "line\nbreak", "😀"],
    "status_desc": ["UNK ", "invest cont", " "],
    "address": [" \t", "9 " + "LONG " * 500, "NOSPACE"],
    "lat": [
        *BAD_NUMBERS,
        " 41.755 ",
        "4.1755e1",
        "-108.135",
        "90",
        ".5",
        "41.75499999999999999",
    ],
    "lon": [*BAD_NUMBERS, "108.135", "180", "-180", "181", "-108."],
}


def _generate_report(rng: random.Random, report_id: int) -> dict:
    lat, lon = rng.choice(BASE_COORDINATES)
    occurred = rng.choice([date(2020, 12, 20), date(2022, 3, 1), date(2023, 12, 25)])
    occurred += timedelta(days=rng.choice([0, 0, 0, 1, 5, 10, 11, 14, 15, 28, 45, 76]))
    row = {
        "dr_no": "7" if rng.random() < 0.1 else str(report_id),
        "date_rptd": format_report_date(
            occurred + timedelta(days=rng.choice([-1, 0, 0, 1, 3, 30, 365]))
        ),
        "date_occ": format_report_date(occurred),
        "mocodes": " ".join(rng.sample(CODES, rng.randint(1, 5))),
        "lat": f"{min(lat + rng.randint(-4, 4) * 0.00093, 90):.5f}",
        "lon": f"{(lon + rng.randint(-4, 4) * 0.00107 + 180) % 360 - 180:.5f}",
        **{column: rng.choice(values) for column, values in VALID_VALUES.items()},
    }
    for column, values in BAD_VALUES.items():
        if rng.random() < 0.08:
            row[column] = rng.choice([None, "", *values])
    return {column: row[column] for column in REPORT_HEADERS}


def _generate_reports(rng: random.Random) -> list[dict]:
    rows = [_generate_report(rng, report_id) for report_id in range(1200)]
    rows += rng.sample(rows, 60)
    rows += [{**row, "dr_no": f"{row['dr_no']}b"} for row in rng.sample(rows, 60)]
    rows += [{**row, "time_occ": "1215"} for row in rng.sample(rows, 60)]
    rows += [_generate_report(rng, report_id) for report_id in range(100)]
    for cluster_id in range(12):
        codes = [f"{cluster_id}x{i}" for i in range(rng.randint(9, 40))]
        for member_id in range(4):
            sampled_codes = rng.sample(
                codes, len(codes) - rng.randint(0, len(codes) // 4)
            )
            overrides = {
                "dr_no": f"L{cluster_id}{member_id}",
                "mocodes": " ".join(sampled_codes),
            }
            rows.append({**_generate_report(rng, 0), **overrides})
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random) -> list[dict]:
    changes = []
    for change_id in range(600):
        report_id = 7 if rng.random() < 0.33 else rng.randrange(1100, 1300)
        fields = {**_generate_report(rng, report_id), "dr_no": str(report_id)}
        # These offsets span the end of daylight saving time (November) in the test session's time zone.
        hour_offset = (
            2960 + rng.randrange(60) * rng.choice([0.5, 4]) + rng.choice([0, 0, 0.0001])
        )
        op = rng.choice(["insert", "insert", "update", "update", "delete", "DELETE"])
        hours_late = rng.choice([0, 0, 24, 24.001, 72, 72.001, 900])
        changes.append(
            make_change(change_id, hour_offset, op, hours_late=hours_late, **fields)
        )
    changes += rng.sample(changes, 60)
    rng.shuffle(changes)
    return changes


def _generate_delivery_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for file_name in ("a.csv", "b c+d%20.csv", "header_only.csv"):
        lines.append((file_name, 1, ",".join(REPORT_HEADERS.values())))
        for line_no in range(2, 2 if file_name == "header_only.csv" else 120):
            fields = [*_generate_report(rng, 5000 + line_no).values(), "surplus", ""]
            buffer = io.StringIO()
            csv.writer(buffer, lineterminator="").writerow(
                (field or "").replace("\n", " ")
                for field in fields[: rng.choice([14] * 10 + [0, 2, 13, 15, 16])]
            )
            lines.append((file_name, line_no, buffer.getvalue()))
    return lines


def _generate_zip_tables(rng: random.Random) -> dict[str, list]:
    def generate_zip() -> str | None:
        zip_code = rng.randrange(495, 530)
        return rng.choice(
            [str(zip_code)] * 4 + [f"{zip_code:05}"] * 4 + [None, "", "Total", "123456"]
        )

    sizes = ["2.56", "5.12", "3", " 2.5 ", "1.28", "4", "-2", "0", "NaN", "", None]
    populations = [
        "1000",
        "1000",
        "37",
        " 52000 ",
        "2147483647",
        "0",
        "-5",
        "1.5",
        None,
    ]
    incomes = [
        "$47,425",
        "$1,001",
        " $80,003 ",
        "31991.25",
        "-$1,001",
        "$0",
        "$250,000+",
        None,
    ]
    centroids = [
        (f"{500 + i}", str(lat + 0.0007), str(lon))
        for i, (lat, lon) in enumerate(BASE_COORDINATES)
    ]
    centroids += [
        (f"{510 + i}", f"41.75{i}3", f"-108.13{7 * i % 10}1") for i in range(10)
    ]
    centroids += [
        ("499", *centroids[0][1:]),
        centroids[1],
        ("520", "0", "5"),
        (None, "41.77", "-108.1"),
    ]
    return {
        "zip_census": [
            (generate_zip(), rng.choice(populations), "9", rng.choice(sizes))
            for _ in range(150)
        ],
        "zip_income": [
            (generate_zip(), "Añil (North, East)", rng.choice(incomes))
            for _ in range(150)
        ],
        "zip_points": [*centroids, ("521", "-60", "20")],
    }


def generate_edge_case_tables() -> dict[str, list]:
    """Generate deterministic rows for every input table, keyed by table name."""
    rng = random.Random(1)
    reports = _generate_reports(rng)
    codebook = [
        "0100 Handgun shown",
        "0100 Handgun shown",
        "\t0200 Other WEAPON ",
        "0300 Fire begun",
        "0300 Another meaning",
        "0400  Café window broken",
        "0500\tTab then gun",
        "0600 Door forced",
        "0800 Never used",
        "0900 ",
        "",
    ]
    stations = [
        ("9", "NORTH", "-108.1351", "41.7562"),
        ("10", "North", "-108.1351", "41.7562"),
        (None, "NORTH", "-108.13510", "41.7562"),
        ("2", "NORTH", "-108.1013", "41.7688"),
        ("2", "NORTH", "-108.1013", "41.7688"),
        ("1", "NORTH", "-108.1", None),
        ("3", "PEÑAVERDE", "-179.9951", "-16.5032"),
        ("4", "SOUTH", "-170.3", "89.9871"),
        ("5", "SOUTH", "0", "0"),
        (None, "EAST", "n/a", "1"),
        ("6", "EAST", None, None),
        ("7", "QUAY ", "-0.0043", "-0.0061"),
        ("8", None, "-108.1612", "41.7407"),
    ]
    return {
        "crime_2010_2019": reports[:900],
        "crime_2020_2025": reports[900:],
        "report_feed": _generate_feed(rng),
        "crime_csv_lines": _generate_delivery_lines(rng),
        "mo_code_lines": [(line,) for line in codebook],
        "police_stations": stations,
        **_generate_zip_tables(rng),
    }
