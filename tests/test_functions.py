"""Test column expressions on valid and invalid values. The malformed strings are synthetic."""

import ast
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, array_join, transform

from beatbook.functions import dates, geo, labels, numbers, sets, text


def evaluate(spark, expression, rows, schema="v string"):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_maps(spark, expression, cases, schema="v string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, schema))) == cases


def test_strip_whitespace_removes_ascii_whitespace_only(spark):
    cases = {" \t\x0ba b\r\n": "a b", "\u00a0a": "\u00a0a", " ": "", None: None}
    assert_maps(spark, text.strip_whitespace("v"), cases)


def test_zero_pad_never_truncates_or_trims(spark):
    cases = {"501": "00501", "123456": "123456", " 1": "000 1", "": "00000", None: None}
    assert_maps(spark, text.zero_pad("v"), cases)


def test_split_tokens_splits_on_spaces_only(spark):
    cases = {" a  b a": ["a", "b", "a"], "a\tb,c": ["a\tb,c"], None: []}
    assert_maps(spark, text.split_tokens("v"), cases)


def test_split_once_treats_separator_as_literal(spark):
    assert_maps(
        spark, text.split_once("v", "."), {"a.b.c": ["a", "b.c"], "abc": ["abc"]}
    )


def test_normalize_address(spark):
    cases = {"\t1  añil\nrd ": "1 AÑIL RD", " 1 A ": "1 A", " \t": None, None: None}
    assert_maps(spark, text.normalize_address("v"), cases)


def test_escape_quoted_produces_valid_literal_and_round_trips(spark):
    values = ["plain", "it's", "a\\nb", "a\nb\r", "\\", "\\\\'", ""]
    escaped = evaluate(spark, text.escape_quoted("v"), values)
    assert [ast.literal_eval(f"'{value}'") for value in escaped] == values
    assert evaluate(spark, text.unescape_quoted("v"), escaped) == values


def test_to_integer(spark):
    valid = {" +30\t": 30, "-1": -1, "000000000007": 7, "0": 0, "-2147483648": -(2**31)}
    invalid = ["24.9", "1e2", "2147483648", "1_0", "٣", "- 1", "\x017", "", None]
    assert_maps(spark, numbers.to_integer("v"), {**valid, **dict.fromkeys(invalid)})


def test_to_number(spark):
    valid = {" -1.5 ": -1.5, ".5": 0.5, "5.": 5.0, "+1E-2": 0.01}
    invalid = [
        "NaN",
        "-Infinity",
        "1e999",
        "1f",
        "1d",
        "0x1p3",
        "1,5",
        "1.2.3",
        ".",
        "1e",
        "",
        None,
    ]
    assert_maps(spark, numbers.to_number("v"), {**valid, **dict.fromkeys(invalid)})


def test_parse_currency(spark):
    cases = {
        "$47,425": 47425.0,
        " -$1,000.50 ": -1000.5,
        "$250,000+": None,
        "---": None,
        "$": None,
    }
    assert_maps(spark, numbers.parse_currency("v"), cases)


def test_percentage_avoids_double_rounding(spark):
    counts = [(part, total) for total in (3, 512, 2560) for part in range(total + 1)]
    counts += [(10**15 // 512 + offset, 10**15) for offset in (-1, 0, 1)]
    scaled_percentages = [Fraction(part * 10**8, total) for part, total in counts]
    for mode, round_fn in (
        ("half_up", lambda x: int(x + Fraction(1, 2))),
        ("half_even", round),
    ):
        actual = evaluate(
            spark, numbers.percentage("a", "b", mode=mode), counts, "a long, b long"
        )
        assert actual == [round_fn(exact) / 10**6 for exact in scaled_percentages]


def test_division_by_zero_returns_null(spark):
    expression = array(numbers.percentage("a", "b"), numbers.ratio("a", "b"))
    cases = {(1, 0): [None, None], (1, 3): [33.333333, 0.333333]}
    assert_maps(spark, expression, cases, "a long, b long")


def test_parse_report_date(spark):
    valid = {
        "03/09/2014 12:00:00 AM": date(2014, 3, 9),
        "2/29/2020 1:05:09 pM": date(2020, 2, 29),
    }
    invalid = [
        "02/29/2100 12:00:00 AM",
        "13/01/2020 12:00:00 AM",
        "00/01/2020 12:00:00 AM",
        "003/09/2014 12:00:00 AM",
        "03/09/14 12:00:00 AM",
        "03/09/0000 12:00:00 AM",
        "03/09/2014 00:00:00 AM",
        "03/09/2014 12:00:00 AM\n",
        "03/09/2014",
        "2014-03-09",
        None,
    ]
    assert_maps(
        spark, dates.parse_report_date("v"), {**valid, **dict.fromkeys(invalid)}
    )


def test_minute_of_day_for_all_strings_of_up_to_four_digits(spark):
    cases = {
        f"{hhmm:0{width}}": (
            hhmm // 100 * 60 + hhmm % 100 if hhmm < 2400 and hhmm % 100 < 60 else None
        )
        for width in (1, 2, 3, 4)
        for hhmm in range(10**width)
    }
    assert_maps(
        spark, dates.minute_of_day("v"), {**cases, "01200": None, " 5": None, "": None}
    )


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(spark):
    cases = {
        (date(2020, 3, 8), 150): datetime(2020, 3, 8, 2, 30),
        (date(2020, 3, 8), None): None,
    }
    assert_maps(spark, dates.timestamp_at_minute("d", "m"), cases, "d date, m int")


def test_bucketize_lower_bounds_are_inclusive(spark):
    cases = {-1: "low", 17: "low", 18: "mid", 24: "mid", 25: "high", None: None}
    assert_maps(
        spark, labels.bucketize("v", (18, 25), ("low", "mid", "high")), cases, "v int"
    )
    with pytest.raises(ValueError, match="rising edges"):
        labels.bucketize("v", (25, 18), ("low", "mid", "high"))


def test_haversine_matches_known_distances(spark):
    cases = {
        (34.0, -118.0, 35.0, -118.0): pytest.approx(111.194927),
        (0.0, 179.5, 0.0, -179.5): pytest.approx(111.194927),
        (34.0, -118.0, 34.0, -118.0): 0.0,
        (12.0, -94.0, -12.0, 86.0): pytest.approx(20015.086796, abs=0.001),
        (34.0, None, 35.0, -118.0): None,
    }
    assert_maps(
        spark, geo.haversine(*"abcd"), cases, "a double, b double, c double, d double"
    )


def test_snap_to_grid_uses_exact_decimal_value(spark):
    cases = {
        "0.145": 29,
        "41.75499999999999999": 8350,
        "-108.135": -21627,
        " -1e-9 ": -1,
    }
    assert_maps(spark, geo.snap_to_grid("v"), cases)


def test_subset_masks_select_subsets_of_requested_sizes(spark):
    masks = sets.subset_masks("v", 3, lambda length: [2])
    pairs = transform(
        masks, lambda mask: array_join(sets.apply_subset_mask("v", mask), "")
    )
    actual = evaluate(
        spark, pairs, [list("abc"), list("a"), list("abcd")], "v array<string>"
    )
    assert actual == [["ab", "ac", "bc"], [], None]
