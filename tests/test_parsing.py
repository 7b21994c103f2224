"""Tests for parsing numbers, dates, coordinates and words from raw text. Malformed values are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from milepost.functions import geo, parsing
from milepost.functions.text import extract_words
from tests.support.rows import evaluate_expression


def assert_parses(parser, valid: dict, malformed: list) -> None:
    assert evaluate_expression(parser, [*valid, *malformed]) == valid | dict.fromkeys(
        malformed
    )


def test_parse_double_accepts_only_plain_decimals():
    malformed = [
        None,
        "",
        "NA",
        "NaN",
        "Infinity",
        "1e3",
        "1d",
        "+1",
        ".5",
        "5.",
        "0,5",
        " 1",
        "1\n",
        "٣",
    ]
    assert_parses(
        parsing.parse_double, {"-12": -12.0, "0.50": 0.5, "007": 7.0}, malformed
    )


def test_parse_latitude_checks_bounds_on_exact_decimal_value():
    nines, epsilon_digits = "9" * 25, "0" * 25 + "1"
    in_bounds = {
        "90": 90.0,
        "-90.000": -90.0,
        f"89.{nines}": 90.0,
        f"-89.{nines}": -90.0,
    }
    assert_parses(
        geo.parse_latitude,
        in_bounds,
        ["90.1", "-999.00000", f"90.{epsilon_digits}", f"-90.{epsilon_digits}"],
    )


def test_parse_date_uses_first_ten_characters_and_returns_null_if_invalid():
    valid = {
        "2016-02-29": date(2016, 2, 29),
        "2019-02-08 05:46:00": date(2019, 2, 8),
        "2019-02-08T99": date(2019, 2, 8),
        "0001-01-01": date(1, 1, 1),
    }
    assert_parses(
        parsing.parse_date,
        valid,
        [None, "unknown", "2019-02-29", "2019-2-8", "2019", "0000-01-01"],
    )


def test_parse_timestamp_requires_exact_format_and_ignores_dst():
    valid = {"2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30)}
    malformed = [
        "2019-02-08",
        "2019-02-08T05:46:00",
        "2019-02-08 24:00:00",
        "2019-02-08 05:46:00.5",
        "2019-02-08 5:46",
    ]
    assert_parses(parsing.parse_timestamp_ntz, valid, malformed)


def test_only_severities_one_to_four_are_valid():
    assert_parses(
        parsing.parse_severity, {"1": 1, "4": 4}, [None, "0", "5", "2.0", " 3"]
    )
    assert evaluate_expression(parsing.is_severe, ["2", "3", "5", None]) == {
        "2": False,
        "3": True,
        "5": False,
        None: False,
    }


def test_grid_index_rounds_down_using_decimal_arithmetic():
    expected = {
        "0.29": 29,
        "1.1": 110,
        "180": 18000,
        "-80.001": -8001,
        "-80.010": -8001,
        "-0.000": 0,
        "-0.0001": -1,
    }
    assert evaluate_expression(geo.to_grid_index, expected) == expected


def test_haversine_handles_antimeridian_and_antipodes():
    distances = evaluate_expression(
        lambda lng: geo.haversine_km(lit(0), lit(179.5), lit(0), lng),
        [-179.5, -0.5],
        "double",
    )
    half_circumference_km = math.pi * geo.EARTH_RADIUS_KM
    assert distances == pytest.approx(
        {-179.5: half_circumference_km / 180, -0.5: half_circumference_km}
    )


def test_extract_words_splits_on_non_letters_without_truncating_long_text():
    long_text = "slow " * 20_000 + "END"
    expected = {
        "I-70 Überholspur,車線": ["i", "überholspur", "車線"],
        None: [],
        long_text: ["slow"] * 20_000 + ["end"],
    }
    assert evaluate_expression(extract_words, expected) == expected
