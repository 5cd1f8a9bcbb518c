"""Tests for value validation regexes against reference rules, and for time conversions."""

import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.support.rows import collect_sorted_rows
from transitloom.functions import clock
from transitloom.functions.values import value_pattern
from transitloom.schema import Field, FieldType


def is_valid_value(field_type, text, size=None):
    # Python's end-of-string anchor is \Z, whereas Java's is \z.
    pattern = value_pattern(Field("column", field_type, size)).replace(r"\z", r"\Z")
    return re.match(pattern, text) is not None


@pytest.mark.parametrize("width", [0, 14])
def test_integer_pattern_enforces_int32_range_regardless_of_padding(width):
    for base, step, power in product((0, 2**31, -(2**31)), range(-99, 100), range(11)):
        number = base + step * 10**power
        assert is_valid_value(FieldType.INTEGER, f"{number:0{width}}") == (
            -(2**31) <= number < 2**31
        ), number


@pytest.mark.parametrize("width", [0, 4, 14])
def test_digit_limit_ignores_leading_zeros(width):
    for number in range(-2000, 2000):
        assert is_valid_value(FieldType.INTEGER, f"{number:0{width}}", size=3) == (
            abs(number) < 1000
        ), number


@pytest.mark.parametrize("dash", ["", "-"])
def test_date_pattern_accepts_only_valid_dates(dash):
    def is_valid_date(*parts):
        try:
            return bool(date(*parts))
        except ValueError:
            return False

    candidate_dates = [(2023, month, day) for month in range(14) for day in range(33)]
    for year, month, day in candidate_dates + [(year, 2, 29) for year in range(10_000)]:
        text = f"{year:04}{dash}{month:02}{dash}{day:02}"
        assert is_valid_value(FieldType.DATE, text) == is_valid_date(
            year, month, day
        ), text


def test_parse_time_supports_past_midnight_and_returns_null_if_malformed(spark):
    expected = {"6:05:09": 21909, "25:00:00": 90000, "6:5:09": None, "100:00:00": None}
    times_df = spark.createDataFrame([(time,) for time in expected], "time string")
    assert (
        dict(
            collect_sorted_rows(
                times_df.withColumn("s", clock.parse_time_seconds(col("time")))
            )
        )
        == expected
    )


def test_service_day_starts_twelve_hours_before_noon(spark):
    expected = {
        date(2024, 3, 30): datetime(2024, 3, 29, 23),
        date(2024, 3, 31): datetime(2024, 3, 30, 22),
        date(2024, 10, 27): datetime(2024, 10, 26, 23),
    }
    days_df = spark.createDataFrame([(day,) for day in expected], "day date")
    start_utc = clock.service_day_start_utc(col("day"), "Europe/Amsterdam")
    assert dict(collect_sorted_rows(days_df.withColumn("start", start_utc))) == expected
