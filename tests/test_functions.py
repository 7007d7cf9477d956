"""Tests for parsing, date/time and measure functions. All malformed inputs are synthetic."""

import itertools
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import to_multiset, frame, rows
from wardhouse.functions.clock import date_key, to_utc_date, truncate_to_minute
from wardhouse.functions.measures import percentage
from wardhouse.functions.parsing import parse_date, parse_number


def evaluate_expression(spark, expression, texts) -> dict:
    return dict(
        frame(spark, "t string", [(text,) for text in texts])
        .select("t", expression)
        .collect()
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_parse_number_handles_valid_and_invalid_input(either_ansi_mode):
    valid = {
        "20.0": 20,
        "20.5": 21,
        "-2.5": -3,
        "+30": 30,
        " 42 ": 42,
        "007": 7,
        ".5": 1,
        "5.": 5,
        "2.5E4": 25_000,
        "9" * 38: 10**38 - 1,
        "0" * 60 + "1": 1,
        "0e50": 0,
        "1e-2147483647": 0,
        "1e-99999999999999999999": 0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "e5",
        "1e",
        "1,000",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        "٤٢",
    ]
    invalid += ["\t1", "1\n", "- 1", "9" * 38 + ".5", "1e38", "1e2147483647"]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate_expression(either_ansi_mode, parse_number("t"), expected) == expected
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.text("0159.e+- ", max_size=7), min_size=200, max_size=200))
def test_parse_number_with_scale_matches_python_decimal(spark, texts):
    def reference_parse(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        rounded = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=12, traps=[])
        )
        return None if rounded.is_nan() else rounded

    assert evaluate_expression(spark, parse_number("t", 12, 2), texts) == {
        text: reference_parse(text) for text in texts
    }


def test_parse_date_handles_valid_and_invalid_input(either_ansi_mode):
    invalid = [
        None,
        "",
        "2025-02-30",
        "2026",
        "2025-07",
        "25-06-14",
        "0000-01-01",
        "27.03.2025",
    ]
    invalid += [" 2025-03-07", "2025-03-07\n", "2025-03-07T10:00", "2025-003-07"]
    expected = {"2025-3-7": date(2025, 3, 7), "2024-02-29": date(2024, 2, 29)}
    expected |= dict.fromkeys(invalid)
    assert evaluate_expression(either_ansi_mode, parse_date("t"), expected) == expected


def test_parse_date_tries_fallback_formats(spark):
    day = date(2025, 3, 27)
    expected = {"2025-03-27": day, "27.03.2025": day, "27/03/2025": day, "TBD": None}
    assert (
        evaluate_expression(
            spark, parse_date("t", ["dd.MM.yyyy", "dd/MM/yyyy"]), expected
        )
        == expected
    )


def test_datetime_functions_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 30, 0, UTC),
    ]
    result = (
        frame(spark, "t timestamp", [(ts,) for ts in timestamps])
        .select(truncate_to_minute("t"), to_utc_date("t").alias("day"))
        .withColumn("key", date_key("day"))
    )
    assert rows(result) == to_multiset(
        [
            (datetime(2025, 3, 1, 23, 59, tzinfo=UTC), date(2025, 3, 1), 20250301),
            (datetime(1969, 12, 31, 23, 59, tzinfo=UTC), date(1969, 12, 31), 19691231),
        ]
    )


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(spark):
    counts = frame(
        spark, "part bigint, whole bigint", [(1, 32), (2, 3), (5, 5), (0, 0)]
    )
    percentages = [
        value for (value,) in counts.select(percentage("part", "whole")).collect()
    ]
    assert percentages == [Decimal("3.13"), Decimal("66.67"), Decimal("100.00"), None]


def reference_split_line(line: str) -> list[str] | None:
    fields, start = [], 0
    while start <= len(line):
        end = start
        if line.startswith('"', start):
            while line.startswith('"', end):
                end = line.find('"', end + 1) + 1
                if end == 0:
                    return None
            if line[end : end + 1] not in ("", ","):
                return None
        else:
            end += len(line[start:].split(",")[0])
        fields.append(line[start:end])
        start = end + 1
    return fields
