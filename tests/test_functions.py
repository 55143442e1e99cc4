"""Unit tests for column expressions, using hand-picked inputs."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from staffcast.functions.numbers import (
    finite_or_null,
    parse_number,
    safe_divide,
    round_stably,
)
from staffcast.functions.periods import Calendar, add_months, is_period
from staffcast.functions.text import csv_fields, parse_date, parse_json, string_literal
from staffcast.sources.tables import literal_table
from tests.support import collect_sorted_rows


def check(spark, data_type: str, expression, cases: dict) -> None:
    """Assert that `expression`, over input column `x`, maps each key of `cases` to its value."""
    df = literal_table(spark, zip(cases), f"x {data_type}")
    assert [row[0] for row in df.select(expression).collect()] == list(cases.values())


def test_parse_number_accepts_only_plain_decimals(spark):
    valid = {
        "12": 12,
        " 1.5 ": 1.5,
        "1e3": 1000,
        "-3": -3,
        "+.5": 0.5,
        "5.": 5,
        "\t7\n": 7,
    }
    invalid = [
        "",
        "n/a",
        "1,200",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "1_000",
        "\xa01",
        ".",
        None,
    ]
    check(spark, "string", parse_number("x"), valid | dict.fromkeys(invalid))


def test_parse_number_handles_digit_strings_of_any_length(spark):
    valid = {text: float(text) for text in ("007", "9" * 9, "9" * 10, "1" * 30)}
    invalid = ["9" * 400, "١٢", "１２", "1 2", "12\x00"]
    check(spark, "string", parse_number("x"), valid | dict.fromkeys(invalid))


def test_non_finite_numbers_become_null(spark):
    check(
        spark,
        "double",
        finite_or_null("x"),
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None},
    )


def test_safe_divide_returns_null_on_zero_divisor_or_overflow(spark):
    pairs = literal_table(
        spark, [(1, 0), (0, 0), (1e308, 1e-9), (3, 2)], "a double, b double"
    )
    assert [row[0] for row in pairs.select(safe_divide("a", "b")).collect()] == [
        None,
        None,
        None,
        1.5,
    ]


def test_round_stably_breaks_ties_consistently_despite_float_error(spark):
    cases = {
        0.1 + 0.2: 0.3,
        5e-7 - 1e-15: 1e-6,
        5e-7 + 1e-15: 1e-6,
        -5e-7: 0,
        2.0**70: 2.0**70,
    }
    check(spark, "double", round_stably(F.col("x")), cases)


def test_round_stably_matches_floor_formula_near_threshold(spark):
    values = [1.000000499, 40000000.0078125, -1.000000501, -1e-9, 0.4999994]
    cases = {x: math.floor(x * 1e6 + 0.501) / 1e6 for x in values}
    check(spark, "double", round_stably(F.col("x")), cases)


def test_month_arithmetic_and_calendar_validation():
    assert Calendar(201711, 201802).periods == [201711, 201712, 201801, 201802]
    assert [add_months(201911, offset) for offset in (-11, 1, 2)] == [
        201812,
        201912,
        202001,
    ]
    for first, last in ((201802, 201801), (201800, 201801), (201801, 201813)):
        with pytest.raises(ValueError):
            Calendar(first, last)


def test_month_set_membership_is_exact_for_long_calendar(spark):
    calendar = Calendar(200003, 201512)
    members = [200003, 200506, 200507, 201010, 201011, 201512]
    out_of_range = [200002, 201601, 200513, 0, -5, 2**31 - 1, None]
    months = literal_table(spark, zip(members * 2 + out_of_range), "x int")
    actual = (
        months.select(calendar.month_set(F.col("x")).alias("months"))
        .withColumn("x", F.explode(F.concat(calendar.as_array(), F.lit(out_of_range))))
        .filter(calendar.is_in_set(F.col("x"), "months"))
    )
    assert collect_sorted_rows(actual.select("x")) == list(zip(members))


def test_is_period_rejects_invalid_months(spark):
    invalid = dict.fromkeys([0, 2018, 201713, 201800, 20180301, -201801, None], False)
    check(spark, "int", is_period(F.col("x")), {201801: True, 999912: True, **invalid})


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = dict.fromkeys(
        ["2011-02-29", "2011-1-1", "01/02/2011", "0000-01-01", "2011-01-01 "]
    )
    check(
        spark,
        "string",
        parse_date(F.col("x")),
        {"2012-02-29": date(2012, 2, 29), **invalid},
    )


def test_parse_json_requires_single_well_formed_object(spark):
    invalid = dict.fromkeys(
        ['{"a": 1', '{"a": 1} x', '{"a": 1}}', "{'a': 1}", '{"a": 1, "b": tru}']
    )
    invalid |= dict.fromkeys(
        ['{"a": 1},"x":1', '{"a": 1}]', '{"a": 1}, {}', '[{"a": 1}]', "", None]
    )
    check(
        spark,
        "string",
        parse_json(F.col("x"), "a int")["a"],
        {' {"a":\n1} ': 1, **invalid},
    )


def test_csv_records_are_parsed_strictly(spark):
    records = {'"a,""b""", c': ['a,"b"', " c"], ',""': [None, None]}
    malformed = dict.fromkeys(["a", "a,b,c", '"a,b', '"a"b,c', ""])
    check(spark, "string", csv_fields(F.col("x"), 2), records | malformed)


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "new\nline", "\\u0041", "${env:HOME}"]
)
def test_string_literal_round_trips_special_characters(spark, text):
    assert spark.range(1).selectExpr(string_literal(text)).first()[0] == text
