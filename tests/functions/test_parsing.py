"""Tests for splitting lines into fields and parsing typed values."""

import math
import re
from datetime import date
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedmill.functions import parsing, text
from tests.comparing import evaluate

WHITESPACE_CHARS = " \t\r\xa0\u3000"
number_like_strings = st.lists(
    st.text("0011234+-..eEd\x1f" + WHITESPACE_CHARS, max_size=7), min_size=100
)


def python_integer(value: str) -> int | None:
    value = value.strip(WHITESPACE_CHARS)
    return int(value) if re.fullmatch("[+-]?[0-9]{1,18}", value) else None


def python_number(value: str) -> float | None:
    try:
        number = float(value.replace("\x1f", "x"))
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def assert_cases(spark, column_fn, cases: dict) -> None:
    assert evaluate(spark, column_fn, list(cases)) == list(cases.values())


def test_parses_integers(spark):
    valid_cases = {" 37": 37, "007": 7, "+5\xa0": 5, "-0": 0, "9" * 18: 10**18 - 1}
    invalid_cases = dict.fromkeys(
        [None, "", "37.0", "1e3", "٣", "1 2", "1" * 19, "\x017"]
    )
    assert_cases(spark, parsing.integer, valid_cases | invalid_cases)


def test_parses_numbers(spark):
    valid_cases = {"-7": -7.0, ".5": 0.5, "7.": 7.0, "1.25E2": 125.0, "\u30003\r": 3.0}
    invalid_cases = dict.fromkeys(
        [None, "", ".", "NaN", "Infinity", "$3", "3.5d", "1e999", "0x1p3"]
    )
    assert_cases(spark, parsing.number, valid_cases | invalid_cases)


@given(number_like_strings)
def test_numeric_parsing_matches_python(spark, values):
    assert evaluate(spark, parsing.integer, values) == list(map(python_integer, values))
    assert evaluate(spark, parsing.number, values) == list(map(python_number, values))


@given(
    st.lists(
        st.text("0123456789" * 2 + "\t\t-x" + WHITESPACE_CHARS, max_size=30),
        min_size=100,
    )
)
def test_white_space_integers_matches_python_on_typical_and_edge_case_lines(
    spark, lines
):
    lines = [*lines, "196\t242\t3", "1\t" + "9" * 19, "1\t\t2\t", "1\t" * 20_000 + "2"]
    expected = [list(map(python_integer, line.split())) for line in lines]
    assert evaluate(spark, parsing.white_space_integers, lines) == expected


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            parsing.comma_fields,
            {'a, b,,"c,d",': ["a", " b", "", '"c', 'd"', ""], "": [""]},
        ),
        (parsing.pipe_fields, {"1|a,b|": ["1", "a,b", ""]}),
        (
            parsing.white_space_fields,
            {" 196\t242\xa0 3\t8 ": ["196", "242", "3", "8"], " ": []},
        ),
        (
            parsing.trim_white_space,
            {"\xa0a\nb\t ": "a\nb", " \t": "", "": "", "🌽": "🌽"},
        ),
        (
            partial(parsing.without_suffix, suffix="\r"),
            {"a\r\r": "a\r", "a": "a", "\r": ""},
        ),
        (text.pieces, {"a  b. ": ["a", "", "b", ""], "": [""], "a.b\tc": ["ab\tc"]}),
        (text.words, {"A  b, . ": ["A", "b,"]}),
        (text.terms, {"Big-CAT, 7 é!": ["big", "cat", "7", "é"]}),
    ],
)
def test_splits_and_trims_text(spark, function, cases):
    assert_cases(spark, function, cases)


@pytest.mark.parametrize(
    ("layout", "cases"),
    [
        (
            "yyyyMMdd",
            {"20240229": date(2024, 2, 29), "20230229": None, "00000101": None},
        ),
        ("yy.dd.MM", {"24.01.02": date(2024, 2, 1), "24x01x02": None, "24.1.2": None}),
        (
            "yyyy-MM-dd",
            {"1582-10-10": date(1582, 10, 10), " 2024-01-01": None, None: None},
        ),
    ],
)
def test_parses_only_valid_dates(spark, layout, cases):
    assert_cases(spark, partial(parsing.real_date, layout=layout), cases)
