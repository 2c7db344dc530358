"""Tests for row-level SQL expressions."""

from __future__ import annotations

import re
from contextlib import suppress
from datetime import date

import pytest

from cohortloom.functions import codes, dates, numbers
from cohortloom.functions.sql import quote


@pytest.fixture
def evaluate(table):
    def evaluate_expr(build_expr, texts):
        result_df = table("text string", *((text,) for text in texts)).selectExpr(
            "text", build_expr("text")
        )
        return dict(map(tuple, result_df.collect()))

    return evaluate_expr


def test_record_date_parsing_is_strict(evaluate):
    expected = {
        "01/02/2020": date(2020, 2, 1),
        "1/2/2020": date(2020, 2, 1),
        "29/02/2020": date(2020, 2, 29),
        "01/01/1900": date(1900, 1, 1),
        "01/01/0999": date(999, 1, 1),
        **dict.fromkeys(
            [
                "31/02/2020",
                "2020-02-01",
                "01/02/20",
                "01/02/2020\n",
                "1 /02/2020",
                "01/01/0000",
                "",
                None,
            ]
        ),
    }
    assert evaluate(dates.day_month_year, expected) == expected


def test_date_parser_matches_reference_on_two_character_mutations(evaluate):
    def parse_reference_date(text):
        date_match = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
        with suppress(ValueError):
            return date_match and date(*map(int, reversed(date_match.groups())))

    def generate_mutations(text):
        return {
            text[:i] + replacement + text[i + 1 :]
            for i in range(len(text))
            for replacement in ["", *"039/-+ T\n*.\N{DEGREE SIGN}"]
        }

    expected = {
        text: parse_reference_date(text)
        for mutation in generate_mutations("11/12/2020")
        for text in generate_mutations(mutation)
    }
    assert evaluate(dates.day_month_year, expected) == expected


def test_month_name_parsing_is_case_insensitive(evaluate):
    expected = {
        **dict.fromkeys(["05mar2015", "05MAR2015", "05mAr2015"], date(2015, 3, 5)),
        **dict.fromkeys(
            ["5mar2015", "31feb2015", "05xyz2015", "05march2015", "2015-03-05", None]
        ),
    }
    assert evaluate(dates.day_month_name_year, expected) == expected


def test_number_parsing_is_strict(evaluate):
    expected_integers = {
        "007": 7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(["9" * 19, "-1", "1.0", " 1", "1\n", ""]),
    }
    assert evaluate(numbers.whole_number, expected_integers) == expected_integers
    expected_decimals = {
        "-1.5e2": -150.0,
        "+.5": 0.5,
        "3.": 3.0,
        **dict.fromkeys(["1,5", "NaN", "inf", "1d", "0x1", ".", " 1"]),
    }
    assert evaluate(numbers.decimal_number, expected_decimals) == expected_decimals


def test_code_term_preserves_slashes(evaluate):
    expected = {
        "LAB//CRP//11": "CRP",
        "MEDICAL//Drinker - excess/disorder//H33..00": "Drinker - excess/disorder",
        "MEDICAL//a//b//11": "a//b",
        "MEDICAL//a///11": "a/",
        "MEDICAL//pancreas_cancer//": "pancreas_cancer",
        "START_PRESCRIPTION//aspirin": "aspirin",
        "MEDS_BIRTH": "MEDS_BIRTH",
    }
    assert evaluate(codes.code_term, expected) == expected


def test_quote_round_trips_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "'; --",
        "two\nlines",
        "\\u0041",
    ]
    assert list(spark.range(1).selectExpr(*map(quote, texts)).first()) == texts
