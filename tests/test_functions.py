import re
import sys
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, timestamp_seconds

from rollbook.functions.keys import digest
from rollbook.functions.parsing import parse_date, parse_digits, parse_integer, utc_date
from rollbook.functions.text import (
    WHITESPACE,
    truncate_with_ellipsis,
    folded,
    letters_and_digits,
    strip_whitespace,
    words,
)
from tests.builders import make_df


def evaluate(spark, expression, texts):
    return [
        value
        for (value,) in make_df(spark, "text STRING", [(text,) for text in texts])
        .select(expression)
        .collect()
    ]


def test_whitespace_matches_python_isspace():
    assert set(WHITESPACE) == {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }


@given(
    st.lists(
        st.text(WHITESPACE + "a\0\N{ZERO WIDTH SPACE}\N{FIRE}", max_size=5),
        min_size=100,
    )
)
def test_strip_whitespace_matches_python_strip(spark, texts):
    assert evaluate(spark, strip_whitespace("text"), texts) == [
        text.strip() for text in texts
    ]


@given(st.lists(st.text("0019+-. _\n\xa0", max_size=4), min_size=100))
def test_parse_integer_accepts_optional_sign_and_digits(spark, texts):
    expected = [
        int(text) if re.fullmatch("[+-]?[0-9]+", text.strip()) else None
        for text in texts
    ]
    assert evaluate(spark, parse_integer("text"), texts) == expected


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            parse_integer,
            {
                "9" * 18: 10**18 - 1,
                "1" + "0" * 18: None,
                "\N{FULLWIDTH DIGIT ONE}": None,
                None: None,
            },
        ),
        (parse_digits, {"007": 7, "+7": None, " 7": None, "7\n": None, "": None}),
        (
            parse_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "0001-01-01": date.min,
                "1582-10-10": date(1582, 10, 10),
            },
        ),
        (
            parse_date,
            dict.fromkeys(
                [
                    "2023-02-29",
                    "0000-01-01",
                    "2024",
                    "2024-1-01",
                    " 2024-01-01",
                    "2024-01-01\n",
                ]
            ),
        ),
        (folded, {" ÅSA\t": "åsa", "İ": "İ".lower(), "ΟΔΟΣ": "οδος", " ": None}),
        (
            letters_and_digits,
            {"Boot-Camp 2!": "bootcamp2", "Übung ²": "übung", "?!": None},
        ),
        (
            words,
            {
                " Run,\tthen\r\nREST. ": ["run,", "then", "rest."],
                "a\xa0b": ["a\xa0b"],
                "": [],
            },
        ),
    ],
)
def test_edge_cases(spark, function, cases):
    assert evaluate(spark, function("text"), list(cases)) == list(cases.values())


def test_truncation_counts_code_points(spark):
    emoji = "\N{FIRE}"
    assert evaluate(
        spark, truncate_with_ellipsis("text", 2), [emoji * 2, emoji * 3]
    ) == [emoji * 2, emoji * 2 + "..."]


def test_utc_date_ignores_the_session_time_zone(spark):
    dates_df = spark.range(1).select(
        *[
            utc_date(timestamp_seconds(lit(second)))
            for second in (-1, 0, 86_399, 86_400)
        ]
    )
    assert list(dates_df.first()) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
    ]


def test_digest_distinguishes_rows_with_identical_concatenation(spark):
    ambiguous_rows = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        ("a\xff", "b"),
        ("a", "\xffb"),
        ("\xfe", "ab"),
    ]
    keys = make_df(spark, "a STRING, b STRING", ambiguous_rows + ambiguous_rows).select(
        digest("a", "b")
    )
    assert keys.distinct().count() == len(ambiguous_rows)
