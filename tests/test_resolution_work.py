"""Tests for the date parsing fast path used in person resolution."""

from datetime import date

from cohortmill.functions.dates import lenient_date
from cohortmill.sources.scratch import materialize
from tests.support.frames import create_dataframe, sheet


def test_dates_parse_identically_with_and_without_leading_whitespace(spark):
    date_parts = [
        (year, a, b)
        for year in (0, 1, 1582, 1900, 2020, 9999)
        for a in range(33)
        for b in range(33)
    ]
    date_strings = [
        text
        for y, a, b in date_parts
        for text in (f"{y:04}-{a:02}-{b:02}", f"{a:02}/{b:02}/{y:04}")
    ]
    df = create_dataframe(
        spark,
        {"tidy": "string", "padded": "string"},
        [(text, f" {text}") for text in date_strings],
    )
    parsed_df = df.select(
        "tidy", lenient_date(df.tidy).alias("a"), lenient_date(df.padded).alias("b")
    )
    assert parsed_df.filter("NOT a <=> b").isEmpty()
    assert parsed_df.filter("tidy = '03/04/2020'").first().a == date(2020, 4, 3)
