"""Parse dates in mixed formats and format them as strings."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    nullif,
    regexp_replace,
    try_to_date,
    unix_seconds,
    when,
)

from cohortmill.functions.cells import format_cell_as_text, cast_cell, holds

# Supported formats in priority order: day-first takes precedence over month-first.
DATE_FORMATS = (
    "Y-M-D",
    "D/M/Y",
    "D-M-Y",
    "M/D/Y",
    "Y/M/D",
    "Y-M-D h:m:s",
    "D.M.Y",
    "YYYYMMDD",
    "D Month Y",
)

ENGLISH_MONTHS = "january february march april may june july august september october november december"

# Maps each format token to its date field and regex.
_FORMAT_TOKENS = {
    "YYYY": ("year", r"(?!0000)\d{4}"),
    "Y": ("year", r"(?!0000)\d{4}"),
    "Month": ("month", f"(?i:{'|'.join(ENGLISH_MONTHS.split())})"),
    "MM": ("month", "0[1-9]|1[0-2]"),
    "M": ("month", "1[0-2]|0?[1-9]"),
    "DD": ("day", r"0[1-9]|[12]\d|3[01]"),
    "D": ("day", r"[12]\d|3[01]|0?[1-9]"),
    "h": (None, r"2[0-3]|[01]?\d"),
    "m": (None, r"[0-5]?\d"),
    "s": (None, r"[0-5]?\d"),
}


def lenient_date(value: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first format that matches the entire trimmed string, or return null.

    Date and timestamp cells are cast to date. Whole numbers are parsed as digit strings.

    A single regex covers all formats and normalizes the string to year-month-day. Trying each one with
    ``try_to_date`` would throw and catch a JVM exception for every format that does not match.
    """
    text = format_cell_as_text(value)
    numeric_formats = [fmt for fmt in layouts if "Month" not in fmt]
    month_name_formats = [fmt for fmt in layouts if "Month" in fmt]
    candidates = [when(holds(value, "date"), cast_cell(value, "date"))]
    if tuple(layouts[:2]) == DATE_FORMATS[:2]:
        candidates.append(_parse_date_fast_path(text))
    if numeric_formats:
        candidates.append(
            _normalize_date_string(text, numeric_formats).try_cast("date")
        )
    if month_name_formats:
        candidates.append(
            try_to_date(_normalize_date_string(text, month_name_formats), "yyyy-MMMM-d")
        )
    return coalesce(*candidates)


def _parse_date_fast_path(text: Column) -> Column:
    """Parse YYYY-MM-DD and DD/MM/YYYY, which cover most cells. Matching is much cheaper than a regex replace."""
    year, month, day = (
        f"(?:{_FORMAT_TOKENS[token][1]})" for token in ("YYYY", "MM", "DD")
    )
    reordered = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    is_iso = text.rlike(rf"\A{year}-{month}-{day}\z")
    is_day_first = text.rlike(rf"\A{day}/{month}/{year}\z")
    return when(is_iso, text).when(is_day_first, reordered).try_cast("date")


def _normalize_date_string(text: Column, layouts: Sequence[str]) -> Column:
    group_fields: list[str] = []

    def expand_token(match: re.Match) -> str:
        field, token_pattern = _FORMAT_TOKENS.get(match[0], (None, re.escape(match[0])))
        if field is None:
            return f"(?:{token_pattern})"
        group_fields.append(field)
        return f"({token_pattern})"

    alternatives = "|".join(
        re.sub("|".join([*_FORMAT_TOKENS, "."]), expand_token, fmt) for fmt in layouts
    )
    # Capture groups of unmatched formats are empty, so they can be concatenated safely.
    replacement = "-".join(
        "".join(
            f"${group}"
            for group, group_field in enumerate(group_fields, 1)
            if group_field == field
        )
        for field in ("year", "month", "day")
    )
    padding = r"\p{IsWhite_Space}*+"
    pattern = rf"(?s)\A{padding}(?:(?:{alternatives}){padding}|.*)\z"
    return nullif(regexp_replace(text, pattern, replacement), lit("--"))


def strict_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date, returning null for anything else."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def iso_date(value: Column) -> Column:
    """Format a date or timestamp as YYYY-MM-DD. Null becomes ``''``."""
    return coalesce(value.cast("date").cast("string"), lit(""))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))
