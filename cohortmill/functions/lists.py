"""Lists that are stored as separated text, such as ``Chimie; Physique``."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    lit,
    regexp_extract_all,
    sort_array,
)

from cohortmill.functions.text import empty_to_null


def split_list(text: Column, separator: str = ";") -> Column:
    """Split on a single-character separator into trimmed, non-empty items. Null becomes an empty array."""
    escaped_sep = re.escape(separator)
    item_char = rf"[^{escaped_sep}\p{{IsWhite_Space}}]"
    return regexp_extract_all(
        coalesce(text, lit("")), lit(f"{item_char}(?:[^{escaped_sep}]*{item_char})?"), 0
    )


def has_items(text: Column, separator: str = ";") -> Column:
    """Check whether a list contains anything other than separators and whitespace. Never returns null."""
    return text.isNotNull() & text.rlike(
        rf"[^{re.escape(separator)}\p{{IsWhite_Space}}]"
    )


def item_set(text: Column, separator: str = ";") -> Column:
    """Return the distinct items of a list, sorted by code point."""
    return sort_array(array_distinct(split_list(text, separator)))


def join_list(items: Column, separator: str = "; ") -> Column:
    """Join items into a delimited string, or return null if there are none."""
    return empty_to_null(array_join(items, separator))
