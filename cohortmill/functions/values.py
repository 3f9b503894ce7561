"""Parse booleans and integers from strings or typed cells, and format booleans as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    lit,
    lower,
    regexp_replace,
    rint,
    transform,
    when,
)

from cohortmill.functions.cells import cast_cell, holds
from cohortmill.functions.text import strip

# Accepted boolean values: English, French and check marks. The last false value is a multiplication sign.
TRUE_VALUES = (
    "true",
    "t",
    "yes",
    "y",
    "published",
    "vrai",
    "oui",
    "o",
    "publié",
    "x",
    "✓",
    "✔",
)
FALSE_VALUES = (
    "false",
    "f",
    "no",
    "n",
    "unpublished",
    "faux",
    "non",
    "non publié",
    "✗",
    "×",
)


def lenient_boolean(value: Column) -> Column:
    """Parse a boolean from a known word, a check mark, ``1`` or ``0``. Any other string returns null.

    Numeric cells use ``number_to_boolean``, so the number 2 is true while the string ``2`` is null.
    """
    normalized = lower(strip(value.cast("string")))
    is_true = normalized.rlike(rf"\A(?:1(?:\.0+)?|{'|'.join(TRUE_VALUES)})\z")
    is_false = normalized.rlike(rf"\A(?:0(?:\.0+)?|{'|'.join(FALSE_VALUES)})\z")
    numeric_flag = number_to_boolean(cast_cell(value, "double"))
    return (
        when(holds(value, "number"), numeric_flag)
        .when(is_true, True)
        .when(is_false, False)
    )


def number_to_boolean(value: Column) -> Column:
    """Check whether a number is non-zero after rounding half to even. Non-finite values return null."""
    number = value.try_cast("double")
    return when(F.abs(number) < float("inf"), rint(number) != 0)


def strict_boolean(text: Column) -> Column:
    """Parse exactly ``True`` or ``False``, ignoring surrounding whitespace. Any other string returns null."""
    trimmed = strip(text)
    return when(trimmed == "True", True).when(trimmed == "False", False)


def boolean_label(flag: Column, missing: str | None = "NULL") -> Column:
    """Format a boolean as ``True`` or ``False``, using ``missing`` for nulls."""
    return when(flag, "True").when(~flag, "False").otherwise(missing)


def lenient_integer(value: Column) -> Column:
    """Parse a 32-bit integer from a string or numeric cell, accepting whole decimals such as ``2020.0``.

    The rare slow path runs inside ``transform`` so that the string is stripped once and reused. This
    also makes Spark compile the surrounding projection as small methods. Fused into a single method, the
    17 cleaning expressions per row exceed the JVM's JIT size limit and run much slower.
    """
    text = value.cast("string")
    slow_path = transform(array(strip(text)), _parse_whole_number)[0]
    return when(text.rlike(r"\A\d{1,9}\z"), text.try_cast("int")).otherwise(slow_path)


def _parse_whole_number(text: Column) -> Column:
    number = text.try_cast("double")
    int_value = number.try_cast("int")
    # A double loses any fraction beyond its precision, so compare the significant digits too.
    digits = btrim(regexp_replace(text, r"[eE].*|\D", ""), lit("0"))
    is_integer = (number == int_value) & (
        digits == btrim(int_value.cast("string"), lit("-0"))
    )
    return when(
        text.rlike(r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z") & is_integer,
        int_value,
    )


def strict_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer. Invalid or out-of-range values return null."""
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))
