"""Helpers for mixed-type spreadsheet cells stored in a ``VARIANT`` column.

These functions also accept columns of any primitive type. For string columns, the variant handling is optimized away.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    schema_of_variant,
    try_variant_get,
    typeof,
    when,
)

# Maps each cell type to a regex for its underlying Spark types.
_STORED_TYPES = {
    "text": "STRING",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL",
    "flag": "BOOLEAN",
    "date": "DATE|TIMESTAMP",
}


def cell_type(value: Column) -> Column:
    """Return the cell type: ``text``, ``number``, ``flag`` or ``date``. Empty or nested cells return null."""
    type_cases = (
        when(_is_stored_as(value, type_name), type_name) for type_name in _STORED_TYPES
    )
    return coalesce(*type_cases)


def holds(value: Column, type_name: str) -> Column:
    """Check whether a cell has the given ``cell_type``. Only supports non-text types."""
    return (typeof(value) != "string") & _is_stored_as(value, type_name)


def cast_cell(value: Column, data_type: str) -> Column:
    """Cast a cell to a Spark type, returning null if the cast fails."""
    return try_variant_get(value.cast("variant"), "$", data_type)


def format_cell_as_text(value: Column) -> Column:
    """Format a cell as a string, rendering whole numbers without decimals or an exponent."""
    int_value = cast_cell(value, "bigint")
    is_integer = holds(value, "number") & (int_value == cast_cell(value, "double"))
    return when(is_integer, int_value.cast("string")).otherwise(value.cast("string"))


def _is_stored_as(value: Column, type_name: str) -> Column:
    return schema_of_variant(value.cast("variant")).rlike(
        rf"\A(?:{_STORED_TYPES[type_name]})"
    )
