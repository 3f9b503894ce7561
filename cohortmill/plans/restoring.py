"""Restore a warehouse from its seven CSV exports, preserving data types and ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    regexp_extract,
    when,
)

from cohortmill.operators.rows import InvalidInput, refusing_bad_rows
from cohortmill.schema import STAR_TYPES
from cohortmill.sources import csv_records, deliveries, filesystem
from cohortmill.sources.store import Load
from cohortmill.sources.tables import Star

# The export format of each data type. Tools without nullable integers write the id 35 as 35.0.
_TYPE_PATTERNS = {
    "bigint": r"(-?\d+)(?:\.0)?",
    "int": r"(-?\d+)",
    "date": r"([+-]?\d{4,}-\d\d-\d\d)",
    "boolean": "(True|False)",
}


def restore_star(folder: str, load: Load, separator: str = ",") -> Star:
    """Overwrite the seven tables from the exports in ``folder``, each a folder ``<table>`` or a file ``<table>.csv``.

    No rows are renumbered, merged or dropped, even those with orphaned foreign keys. Empty fields become null. A
    missing export or column, or a value that is invalid for its type, raises ``InvalidInput`` and fails the load.
    """
    tables = {
        table: _cast_fields(table, _fields(load.spark, folder, table, separator))
        for table in STAR_TYPES
    }
    with refusing_bad_rows():
        return Star(load.replace_all(tables).get)


def _fields(spark: SparkSession, folder: str, table: str, separator: str) -> DataFrame:
    for path in (f"{folder}/{table}", f"{folder}/{table}.csv"):
        if filesystem.exists(spark, path):
            chunks = deliveries.read_csv(spark, path, separator)
            return csv_records.require_records(
                chunks, list(STAR_TYPES[table]), separator, exact_width=True
            )
    raise InvalidInput(f"There is no export {table} in {folder}.")


def _cast_fields(table: str, fields: DataFrame) -> DataFrame:
    """Cast string fields to the table's types. Ids are cast directly to integers, as a double would round large ones."""

    def cast_column(name: str, data_type: str) -> Column:
        if data_type == "string":
            return col(name)
        parsed = regexp_extract(name, rf"\A{_TYPE_PATTERNS[data_type]}\z", 1).try_cast(
            data_type
        )
        cast_error = raise_error(
            concat(lit(f"{table}.{name} is not a valid {data_type}: "), name)
        )
        return coalesce(parsed, when(isnotnull(name), cast_error)).alias(name)

    return fields.select(
        *(cast_column(name, data_type) for name, data_type in STAR_TYPES[table].items())
    )
