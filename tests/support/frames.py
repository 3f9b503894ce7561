"""Helpers for building small test DataFrames and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from cohortmill.schema import RECORD_TYPES, SHEET_ROW_TYPES

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_arrow_table(column_types, rows):
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    rows = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def create_dataframe(spark, column_types, rows):
    return spark.createDataFrame(create_arrow_table(column_types, rows))


def sheet(spark, rows):
    entered_at = datetime(2024, 1, 1, tzinfo=UTC)
    return create_dataframe(
        spark,
        SHEET_ROW_TYPES,
        [
            {"row_id": n, "entered_at": entered_at, **row}
            for n, row in enumerate(rows, 1)
        ],
    )


def staged(spark, rows):
    return create_dataframe(spark, RECORD_TYPES, rows)


def records(df):
    return df.toArrow().to_pylist()


def to_row_multiset(rows):
    """Convert a DataFrame, dicts or tuples to a multiset of tuples, with floats rounded."""
    rows = records(rows) if hasattr(rows, "toArrow") else rows
    tuples = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in tuples
    )


def assert_same_rows(actual, expected):
    actual = to_row_multiset(actual)
    expected = to_row_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
