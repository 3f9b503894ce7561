"""Projections, data cleaning, filters and input validation."""

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import lru_cache, reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    raise_error,
    when,
)

from cohortmill.functions.lists import split_list
from cohortmill.functions.text import empty_to_null

Cleaner = Callable[[Column], Column]


class InvalidInput(ValueError):
    """Raised when a job rejects its input before writing any output."""


@contextmanager
def refusing_bad_rows() -> Iterator[None]:
    """Re-raise a job's row validation error (``USER_RAISED_EXCEPTION``) as ``InvalidInput``."""
    try:
        yield
    except PySparkException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise InvalidInput(error.getMessageParameters()["errorMessage"]) from error


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Raise ``InvalidInput`` listing all missing columns, if any. Does not trigger a Spark job."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise InvalidInput(f"Missing columns: {', '.join(missing)}")
    return df


def require_rows(df: DataFrame) -> DataFrame:
    """Raise ``InvalidInput`` if the input is empty."""
    if df.isEmpty():
        raise InvalidInput("The input has no rows.")
    return df


def rename_headers(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact, case-sensitive header match."""
    return df.toDF(*(renames.get(header, header) for header in df.columns))


def select_aliased(df: DataFrame, source_cols: Mapping[str, str]) -> DataFrame:
    """Select and alias columns; ``source_cols`` maps each alias to its source column."""
    return df.select(*(col(source).alias(name) for name, source in source_cols.items()))


def clean_columns(df: DataFrame, cleaners: Mapping[str, Cleaner]) -> DataFrame:
    """Apply each cleaner to its column, skipping missing columns."""
    return df.withColumns(
        {
            name: _cached_clean_expr(name, clean)
            for name, clean in cleaners.items()
            if name in df.columns
        }
    )


@lru_cache(maxsize=256)
def _cached_clean_expr(name: str, clean: Cleaner) -> Column:
    """Build a cleaning expression. Cached because each takes hundreds of JVM calls and the same few are reused often."""
    return clean(col(name))


def conform_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``schema``. A value that cannot be cast fails the job."""
    actual_types = dict(require_columns(df, schema).dtypes)

    def cast_column(name: str) -> Column:
        value = col(name)
        if actual_types[name] == schema[name]:
            return value
        cast_error = raise_error(
            concat(lit(f"{name} is not a valid {schema[name]}: "), value.cast("string"))
        )
        return coalesce(
            value.try_cast(schema[name]), when(value.isNotNull(), cast_error)
        ).alias(name)

    return df.select(*map(cast_column, schema))


def repair_date_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Swap the bounds of an inverted date range. Ranges with a null bound are unchanged."""
    start_date, end_date = col(start), col(end)
    is_inverted = end_date < start_date
    return df.withColumns(
        {
            start: when(is_inverted, end_date).otherwise(start_date),
            end: when(is_inverted, start_date).otherwise(end_date),
        }
    )


def fill_from_fallbacks(df: DataFrame, target: str, *fallbacks: str) -> DataFrame:
    """Fill null or empty values in a string column from the first fallback that is neither null nor empty."""
    return df.withColumn(
        target, coalesce(*(empty_to_null(col(name)) for name in (target, *fallbacks)))
    )


def filter_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all of ``columns`` are populated. Empty strings count as missing."""
    return df.filter(reduce(operator.and_, _has_values(df, columns)))


def filter_any_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where at least one of ``columns`` is populated. Empty strings count as missing."""
    return df.filter(reduce(operator.or_, _has_values(df, columns)))


def filter_required_and_any(
    df: DataFrame, required: Sequence[str], any_of: Sequence[str]
) -> DataFrame:
    """Keep rows where all ``required`` columns and at least one ``any_of`` column are populated."""
    return filter_any_present(filter_present(df, required), any_of)


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return df.filter(reduce(operator.and_, map(isnotnull, columns), lit(True)))


def _has_values(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    dtypes = dict(df.dtypes)
    return [
        col(name) != "" if dtypes[name] == "string" else col(name).isNotNull()
        for name in columns
    ]


def explode_list(
    df: DataFrame, list_col: str, item_col: str, separator: str = ";"
) -> DataFrame:
    """Explode a delimited string column into one row per stripped, non-empty item, replacing the column."""
    return df.withColumn(item_col, explode(split_list(col(list_col), separator))).drop(
        *({list_col} - {item_col})
    )


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``; nulls compare equal."""
    return df.select(*columns).distinct()


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last."""
    return df.orderBy(*map(asc_nulls_last, columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def unique_column_name(
    df: DataFrame, base_name: str = "_spare", *other_dfs: DataFrame
) -> str:
    """Return a lower-case column name that is not used in ``df`` or ``other_dfs``."""
    existing_names = {
        name.lower() for table in (df, *other_dfs) for name in table.columns
    }
    while base_name in existing_names:
        base_name += "_"
    return base_name


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats its dots and backticks literally."""
    return f"`{name.replace('`', '``')}`"
