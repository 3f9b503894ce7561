"""Data profiling: row counts, value frequencies and null counts."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    isnull,
    length,
    lit,
    struct,
    when,
)

from cohortmill.functions.text import strip
from cohortmill.functions.values import boolean_label
from cohortmill.operators.numbering import rank_within_group
from cohortmill.operators.rows import union_all
from cohortmill.schema import to_ddl


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job's result, without needing a Python worker."""
    return spark.createDataFrame(
        pa.table(dict(zip(schema, zip(*rows)))), to_ddl(schema)
    )


def _zero_counts(
    spark: SparkSession, label_col: str, labels: Iterable[str]
) -> DataFrame:
    """Return a row with ``n`` = 0 for each label, so that reports include every label even for empty input."""
    return create_small_df(
        spark, [(label, 0) for label in labels], {label_col: "string", "n": "bigint"}
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` per table, using plain counts that can be pushed down to a database."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_all(
        count_df.select(lit(name).alias("table_name"), "row_count")
        for name, count_df in counts.items()
    )


def row_counts_to_df(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Convert precomputed counts to a DataFrame with the same schema as ``row_counts``."""
    return create_small_df(
        spark, list(counts.items()), {"table_name": "string", "row_count": "bigint"}
    )


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count as ``column_name`` and ``missing``."""
    counts = df.agg(*(count_if(isnull(name)).alias(name) for name in columns))
    return counts.unpivot([], list(columns), "column_name", "missing")


def null_counts_by_flag(
    df: DataFrame, flag_col: str, columns: Sequence[str]
) -> DataFrame:
    """Group by the flag's ``label`` and count the ``rows`` and the nulls in each of ``columns``."""
    null_counts = (count_if(isnull(name)).alias(name) for name in columns)
    return df.groupBy(boolean_label(col(flag_col)).alias("label")).agg(
        count("*").alias("rows"), *null_counts
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the count ``n`` of each value in a column, including null, most frequent first."""
    return (
        df.groupBy(column)
        .agg(count("*").alias("n"))
        .orderBy(desc("n"), asc_nulls_last(column))
    )


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts for several string columns, ranked by frequency within each column."""
    order = [desc("n"), asc_nulls_last("raw_value")]
    return rank_within_group(
        _cell_counts(df, columns), ["column_name"], order, "frequency_rank"
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns: null, blank and padded counts, cardinality, maximum length and most frequent value."""
    value, n = col("raw_value"), col("n")
    is_blank = strip(value) == ""
    placeholders = _zero_counts(df.sparkSession, "column_name", columns)
    profile = (
        _cell_counts(df, columns)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), n).otherwise(0)).alias("null_cells"),
            F.sum(when(is_blank, n).otherwise(0)).alias("blank_cells"),
            F.sum(when(~is_blank & (strip(value) != value), n).otherwise(0)).alias(
                "padded_cells"
            ),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            F.min(
                when(value.isNotNull(), struct((-n).alias("rarity"), value, n))
            ).alias("top"),
        )
    )
    return profile.withColumns(
        {"top_value": col("top.raw_value"), "top_count": col("top.n")}
    ).drop("top")


def _cell_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = df.unpivot([], list(columns), "column_name", "raw_value")
    return unpivoted.groupBy("column_name", "raw_value").agg(count("*").alias("n"))
