"""Row selection: bounded sampling, and filtering wide rows by key without shuffling rows that cannot match.

The key table may be too large to broadcast, so a blocked Bloom filter of at most ``_FILTER_WORDS``
64-bit words is broadcast instead. Only rows that pass the filter reach the exact join. Above roughly
50 million keys the filter saturates, so most rows pass and are shuffled as in a regular join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, struct, xxhash64

from cohortmill.operators.rows import unique_column_name

_FILTER_WORDS = 1 << 21


def hash_sample(df: DataFrame, key: str, population: int, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows out of roughly ``population``, using the hash of ``key``.

    A plain limit would collect ``limit`` rows from every task, so rows are prefiltered by hash.
    """
    bucket = pmod(xxhash64(key), max(population, 1))
    return (
        df.filter(bucket < limit).distinct().orderBy(bucket, *df.columns).limit(limit)
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Return all rows whose ``column`` value is in ``keys_df``, plus any Bloom filter false positives."""
    return _split_by_key_filter(df, keys_df, column)[0]


def anti_join_keys(
    df: DataFrame, keys_df: DataFrame, column: str, **extra_keys: Column
) -> DataFrame:
    """Anti-join ``df`` with the materialized ``keys_df`` on ``column``, using null-safe equality.

    ``extra_keys`` maps additional join columns in ``keys_df`` to the expressions over ``df`` they must equal.
    """
    candidates_df, unmatched_df = _split_by_key_filter(df, keys_df, column)
    key_col = unique_column_name(df)
    excluded_keys = keys_df.select(struct(column, *extra_keys).alias(key_col)).hint(
        "shuffle_hash"
    )
    join_key = struct(
        column, *(value.alias(name) for name, value in extra_keys.items())
    )
    return unmatched_df.union(
        candidates_df.join(excluded_keys, join_key == col(key_col), "anti")
    )


def _split_by_key_filter(
    df: DataFrame, keys_df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass the Bloom filter and rows that do not."""
    word_col = unique_column_name(df, "_word")
    bits_col = unique_column_name(df, "_bits")
    word_index = pmod(xxhash64(column), _FILTER_WORDS)
    mask = expr(
        " | ".join(f"shiftleft(1L, hash(`{column}`, {seed}))" for seed in range(3))
    )
    bloom_filter = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    probed = df.join(broadcast(bloom_filter), word_index == col(word_col), "left")
    might_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop(word_col, bits_col), probed.filter(
        ~might_match
    ).drop(word_col, bits_col)
