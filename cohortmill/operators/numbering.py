"""Gapless row numbers and surrogate keys without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from cohortmill.operators.joins import lookup, lookup_distinct, with_group_aggregates
from cohortmill.sources.filesystem import get_input_files
from cohortmill.sources.scratch import materialize_shuffle, materialize

# monotonically_increasing_id() stores the row index in its lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


def add_surrogate_keys(
    df: DataFrame, name: str, order: Sequence[Column | str] = (), after: int = 0
) -> DataFrame:
    """Prepend a column ``name`` of sequential IDs starting at ``after + 1``, in ``order`` if given.

    Rows are numbered within each partition on write, and partition offsets are added on read.
    The IDs derive from materialized data, so they are stable under executor loss.
    No shuffle is needed unless ``order`` is given.
    """
    ordered = df.orderBy(*order) if order else df
    materialized = materialize(
        ordered.withColumn("_position", monotonically_increasing_id())
    )
    return _assign_sequential_ids(
        materialized,
        name,
        after,
        materialized if len(get_input_files(materialized)) > 1 else None,
    )


def add_surrogate_keys_for_write(
    df: DataFrame, name: str, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Like ``add_surrogate_keys`` but without an intermediate copy, for distinct rows that are about to be written.

    One shuffle partitions the rows by value. Its output is read once to count the rows per partition, and again
    to assign IDs. Each partition is first sorted by all columns, so a retried task produces the same IDs.
    """
    shuffled = materialize_shuffle(
        df.repartitionByRange(*order) if order else df.repartition(*df.columns)
    )
    position = {"_position": monotonically_increasing_id()}
    indexed_df = shuffled.sortWithinPartitions(*order, *df.columns).withColumns(
        position
    )
    return _assign_sequential_ids(
        indexed_df,
        name,
        0,
        shuffled.withColumns(position) if shuffled.rdd.getNumPartitions() > 1 else None,
    )


def _assign_sequential_ids(
    indexed_df: DataFrame, name: str, after: int, sizing_df: DataFrame | None
) -> DataFrame:
    """Convert ``_position`` to a gapless ID. With multiple partitions, ``sizing_df`` supplies their row counts."""
    row_id = row_index_in_partition(col("_position")) + (after + 1)
    if sizing_df is not None:
        partition_id = shiftright("_position", _ROW_BITS).cast("int")
        partition_sizes = dict(sizing_df.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
        row_id += get(
            split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>"),
            partition_id,
        )
    return indexed_df.select(row_id.alias(name), *indexed_df.columns[:-1])


def row_index_in_partition(position: Column) -> Column:
    """Extract a row's zero-based index within its partition from its ``monotonically_increasing_id``."""
    return position.bitwiseAND((1 << _ROW_BITS) - 1)


def rank_within_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1 in ``order``. Unlike with a window, a group may span many partitions."""
    numbered = add_surrogate_keys(df, "_number", [*group, *order])
    ranked = with_group_aggregates(numbered, group, F.min("_number").alias("_first"))
    return ranked.select(*df.columns, (col("_number") - col("_first") + 1).alias(name))


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the highest ID in use, or 0 for an empty table."""
    return df.agg(coalesce(F.max(key), lit(0))).first()[0]


def find_new_members(
    target: DataFrame, candidates: DataFrame, key: str, after: int | None = None
) -> DataFrame:
    """Return distinct candidates not in ``target`` (null-safe), with IDs above ``after`` (default: its max ``key``).

    ``target`` is first semi-joined to the candidates, so a small batch never triggers a shuffle of a large table.
    """
    natural_keys = candidates.columns
    distinct_candidates = materialize(candidates.distinct())
    existing_rows = lookup(
        target.select(*natural_keys),
        distinct_candidates,
        null_safe=natural_keys,
        how="semi",
    ).distinct()
    new_rows = lookup_distinct(
        distinct_candidates, existing_rows, null_safe=natural_keys, how="anti"
    )
    max_key = get_max_key(target, key) if after is None else after
    return add_surrogate_keys(new_rows, key, after=max_key).select(*target.columns)


def insert_if_absent(target: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Return ``target`` with any new candidates appended. Existing rows keep their IDs."""
    return target.unionByName(find_new_members(target, candidates, key))
