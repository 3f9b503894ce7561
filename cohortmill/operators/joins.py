"""Skew-resistant equi-joins on strict and null-safe keys.

A side whose input is within the broadcast threshold is left for Spark to broadcast. For a larger
side, one pass over the join keys detects hot keys (including null), and only those are salted.
Adaptive query execution (AQE) alone is not enough: it cannot split a skewed join whose other side is
an aggregate on the same key, which is the common case here.

The salt is a hash of the whole row, so pass only the columns that are needed downstream.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cohortmill.operators.rows import filter_not_null, quoted, unique_column_name
from cohortmill.operators.sizing import is_broadcast_size
from cohortmill.session import get_shuffle_partitions

# Maps the hash of a hot key to its salt factor: the number of splits its rows are spread across.
HotKeys = dict[int, int]

# Number of keys each sketch reports and tracks. There are enough sketches to report two keys per partition,
# so an unsalted key accounts for at most about half of an average partition's rows.
_REPORTED_KEYS = 500
_TRACKED_KEYS = 4096

# Splits are hash-partitioned, so load only balances if each task gets several. Tiny splits are not worth the overhead.
_SMALLEST_PART_ROWS = 1000
_MIN_PAIRS_PER_SPLIT = 20_000
_SPLITS_PER_TASK = 8


@dataclass(frozen=True, eq=False)
class LookupSpec:
    """Join keys and join type for a lookup against ``table``. Key columns have the same names on both sides.

    Nulls never match in ``strict`` columns and match each other in ``null_safe`` columns. ``how`` is
    ``left``, ``inner``, ``semi`` or ``anti``.
    """

    table: DataFrame
    strict: Sequence[str] = ()
    null_safe: Sequence[str] = ()
    how: str = "left"

    def __post_init__(self):
        if self.how not in ("left", "inner", "semi", "anti"):
            raise ValueError(f"Unsupported join type: {self.how}")

    @property
    def keys(self) -> list[str]:
        """All join key columns."""
        return [*self.strict, *self.null_safe]


@dataclass(frozen=True, eq=False)
class HotKeyProfile:
    """The hot keys of ``source``, shared by lookups whose left sides all derive from that table.

    All ``key_sets`` are profiled in one pass, which runs only if some lookup cannot be broadcast.
    """

    source: DataFrame
    key_sets: Sequence[list[str]]
    _first_use: Lock = field(default_factory=Lock, init=False, repr=False)

    def hot_keys(self, keys: list[str]) -> HotKeys:
        """Return the hot keys for one of the key sets."""
        with self._first_use:
            return self._found[self.key_sets.index(keys)]

    @cached_property
    def _found(self) -> list[HotKeys]:
        return find_hot_keys(self.source, self.key_sets)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    strict: Sequence[str] = (),
    null_safe: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join the non-key columns of ``table`` onto ``rows``. ``table`` should have few rows per key."""
    return lookup_all(rows, LookupSpec(table, strict, null_safe, how))


def lookup_distinct(
    rows: DataFrame,
    table: DataFrame,
    strict: Sequence[str] = (),
    null_safe: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Run an unsalted lookup for rows that cannot have hot keys, such as grouped results. Reads them only once."""
    return _salted_join(rows, LookupSpec(table, strict, null_safe, how), {})


def bucketed_lookup(
    rows: DataFrame, table: DataFrame, key: str, unbucketed_rows: DataFrame
) -> DataFrame:
    """Left join two tables co-bucketed on ``key`` without a shuffle. ``key`` must be unique in ``table``.

    Each bucket is processed by one task, so hot-key rows are read from ``unbucketed_rows`` instead, a splittable scan
    of the same data. Their matches in ``table`` are broadcast: one row for each key that the sketches report.
    """
    hot_keys = (
        {}
        if is_broadcast_size(unbucketed_rows)
        else find_hot_keys(unbucketed_rows, [[key]])[0]
    )
    if not hot_keys:
        return lookup_distinct(rows, table, [key])
    hot_values = (
        unbucketed_rows.filter(xxhash64(key).isin(list(hot_keys)) & isnotnull(key))
        .select(key)
        .distinct()
        .collect()
    )
    is_hot_or_null = isnull(key) | col(key).isin([value for (value,) in hot_values])
    broadcast_joined = lookup_distinct(
        unbucketed_rows.filter(is_hot_or_null),
        broadcast(table.filter(is_hot_or_null)),
        [key],
    )
    return lookup_distinct(rows.filter(~is_hot_or_null), table, [key]).union(
        broadcast_joined
    )


def lookup_all(
    rows: DataFrame, *specs: LookupSpec, profile: HotKeyProfile | None = None
) -> DataFrame:
    """Apply several lookups keyed on columns of ``rows``. Without a ``profile``, one pass detects all hot keys."""
    for spec in specs:
        _require_same_types(rows, spec.table, spec.keys)
    shuffle_specs = [spec for spec in specs if not is_broadcast_size(spec.table)]
    profile = profile or HotKeyProfile(rows, [spec.keys for spec in shuffle_specs])
    for spec in specs:
        rows = _salted_join(
            rows, spec, profile.hot_keys(spec.keys) if spec in shuffle_specs else {}
        )
    return rows


def join_many_to_many(
    rows: DataFrame,
    table: DataFrame,
    strict: Sequence[str] = (),
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Run a many-to-many inner join with partitions balanced by output size.

    A key with a few thousand rows on each side produces millions, however small the inputs look to Spark.
    Such keys are salted on both sides, splitting their row pairs into a grid of cells spread across tasks.
    """
    keys = [*strict, *null_safe]
    _require_same_types(rows, table, keys)
    rows, table = (filter_not_null(side, strict) for side in (rows, table))
    left_factors, right_factors = _compute_salt_factors(rows, table, keys)
    if not left_factors:
        return _salted_join(rows, LookupSpec(table, strict, null_safe, "inner"), {})

    rows, table = _salt(rows, table, keys, left_factors, "_row_part")
    table, rows = _salt(table, rows, keys, right_factors, "_table_part")
    # An explicit partition count prevents AQE from coalescing the cells again.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    salted_key = struct(*keys, "_row_part", "_table_part")
    rows, table = (
        side.withColumn("_cell", salted_key).drop("_row_part", "_table_part")
        for side in (rows, table)
    )
    return (
        rows.repartition(num_partitions, "_cell")
        .join(table.drop(*keys).repartition(num_partitions, "_cell"), "_cell")
        .drop("_cell")
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row with a join, since a window would put each group in a single partition.

    ``rows`` is read more than once, so it should be materialized or cheap to compute.
    """
    return lookup(rows, rows.groupBy(*keys).agg(*aggregates), null_safe=keys)


def find_hot_keys(rows: DataFrame, key_sets: Sequence[Sequence[str]]) -> list[HotKeys]:
    """Find the keys frequent enough to cause partition skew, for each set of key columns.

    Counts are estimated with fixed-size sketches. Estimation errors can affect load balance, but never correctness.
    """
    if not key_sets:
        return []
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    hashes = rows.select(
        posexplode(array(*(xxhash64(*keys) for keys in key_sets))).alias(
            "key_set", "key"
        )
    )
    coalesced = hashes.coalesce(
        max(num_partitions, spark.sparkContext.defaultParallelism)
    )
    top_k_expr = f"filter(approx_top_k(key, {_REPORTED_KEYS}, {_TRACKED_KEYS}), top -> top.count > {_SMALLEST_PART_ROWS})"
    shards = (
        coalesced.groupBy("key_set", pmod("key", _num_sketches(num_partitions)))
        .agg(F.count("*"), expr(top_k_expr))
        .collect()
    )
    total_rows = sum(count for key_set, _, count, _ in shards if key_set == 0)
    rows_per_split = max(
        total_rows / (num_partitions * _SPLITS_PER_TASK), _SMALLEST_PART_ROWS
    )
    hot_keys = [{} for _ in key_sets]
    for key_set, _, _, top_keys in shards:
        hot_keys[key_set] |= {
            key: math.ceil(count / rows_per_split)
            for key, count in top_keys
            if count > rows_per_split
        }
    return hot_keys


def _num_sketches(num_partitions: int) -> int:
    return math.ceil(2 * num_partitions / _REPORTED_KEYS)


def _compute_salt_factors(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[HotKeys, HotKeys]:
    """Compute each side's salt factors for the keys with the largest join output."""
    key = xxhash64(*keys).alias("key")
    tagged_keys = rows.select(key, lit(True).alias("in_rows")).union(
        table.select(key, lit(False))
    )
    key_counts = tagged_keys.groupBy("key").agg(
        expr("count_if(in_rows) + 1D AS a"), expr("count_if(NOT in_rows) + 1D AS b")
    )
    pair_count = col("a") * col("b")
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # All keys under the threshold aggregate into one row that sorts first, so a single pass also gives the total.
    grouped = key_counts.groupBy(
        when(pair_count > _MIN_PAIRS_PER_SPLIT, struct("key", "a", "b")).alias("heavy")
    )
    ranked = grouped.agg(F.sum(pair_count).alias("work")).orderBy(
        isnotnull("heavy"), desc("work")
    )
    top_rows = ranked.take(_num_sketches(num_partitions) * _REPORTED_KEYS)

    pairs_per_split = max(
        sum(row.work for row in top_rows) / (_SPLITS_PER_TASK * num_partitions),
        _MIN_PAIRS_PER_SPLIT,
    )
    left_factors, right_factors = {}, {}
    for key_hash, left_count, right_count in (
        row.heavy for row in top_rows if row.heavy
    ):
        if (num_splits := math.ceil(left_count * right_count / pairs_per_split)) > 1:
            left_factors[key_hash] = min(
                math.ceil(math.sqrt(num_splits * left_count / right_count)), num_splits
            )
            right_factors[key_hash] = math.ceil(num_splits / left_factors[key_hash])
    return left_factors, right_factors


def _require_same_types(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> None:
    for key in keys:
        if rows.schema[key].dataType != table.schema[key].dataType:
            raise TypeError(
                f"The two sides hold different types in the key column {key}."
            )


def _salted_join(rows: DataFrame, match: LookupSpec, hot_keys: HotKeys) -> DataFrame:
    table, strict = match.table, list(match.strict)
    if match.how in ("semi", "anti"):
        table = table.select(*match.keys)
    salt_col = unique_column_name(rows, "_salt", table)
    if hot_keys:
        rows, table = _salt(rows, table, match.keys, hot_keys, salt_col)
        strict.append(salt_col)
    keys = [*strict, *match.null_safe]
    right_aliases = {
        key: unique_column_name(rows, f"_partner_{index}", table)
        for index, key in enumerate(keys)
    }
    condition = [col(key) == col(right_aliases[key]) for key in strict]
    condition += [
        col(key).eqNullSafe(col(right_aliases[key])) for key in match.null_safe
    ]
    return rows.join(
        table.withColumnsRenamed(right_aliases), condition, match.how
    ).drop(*right_aliases.values(), salt_col)


def _salt(
    split_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows of ``split_df`` and replicate those of ``replicated_df`` once per salt value.

    The salt depends only on a row's values and partition ID, so it is deterministic across task retries,
    while identical rows from different partitions are still spread out.
    """
    hash_expr = f"xxhash64({', '.join(map(quoted, keys))})"
    hashes_by_factor = {}
    for key_hash, factor in hot_keys.items():
        hashes_by_factor.setdefault(factor, []).append(f"{key_hash}L")
    is_hot = expr(
        f"{hash_expr} IN ({', '.join(f'{key_hash}L' for key_hash in hot_keys)})"
    )
    cases = (
        f"WHEN {hash_expr} IN ({', '.join(hashes_by_factor[factor])}) THEN {factor}"
        for factor in sorted(hashes_by_factor, reverse=True)
    )
    salt_factor = expr(f"CASE {' '.join(cases)} END")
    hashable_cols = [
        quoted(column)
        for column, dtype in split_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = pmod(F.hash(spark_partition_id(), *hashable_cols), salt_factor)
    all_salts = sequence(lit(0), when(is_hot, salt_factor - 1).otherwise(0))
    return split_df.withColumn(
        name, when(is_hot, salt).otherwise(0)
    ), replicated_df.withColumn(name, explode(all_salts))
