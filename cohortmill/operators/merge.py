"""Merge duplicate rows using per-column rules.

Every rule produces a mergeable aggregation state. Groups of any size are therefore partially aggregated
before the shuffle, and combining the states of incremental batches gives the same result
as a full recompute.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_set,
    flatten,
    length,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from cohortmill.functions.lists import join_list
from cohortmill.functions.text import empty_to_null, fold_accents, strip


@dataclass(frozen=True)
class MergeRule:
    """``gather`` aggregates (value, row order) to a state, ``combine`` merges states, ``finish`` extracts the result."""

    gather: Callable[[Column, Column], Column]
    combine: Callable[[Column], Column]
    finish: Callable[[Column], Column] = lambda state: state


def _first_non_null_value(value: Column, order: Column) -> Column:
    return F.min(
        when(value.isNotNull(), struct(order.alias("position"), value.alias("value")))
    )


def _longest_value(value: Column, order: Column) -> Column:
    sort_key = struct(
        (-length(value)).alias("shortness"),
        order.alias("position"),
        value.alias("value"),
    )
    return F.min(when(strip(value) != "", sort_key))


def _distinct_values(value: Column, _order: Column) -> Column:
    return collect_set(empty_to_null(strip(value)))


def _union_of_sets(values: Column) -> Column:
    return array_distinct(flatten(collect_set(values)))


def by_aggregate(aggregate: Callable[[Column], Column]) -> MergeRule:
    """Build a rule from an aggregate that can be reapplied to its partial results, such as ``sum`` or ``max``."""
    return MergeRule(lambda value, _order: aggregate(value), aggregate)


def distinct_list(separator: str = "; ") -> MergeRule:
    """Build a rule that concatenates the distinct, stripped, non-blank values in code-point order."""
    return MergeRule(
        _distinct_values,
        _union_of_sets,
        lambda values: join_list(sort_array(values), separator),
    )


FIRST_NON_NULL = MergeRule(_first_non_null_value, F.min, lambda state: state["value"])
LONGEST_TEXT = MergeRule(_longest_value, F.min, lambda state: state["value"])
ANY_TRUE = by_aggregate(bool_or)
EARLIEST = by_aggregate(F.min)
LATEST = by_aggregate(F.max)
TOTAL = by_aggregate(F.sum)

Rules = Mapping[str, MergeRule]


def gather(df: DataFrame, keys: Sequence[str], rules: Rules, order: str) -> DataFrame:
    """Aggregate to one row of states per key. ``order`` names the column that defines row order."""
    return df.groupBy(*keys).agg(
        *(
            rule.gather(col(name), col(order)).alias(name)
            for name, rule in rules.items()
        )
    )


def combine(states: DataFrame, keys: Sequence[str], rules: Rules) -> DataFrame:
    """Merge each key's aggregation states from separate batches."""
    return states.groupBy(*keys).agg(
        *(rule.combine(col(name)).alias(name) for name, rule in rules.items())
    )


def finish(states: DataFrame, rules: Rules) -> DataFrame:
    """Convert aggregation states to their final values."""
    return states.withColumns(
        {name: rule.finish(col(name)) for name, rule in rules.items()}
    )


def merge_by_key(
    df: DataFrame, keys: Sequence[str], rules: Rules, order: str
) -> DataFrame:
    """Deduplicate by key (nulls compare equal), merging each column in ``rules``, in a single shuffle."""
    return finish(gather(df, keys, rules, order), rules)


def latest_rows(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the latest row for each key, according to ``order``."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(max_by(struct(*value_cols), order).alias("_row"))
    return latest.select(*keys, "_row.*").select(*df.columns)


def collated_list(
    df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    output_col: str,
    separator: str = "; ",
) -> DataFrame:
    """Each key's distinct items joined in dictionary order: ``Chimie; Économie; Physique``."""
    item_sets = df.groupBy(*keys).agg(collect_set(item_col).alias(output_col))
    sortable_items = transform(
        output_col,
        lambda value: struct(fold_accents(value).alias("folded"), value.alias("item")),
    )
    return item_sets.select(
        *keys,
        array_join(sort_array(sortable_items)["item"], separator).alias(output_col)
    )
