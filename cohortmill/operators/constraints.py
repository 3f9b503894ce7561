"""Primary key, uniqueness, not-null and foreign key checks for tables that cannot enforce them."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from cohortmill.operators.joins import LookupSpec, lookup, lookup_all
from cohortmill.operators.profiling import create_small_df
from cohortmill.operators.rows import union_all
from cohortmill.operators.sizing import is_broadcast_size
from cohortmill.sources.scratch import materialize


class ConstraintViolation(RuntimeError):
    """Raised when newly written tables violate a constraint, which prevents them from being published."""


@dataclass(frozen=True)
class KeyRule:
    """A constraint that forbids duplicates on ``unique`` (nulls compare equal) and nulls in ``not_null``.

    Rows with a null in any ``exempt_if_null`` column are exempt from the uniqueness check.
    """

    table: str
    name: str
    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    exempt_if_null: Sequence[str] = ()


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that the bigint ``column`` of ``child`` is null or exists in the same-named ``parent`` column."""

    child: str
    column: str
    parent: str


def check_keys(tables: Mapping[str, DataFrame], rules: Sequence[KeyRule]) -> DataFrame:
    """Return one result row per rule: ``table_name``, ``rule``, ``rows_checked`` and ``bad_rows``.

    The keys of all rules are unioned and counted in a single shuffle.
    """
    keys = union_all(
        _select_rule_keys(tables[rule.table], rule, index)
        for index, rule in enumerate(rules)
    )
    schema = {"place": "int", "count": "bigint"}
    zero_counts = create_small_df(
        keys.sparkSession, [(index, 0) for index in range(len(rules))], schema
    )
    key_counts = (
        keys.groupBy(*keys.columns)
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
    )
    totals = key_counts.groupBy("place").agg(
        F.sum("count").alias("rows_checked"),
        expr("sum(if(unfilled OR count > 1 AND NOT may_share, count, 0))").alias(
            "bad_rows"
        ),
    )
    label_cols = _label_columns(
        table_name=[rule.table for rule in rules], rule=[rule.name for rule in rules]
    )
    return totals.select(*label_cols, "rows_checked", "bad_rows")


def _label_columns(**labels: list[str]) -> list[Column]:
    """Build label columns from ``place``, the index that identifies a rule or foreign key during shuffles."""
    return [get(lit(values), "place").alias(name) for name, values in labels.items()]


def _select_rule_keys(df: DataFrame, rule: KeyRule, place: int) -> DataFrame:
    """Project a rule's key to a common schema, casting all but its first bigint column to string."""

    def any_null(columns: Sequence[str]) -> Column:
        return reduce(operator.or_, map(isnull, columns), lit(False))

    bigint_col = next(
        (name for name in rule.unique if (name, "bigint") in df.dtypes), None
    )
    string_cols = [
        col(name).cast("string") for name in rule.unique if name != bigint_col
    ]
    return df.select(
        lit(place).alias("place"),
        (col(bigint_col) if bigint_col else lit(None)).cast("bigint").alias("number"),
        (array(*string_cols) if string_cols else lit(None))
        .cast("array<string>")
        .alias("rest"),
        any_null(rule.not_null).alias("unfilled"),
        (any_null(rule.exempt_if_null) if rule.unique else lit(True)).alias(
            "may_share"
        ),
    )


def dangling_ids(
    children: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Return the distinct referenced IDs with no parent row: ``child_table``, ``fk_column`` and ``missing_id``.

    Uses bitmaps instead of a join. Each task packs its IDs into 64-bit words, one bit per consecutive ID,
    and a single shuffle of those words compares the referenced IDs with the existing ones.
    """

    def to_bitmasks(df: DataFrame, fk_indexes: list[int], side: str) -> DataFrame:
        ids = array(
            *(
                struct(lit(index), col(foreign_keys[index].column).alias("id"))
                for index in fk_indexes
            )
        )
        non_null_ids = df.select(inline(ids).alias("place", "id")).filter(
            "id IS NOT NULL"
        )
        masks = {"wanted": "0L", "present": "0L", side: "shiftleft(1L, int(id & 63))"}
        return non_null_ids.selectExpr(
            "place",
            "shiftright(id, 6) AS word",
            *(f"{masks[name]} AS {name}" for name in masks),
        )

    child_masks = (
        to_bitmasks(children[child], indexes, "wanted")
        for child, indexes in _fk_indexes_by_child(foreign_keys).items()
    )
    parent_masks = (
        to_bitmasks(parents[key.parent], [index], "present")
        for index, key in enumerate(foreign_keys)
    )
    masks_by_word = union_all([*child_masks, *parent_masks]).groupBy("place", "word")
    missing_masks = masks_by_word.agg(
        expr("bit_or(wanted) & ~bit_or(present) AS missing")
    ).filter("missing != 0")
    missing_bits = missing_masks.withColumn(
        "bit", expr("explode(sequence(0, 63))")
    ).filter("getbit(missing, bit) = 1")
    label_cols = _label_columns(
        child_table=[key.child for key in foreign_keys],
        fk_column=[key.column for key in foreign_keys],
    )
    return missing_bits.select(
        *label_cols, expr("shiftleft(word, 6) + bit AS missing_id")
    )


def check_foreign_keys(
    children: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Return all violations: ``child_table``, ``child_id`` (its first column), ``fk_column`` and ``missing_id``.

    A parent within the broadcast threshold is anti-joined directly to its children. Children of a larger
    parent are joined only to the dangling IDs, which are usually few enough to broadcast.
    """
    large_parent_fks = [
        key for key in foreign_keys if not is_broadcast_size(parents[key.parent])
    ]
    small_parent_fks = [key for key in foreign_keys if key not in large_parent_fks]
    orphans = [
        _find_orphans(children[key.child], parents[key.parent], key)
        for key in small_parent_fks
    ]
    return union_all(
        [*orphans, _find_orphans_batched(children, parents, large_parent_fks)]
        if large_parent_fks
        else orphans
    )


def _find_orphans(child: DataFrame, parent: DataFrame, key: ForeignKey) -> DataFrame:
    references = child.filter(isnotnull(key.column)).select(
        lit(key.child).alias("child_table"),
        col(child.columns[0]).alias("child_id"),
        lit(key.column).alias("fk_column"),
        col(key.column).alias("missing_id"),
    )
    return lookup(
        references,
        parent.select(col(key.column).alias("missing_id")),
        ["missing_id"],
        how="anti",
    )


def _find_orphans_batched(
    children: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    dangling = materialize(dangling_ids(children, parents, foreign_keys))

    def find_violations(child: str, fk_indexes: list[int]) -> DataFrame:
        fk_cols = [foreign_keys[index].column for index in fk_indexes]
        child_dangling = dangling.filter(col("child_table") == child)
        child_df = children[child].select(
            col(children[child].columns[0]).alias("child_id"), *fk_cols
        )
        missing_ids = {
            name: child_dangling.filter(col("fk_column") == name).select(
                "missing_id", "missing_id"
            )
            for name in fk_cols
        }
        joined = lookup_all(
            child_df,
            *(
                LookupSpec(missing_ids[name].toDF(name, f"_lost_{name}"), [name])
                for name in fk_cols
            ),
        )
        missing_refs = joined.select(
            "child_id", *(col(f"_lost_{name}").alias(name) for name in fk_cols)
        )
        violations = missing_refs.unpivot(
            "child_id", fk_cols, "fk_column", "missing_id"
        ).filter("missing_id IS NOT NULL")
        return violations.select(lit(child).alias("child_table"), "*")

    return union_all(
        find_violations(child, indexes)
        for child, indexes in _fk_indexes_by_child(foreign_keys).items()
    )


def _fk_indexes_by_child(foreign_keys: Sequence[ForeignKey]) -> dict[str, list[int]]:
    indexes_by_child = {}
    for index, key in enumerate(foreign_keys):
        indexes_by_child.setdefault(key.child, []).append(index)
    return indexes_by_child
