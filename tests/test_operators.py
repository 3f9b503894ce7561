"""Test the DataFrame operators against brute-force results on small datasets with nulls, ties and skewed keys."""

import random
from collections import Counter
from datetime import date, timedelta
from functools import cache
from itertools import combinations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    count,
    count_distinct,
    create_map,
    desc,
    expr,
    lit,
    parse_json,
    spark_partition_id,
    xxhash64,
)

from cohortmill.operators import (
    intervals,
    joins,
    merge,
    numbering,
    profiling,
    rows,
    sizing,
)
from cohortmill.operators.components import connected_components
from cohortmill.operators.constraints import (
    ForeignKey,
    KeyRule,
    check_keys,
    check_foreign_keys,
)
from cohortmill.sources.scratch import materialize
from tests.support.frames import (
    assert_same_rows,
    to_row_multiset,
    create_dataframe,
    settings,
)

NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


class TestRows:
    def test_require_columns_reports_all_missing_columns(self, spark):
        with pytest.raises(rows.InvalidInput, match="annee, ecole"):
            rows.require_columns(spark.range(1), ["id", "ecole", "annee"])

    def test_require_rows_rejects_empty_input(self, spark):
        with pytest.raises(rows.InvalidInput):
            rows.require_rows(spark.range(0))

    def test_rename_headers_requires_exact_match(self, spark):
        df = spark.range(1).selectExpr("1 AS NOM", "2 AS `Année`", "3 AS `a.b`")
        assert rows.rename_headers(df, {"Nom": "x", "Année": "annee"}).columns == [
            "NOM",
            "annee",
            "a.b",
        ]

    @pytest.mark.parametrize("ansi", ["true", "false"])
    def test_conform_schema_fails_on_invalid_cast(self, spark, ansi):
        df = create_dataframe(
            spark, {"day": "string"}, [("2020-01-01",), (None,), ("abc",)]
        )
        with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
            PySparkException, match="date: abc"
        ):
            rows.conform_schema(df, {"day": "date"}).collect()

    def test_sorting_puts_nulls_last(self, spark):
        df = create_dataframe(spark, {"n": "int"}, [(2,), (None,), (1,)])
        assert [n for (n,) in rows.sort_rows(df, ["n"]).collect()] == [1, 2, None]


def test_value_counts_sorts_by_count_descending_with_nulls_last_on_ties(spark):
    df = create_dataframe(
        spark,
        {"name": "string"},
        [(name,) for name in ("a", None, "c", "b", "c", None, "b", "c")],
    )
    assert profiling.value_counts(df, "name").collect() == [
        ("c", 3),
        ("b", 2),
        (None, 2),
        ("a", 1),
    ]


class TestMerge:
    @pytest.mark.parametrize(
        ("rule", "kind", "groups"),
        [
            (
                merge.FIRST_NON_NULL,
                "string",
                {(None, "b", "a"): "b", ("", "a"): "", (None,): None},
            ),
            (
                merge.LONGEST_TEXT,
                "string",
                {("a", "zz", "bb"): "zz", ("😀", "ab"): "ab", (None, "", "  "): None},
            ),
            (
                merge.ANY_TRUE,
                "boolean",
                {(None, None): None, (None, False): False, (False, True): True},
            ),
            (
                merge.distinct_list(),
                "string",
                {("b", " a", "b", "B", "É"): "B; a; b; É", (None, ""): None},
            ),
            (merge.EARLIEST, "int", {(3, None, 1): 1}),
        ],
    )
    def test_single_pass_and_incremental_merges_match(self, spark, rule, kind, groups):
        data = [
            (key, position, value)
            for key, group in enumerate(groups)
            for position, value in enumerate(group)
        ]
        df = create_dataframe(
            spark, {"key": "int", "at": "int", "value": kind}, data[::-1]
        )
        rules = {"value": rule}
        partials_df = merge.gather(df, ["key", "at"], rules, "at")
        assert_same_rows(
            merge.merge_by_key(df, ["key"], rules, "at"), enumerate(groups.values())
        )
        assert_same_rows(
            merge.finish(merge.combine(partials_df, ["key"], rules), rules),
            enumerate(groups.values()),
        )

    def test_latest_rows_keeps_entire_row_including_nulls(self, spark):
        df = create_dataframe(
            spark,
            {"value": "string", "key": "int", "at": "int"},
            [("old", None, 1), (None, None, 2)],
        )
        assert_same_rows(merge.latest_rows(df, ["key"], "at"), [(None, None, 2)])


@pytest.mark.usefixtures("no_broadcast")
class TestJoins:
    @pytest.fixture
    def skewed(self, spark):
        """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
        return spark.range(30_000, numPartitions=4).selectExpr(
            "id", "element_at(array(0, NULL, id), int(id % 3) + 1) AS key"
        )

    @pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
    @pytest.mark.parametrize("null_safe", [False, True])
    def test_salted_lookup_matches_unsalted_join(self, spark, skewed, how, null_safe):
        lookup_df = create_dataframe(
            spark,
            {"key": "bigint", "label": "string"},
            [(0, "a"), (0, "b"), (None, "c"), (5, "d"), (6, "e")],
        )
        right_df = lookup_df.withColumnRenamed("key", "other")
        expected_df = skewed.join(
            right_df, expr("key <=> other" if null_safe else "key = other"), how
        ).drop("other")
        join_keys = {"null_safe" if null_safe else "strict": ["key"]}
        assert_same_rows(
            joins.lookup(skewed, lookup_df, **join_keys, how=how), expected_df
        )

    def test_group_aggregates_avoid_partition_skew(self, spark, skewed):
        with settings(spark, NO_AQE_CONF):
            totals_df = joins.with_group_aggregates(
                skewed, ["key"], count("*").alias("n")
            ).filter("n > 0")
            assert largest_partition_fraction(totals_df) < 0.3
        assert to_row_multiset(totals_df.select("n")) == {
            (10_000,): 20_000,
            (1,): 10_000,
        }

    def test_many_to_many_join_handles_skew_on_either_or_both_sides(self, spark):
        def build_side(name, sizes):
            return create_dataframe(
                spark,
                {"key": "int", name: "int"},
                [(key, n) for key, size in sizes.items() for n in range(size)],
            )

        left = {1: 700, 2: 25_000, 3: 2, 4: 1, None: 9}
        right = {1: 500, 2: 3, 3: 25_000, 5: 1, None: 9}
        joined_df = joins.join_many_to_many(
            build_side("a", left), build_side("b", right), ["key"]
        )
        counts_df = joined_df.groupBy("key").agg(
            count("*").alias("rows"), count_distinct("a", "b")
        )
        assert_same_rows(
            counts_df,
            [
                (key, left[key] * right[key], left[key] * right[key])
                for key in (1, 2, 3)
            ],
        )

    def test_exploding_join_of_small_inputs_is_spread_across_partitions(self, spark):
        left_df, right_df = (
            materialize(
                spark.range(1500, numPartitions=1).selectExpr(
                    "int(NULL) AS key", f"id AS {name}"
                )
            )
            for name in "ab"
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10mb"}):
            df = joins.join_many_to_many(left_df, right_df, null_safe=["key"])
            assert (
                largest_partition_fraction(df) < 0.3
                and df.distinct().count() == df.count() == 1500**2
            )

    def test_only_hot_keys_are_salted(self, skewed):
        hot_keys, hot_ids = joins.find_hot_keys(skewed, [["key"], ["id"]])
        assert len(hot_keys) == 2 and min(hot_keys.values()) > 2 and not hot_ids

    def test_find_hot_keys_exceeds_single_sketch_limit_with_many_partitions(
        self, spark
    ):
        keys_df = spark.range(900 * 2000).selectExpr("id % 900 AS key")
        with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
            (hot_keys,) = joins.find_hot_keys(keys_df, [["key"]])
        assert len(hot_keys) == 900

    def test_lookup_rejects_mismatched_join_key_types(self, spark):
        with pytest.raises(TypeError, match="id"):
            joins.lookup(
                spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
            )


class TestSizing:
    def test_broadcast_requires_measured_size_within_threshold(self, spark):
        materialized_df = materialize(spark.range(10_000))
        assert sizing.is_broadcast_size(
            materialized_df
        ) and not sizing.is_broadcast_size(spark.range(1))
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
            assert not sizing.is_broadcast_size(materialized_df)

    def test_repartitions_only_when_scan_leaves_cores_idle(self, spark):
        cores = spark.sparkContext.defaultParallelism
        single_partition_df, multi_partition_df = (
            materialize(
                spark.range(300_000, numPartitions=n).select(xxhash64("id").alias("id"))
            )
            for n in (1, cores)
        )
        assert (
            sizing.repartition_if_needed(multi_partition_df, "id") is multi_partition_df
        )
        assert (
            sizing.repartition_if_needed(
                single_partition_df, "id"
            ).rdd.getNumPartitions()
            == cores
        )


class TestNumbering:
    def test_surrogate_keys_are_consecutive_and_stable_across_uneven_partitions(
        self, spark
    ):
        source_df = spark.range(1000, numPartitions=9).filter(
            "id NOT BETWEEN 0 AND 130 AND id NOT BETWEEN 400 AND 700"
        )
        keyed_df = numbering.add_surrogate_keys(source_df, "key", after=41)
        assert sorted(row.key for row in keyed_df.collect()) == list(
            range(42, 42 + source_df.count())
        )
        assert_same_rows(keyed_df.repartition(3), keyed_df)

    def test_surrogate_keys_follow_sort_order_across_partitions(self, spark):
        with settings(spark, NO_AQE_CONF):
            keyed_df = numbering.add_surrogate_keys(
                spark.range(500), "key", [desc("id")]
            )
        assert_same_rows(keyed_df, [(500 - n, n) for n in range(500)])

    def test_rank_within_group_spans_partitions(self, spark):
        data = [(None if n < 400 else n % 2, n) for n in range(500)]
        with settings(spark, NO_AQE_CONF):
            ranked_df = numbering.rank_within_group(
                create_dataframe(spark, {"group": "int", "n": "int"}, data),
                ["group"],
                ["n"],
                "rank",
            )
        assert_same_rows(
            ranked_df,
            [(g, n, sum(h == g and m <= n for h, m in data)) for g, n in data],
        )

    def test_insert_if_absent_is_idempotent(self, spark):
        target_df = create_dataframe(
            spark, {"id": "bigint", "name": "string"}, [(7, "a"), (3, None)]
        )
        source_df = create_dataframe(
            spark, {"name": "string"}, [("a",), ("b",), ("b",), (None,)]
        )
        merged_df = numbering.insert_if_absent(target_df, source_df, "id")
        assert_same_rows(merged_df, [(7, "a"), (3, None), (8, "b")])
        assert_same_rows(
            numbering.insert_if_absent(merged_df, source_df, "id"), merged_df
        )
        assert_same_rows(
            numbering.insert_if_absent(target_df.limit(0), source_df.limit(1), "id"),
            [(1, "a")],
        )


@pytest.mark.parametrize("copies", [2, 3000], ids=["plain", "salted"])
def test_lookup_preserves_columns_of_any_name_and_type(spark, no_broadcast, copies):
    names = ["_salt", "_SALT_", "_partner_0", "a.b", "back`tick"]
    unhashable = create_map(lit("k"), lit(1)).alias("map"), parse_json(lit("{}")).alias(
        "json"
    )
    df = spark.range(copies).select(
        "id", lit(7).alias("key"), *(lit(n).alias(n) for n in names), *unhashable
    )
    result_df = joins.lookup(
        df,
        create_dataframe(spark, {"key": "int", "_salt__": "string"}, [(7, "seven")]),
        ["key"],
    )
    assert result_df.columns == [*df.columns, "_salt__"]
    assert_same_rows(
        result_df.drop("map", "json"), [(n, 7, *names, "seven") for n in range(copies)]
    )


def test_check_keys_counts_all_violating_rows(spark):
    df = create_dataframe(
        spark,
        {"id": "int", "name": "string"},
        [(1, "a"), (1, "a"), (2, "a"), (None, None), (3, None)],
    )
    rules = [
        KeyRule("t", "primary_key", ["id"], not_null=["id"]),
        KeyRule("t", "unique", ["name"], exempt_if_null=["name"]),
        KeyRule("t", "filled", not_null=["name"]),
        KeyRule("empty", "primary_key", ["id"]),
    ]
    expected = [
        ("t", "primary_key", 5, 3),
        ("t", "unique", 5, 3),
        ("t", "filled", 5, 2),
        ("empty", "primary_key", 0, 0),
    ]
    assert_same_rows(check_keys({"t": df, "empty": df.limit(0)}, rules), expected)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_check_foreign_keys_finds_orphans_across_bigint_range(spark, threshold):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    tables = {
        "child": create_dataframe(
            spark, {"row": "bigint", "id": "bigint"}, enumerate([*ids, *ids, None])
        ),
        "parent": materialize(
            create_dataframe(
                spark, {"id": "bigint"}, [(key,) for key in [*ids[1::2] * 2, None]]
            )
        ),
    }
    expected = [
        ("child", row, "id", key) for row, key in enumerate(ids * 2) if key in ids[::2]
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_same_rows(
            check_foreign_keys(tables, tables, [ForeignKey("child", "id", "parent")]),
            expected,
        )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(2000)]
        + [(-1, -n) for n in range(1, 3000)]
        + [(9000, 9000)]
    )
    edges += [
        (rng.randrange(5000, 5600), rng.randrange(5000, 5600)) for _ in range(300)
    ]
    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        larger, smaller = sorted((expected[a], expected[b]), key=len, reverse=True)
        larger |= smaller
        expected.update(dict.fromkeys(smaller, larger))

    actual = {}
    for node, component in connected_components(
        create_dataframe(spark, {"a": "bigint", "b": "bigint"}, edges)
    ).collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, {id(nodes): nodes for nodes in expected.values()}.values())
    )


@cache
def levenshtein(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        levenshtein(a[1:], b) + 1,
        levenshtein(a, b[1:]) + 1,
        levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
    )


class TestIntervals:
    TYPES = {"group": "int", "id": "int", "start": "date", "end": "date"}

    @pytest.fixture
    def spans(self):
        rng = random.Random(8)
        starts = [date(1969, 10, 1) + timedelta(rng.randrange(250)) for _ in range(150)]
        return [
            (min(n, 2), n, start, start + timedelta(rng.choice([0, 0, 1, 31, 32, 400])))
            for n, start in enumerate(starts)
        ]

    def test_overlapping_pairs(self, spark, spans):
        pairs = (
            (a, b, max(a[2], b[2]), min(a[3], b[3]))
            for a, b in combinations(spans, 2)
            if a[0] == b[0]
        )
        expected = [
            (a[0], a[1], b[1], start, (end - start).days + 1)
            for a, b, start, end in pairs
            if start <= end
        ]
        result_df = intervals.overlapping_pairs(
            create_dataframe(spark, self.TYPES, spans), ["group"], "id", "start", "end"
        )
        assert_same_rows(result_df, expected)

    def test_monthly_interval_stats(self, spark, spans):
        spans = [*spans, (None, -1, date(9999, 12, 30), date.max)]
        entries_by_month = {}
        for group, key, start, end in spans:
            for day in (start + timedelta(n) for n in range((end - start).days + 1)):
                entries_by_month.setdefault((group, day.replace(day=1)), []).append(
                    (key, day, day == start)
                )
        expected = []
        for group_month, entries in entries_by_month.items():
            keys, days, start_flags = zip(*entries)
            expected.append(
                (
                    *group_month,
                    len(set(keys)),
                    sum(start_flags),
                    len(days),
                    max(Counter(days).values()),
                )
            )
        assert_same_rows(
            intervals.monthly_interval_stats(
                create_dataframe(spark, self.TYPES, spans), ["group"], "start", "end"
            ),
            expected,
        )
