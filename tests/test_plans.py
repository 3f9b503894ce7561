"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql.functions import lit

from cohortmill import schema
from cohortmill.operators import constraints, joins
from cohortmill.operators.constraints import dangling_ids
from cohortmill.plans import dimensions
from cohortmill.plans.warehouse import FOREIGN_KEYS, build
from cohortmill.queries import audits, cleaning, reports, steps, warehouse
from cohortmill.sources.tables import staging_rows, read_stored_star
from tests.support.frames import assert_same_rows, records, settings


@pytest.fixture
def plan_of(spark, tiny_dir, capsys, no_broadcast):
    def explain_query(query, data_dir=tiny_dir):
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_cleaning_shuffles_once_after_partial_aggregation(plan_of):
    assert "Exchange" not in get_plan_operators(plan_of(cleaning.standardize_rows))
    plan = plan_of(cleaning.clean_records)
    assert get_plan_operators(plan).count("Exchange") == 1 and "partial_min" in plan


def test_unused_columns_are_pruned(plan_of):
    assert get_scanned_columns(plan_of(steps.any_true)) == {
        "nom",
        "prenom",
        "date_naissance",
        "annee",
        "publie",
    }
    assert get_scanned_columns(plan_of(reports.internship_durations)) == {
        "pays",
        "date_debut",
        "date_fin",
    }


@pytest.mark.parametrize(
    ("query", "unneeded"),
    [
        (reports.top_internship_hosts, {"id_template", "id_etudiant", "id_projet"}),
        (reports.hiring_outcomes, {"id_template", "id_stage", "nom"}),
        (warehouse.resolve_foreign_keys, {"matiere", "nationalite"}),
    ],
)
def test_salting_preserves_column_pruning(plan_of, large_dir, query, unneeded):
    plan = plan_of(query, large_dir)
    assert "_salt" in plan and not get_scanned_columns(plan) & unneeded


def test_foreign_key_check_uses_single_shuffle_of_id_bitmaps(plan_of):
    def find_orphan_ids(spark, data_dir):
        tables = read_stored_star(spark, data_dir).tables()
        return dangling_ids(tables, tables, FOREIGN_KEYS)

    plan = plan_of(find_orphan_ids)
    assert (
        get_plan_operators(plan).count("Exchange") == 1
        and "partial_bit_or" in plan
        and "Join" not in plan
    )


def test_orphan_rows_are_fetched_without_shuffling_fact_table(spark, large_dir, capsys):
    warehouse.check_references(spark, large_dir).explain("formatted")
    assert "Exchange" not in get_plan_operators(capsys.readouterr().out)


def test_only_ids_of_large_parent_tables_are_shuffled(spark, large_dir, monkeypatch):
    shuffled_keys = []
    monkeypatch.setattr(
        constraints,
        "dangling_ids",
        lambda *args: shuffled_keys.extend(args[2]) or dangling_ids(*args),
    )
    expected = records(warehouse.check_references(spark, large_dir))
    assert expected and not shuffled_keys
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        assert_same_rows(warehouse.check_references(spark, large_dir), expected)
    assert [key.column for key in FOREIGN_KEYS if key not in shuffled_keys] == [
        "id_ecole"
    ]


@pytest.mark.parametrize(("threshold", "passes"), [("-1", 1), ("10m", 0)])
def test_build_detects_hot_keys_at_most_once(
    spark, store, tiny_dir, monkeypatch, threshold, passes
):
    calls, find_hot_keys = [], joins.find_hot_keys
    monkeypatch.setattr(
        joins, "find_hot_keys", lambda *args: calls.append(1) or find_hot_keys(*args)
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ), store.load() as load:
        build(staging_rows(spark, tiny_dir), load)
    assert len(calls) == passes


def test_shared_hot_key_profile_salts_skewed_person_lookups(
    spark, large_dir, no_broadcast, capsys
):
    df = staging_rows(spark, large_dir)
    star = read_stored_star(spark, large_dir)
    hot_key_df = df.withColumns(
        {"nom": lit("X"), "prenom": lit("X"), "date_naissance": lit(None).cast("date")}
    )
    profile = dimensions.build_hot_key_profile(df.union(hot_key_df))
    for derive, table in [
        (dimensions.students, schema.EMPLOYMENTS),
        (dimensions.subject_lists, schema.STUDENTS),
    ]:
        derive(df, star.read(table), profile).explain("formatted")
        assert "_salt" in capsys.readouterr().out


def test_filters_are_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*IsNotNull\(annee\)", plan_of(audits.student_history)
    )


def test_cube_explodes_rows_only_after_large_shuffles(plan_of):
    operators = get_plan_operators(plan_of(reports.enrolment_cube))
    operators_after_explode = operators[::-1][: operators[::-1].index("Generate")]
    assert "Expand" not in operators and operators_after_explode.count("Exchange") == 1


def test_top_hosts_applies_window_group_limit_before_shuffle(plan_of):
    assert (
        get_plan_operators(plan_of(reports.top_internship_hosts)).count(
            "WindowGroupLimit"
        )
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_records,
        cleaning.match_keys,
        warehouse.resolve_foreign_keys,
        warehouse.check_references,
        warehouse.dim_subject_list,
        audits.sheet_value_counts,
        audits.repeated_sheet_rows,
        reports.overlapping_internships,
    ],
)
def test_plan_has_no_python_udf_window_nested_loop_or_forced_broadcast(plan_of, query):
    operators = " ".join(get_plan_operators(plan_of(query)))
    assert "Scan" in operators and not re.search(
        "Python|Arrow|Window|NestedLoop|Cartesian|Broadcast", operators
    )
