"""Tests that updates are idempotent, preserve existing data and recover from crashes. All records are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cohortmill import schema
from cohortmill.plans import (
    cleaning,
    export,
    harmonising,
    incremental,
    staging_updates,
    warehouse,
    warehouse_updates,
)
from cohortmill.plans.staging import STAGING
from cohortmill.schema import RECORD_COLUMNS
from cohortmill.sources import deliveries
from cohortmill.sources.keyed_table import KeyedTable
from cohortmill.sources.scratch import materialize, create_scratch_store
from cohortmill.sources.tables import (
    Star,
    read_table,
    sheet_rows,
    staging_rows,
    read_stored_star,
)
from tests.support import scenario
from tests.support.files import build_csv_text, write_files
from tests.support.frames import assert_same_rows, to_row_multiset, sheet, staged


@pytest.fixture
def warehouse_copy(spark, store, awkward_dir):
    with store.load() as load:
        load.replace_all(read_stored_star(spark, awkward_dir).tables())
    return store


def test_upsert_is_idempotent(spark, store, awkward_dir):
    files_df = read_table(spark, awkward_dir, "csv_files")
    with store.load() as load:
        first_df = staging_updates.upsert_deliveries(
            staging_rows(spark, awkward_dir), files_df, load
        )
    with store.load() as load:
        second_df = staging_updates.upsert_deliveries(
            load.read(STAGING), files_df, load
        )
    assert_same_rows(
        second_df.select(*RECORD_COLUMNS), first_df.select(*RECORD_COLUMNS)
    )
    assert second_df.filter("action = 'inserted'").isEmpty()
    assert spark.read.parquet(load.path(STAGING)).columns == list(RECORD_COLUMNS)


def test_harmonise_is_idempotent(spark, sample_dir):
    harmonised_df = materialize(harmonising.harmonise(staging_rows(spark, sample_dir)))
    assert not harmonised_df.filter("changed_cells > 0").isEmpty()
    assert_same_rows(
        harmonising.harmonise(harmonised_df),
        harmonised_df.withColumn("changed_cells", lit(0)),
    )


def test_replacing_year_does_not_rewrite_other_partitions(spark, store, tmp_path):
    def get_other_partition_files():
        return {
            path for path in store.read(STAGING).inputFiles() if "=2021/" not in path
        }

    with store.load() as load:
        load.replace(
            STAGING,
            staged(
                spark,
                [
                    {"nom": "old", "annee": year}
                    for year in (None, 2020, 2021, 2021, 2022)
                ],
            ),
        )
    csv_text = build_csv_text(
        [{"nom": "new", "annee": year} for year in (None, 2020, 2021)]
    )
    files_df = deliveries.read_folder(
        spark, write_files(tmp_path / "in", {"1.csv": csv_text})
    )
    assert staging_updates.replace_latest_year(files_df, store) == 2021
    files_before = get_other_partition_files()
    assert staging_updates.replace_latest_year(files_df, store) == 2021
    assert staging_updates.replace_latest_year(files_df.limit(0), store) is None
    assert get_other_partition_files() == files_before and len(files_before) == 3
    expected = [("old", None), ("old", 2020), ("new", 2021), ("old", 2022)]
    assert_same_rows(store.read(STAGING).select("nom", "annee"), expected)


def test_incremental_cleaning_resumes_and_skips_finished_batches(
    spark, store, awkward_dir
):
    sheet_df = sheet_rows(spark, awkward_dir)
    with pytest.raises(scenario.SimulatedCrash):
        incremental.load_batches(sheet_df, store, on_batch=scenario.stop)
    assert store.snapshot().notes["batches"] == [2020]
    assert incremental.load_batches(
        sheet_df.filter(F.year("entered_at") > 2020), store
    ) == [2021, 2023]
    assert incremental.load_batches(sheet_df, store) == []
    person_years_df = incremental.read_current_person_years(store)
    assert_same_rows(
        person_years_df.select(*RECORD_COLUMNS), cleaning.person_years(sheet_df)
    )
    assert person_years_df.agg(F.sum("source_rows")).first()[0] == sheet_df.count()


def test_late_arriving_rows_are_merged_once(spark, store):
    sheet_df = sheet(
        spark,
        [{"nom": "A", "ecole": "Nord"}, {"nom": "A", "ecole": "Sud"}, {"nom": "B"}],
    )
    assert incremental.load_batches(sheet_df.filter("row_id = 2"), store) == [2024]
    assert incremental.load_batches(sheet_df, store) == [2024]
    assert incremental.load_batches(sheet_df, store) == []
    merged_df = incremental.read_current_person_years(store).select(
        "nom", "ecole", "source_rows"
    )
    assert_same_rows(merged_df, [("A", "Nord", 2), ("B", None, 1)])


def test_multi_batch_run_looks_up_stored_state_once(spark, store, monkeypatch):
    rows = [
        {"nom": "A", "matiere": str(year), "entered_at": datetime(year, 6, 1)}
        for year in (2020, 2021, 2022)
    ]
    sheet_df = sheet(spark, rows)
    calls = []
    original_editions = KeyedTable.editions
    incremental.load_batches(sheet_df.filter("row_id = 1"), store)
    monkeypatch.setattr(
        KeyedTable,
        "editions",
        lambda *args: calls.append(1) or original_editions(*args),
    )
    assert incremental.load_batches(sheet_df, store) == [2021, 2022] and len(calls) == 1
    merged_df = incremental.read_current_person_years(store).select(
        "matiere", "source_rows", "first_batch", "last_batch"
    )
    assert_same_rows(merged_df, [("2020; 2021; 2022", 3, 2020, 2022)])


def test_new_schools_are_inserted_once_with_sequential_ids(spark, warehouse_copy):
    max_id = max(row.id_ecole for row in warehouse_copy.read(schema.SCHOOLS).collect())
    staging_df = staged(
        spark,
        [{"ecole": name} for name in ("Nord", "nord", "Centre", "Centre", "", None)],
    )
    for expected_ids in ([max_id + 1, max_id + 2], []):
        with warehouse_copy.load() as load:
            assert (
                sorted(
                    row.id_ecole
                    for row in warehouse_updates.add_new_schools(
                        staging_df, load
                    ).collect()
                )
                == expected_ids
            )


def test_appending_years_matches_fresh_build_and_is_idempotent(
    spark, warehouse_copy, awkward_dir
):
    staging_df = staging_rows(spark, awkward_dir)
    before = read_stored_star(spark, awkward_dir)
    with pytest.raises(scenario.SimulatedCrash), warehouse_copy.load() as load:
        warehouse_updates.append_new_years(staging_df, load, on_written=scenario.stop)
    with warehouse_copy.load() as load:
        appended_by_table = warehouse_updates.append_new_years(staging_df, load)
    with warehouse_copy.load() as load:
        warehouse_updates.append_new_years(staging_df, load)

    after = Star(warehouse_copy.read)
    for table in schema.STAR_TABLES:
        old_rows, new_rows = to_row_multiset(before.read(table)), to_row_multiset(
            appended_by_table[table]
        )
        assert to_row_multiset(after.read(table)) == old_rows + new_rows
        assert min(row[0] for row in new_rows) > max(row[0] for row in old_rows)
    warehouse.enforce_keys(after.tables())

    with create_scratch_store(spark, "fresh").load() as load:
        fresh_star = warehouse.build(staging_df.filter("annee > 2020"), load)
    old_view, new_view, full_view = (
        export.flat_view_with_employment(star).drop("id_template")
        for star in (before, fresh_star, after)
    )
    assert_same_rows(full_view, old_view.union(new_view))


def test_restatement_applies_reported_changes_and_is_idempotent(
    spark, store, sample_dir
):
    staging_df = staging_rows(spark, sample_dir)
    before = read_stored_star(spark, sample_dir)
    with store.load() as load:
        load.replace_all(before.tables())
    with pytest.raises(scenario.SimulatedCrash), store.load() as load:
        warehouse_updates.restate(staging_df, load, on_written=scenario.stop)
    with store.load() as load:
        changes_df = materialize(warehouse_updates.restate(staging_df, load))
    with store.load() as load:
        assert (
            warehouse_updates.restate(staging_df, load)
            .filter("action != 'kept'")
            .isEmpty()
        )

    after = Star(store.read)
    assert set(to_row_multiset(changes_df.select("action"))) == {
        ("kept",),
        ("deleted",),
        ("inserted",),
    }
    remaining_df = changes_df.filter("action != 'deleted'").drop("action", "stored_id")
    assert_same_rows(export.flat_view(after).drop("id_template"), remaining_df)
    assert all(
        to_row_multiset(before.read(table)) <= to_row_multiset(after.read(table))
        for table in schema.DIMENSIONS
    )
    warehouse.enforce_keys(after.tables())


def test_merging_duplicate_students_keeps_lowest_id_per_person(
    spark, warehouse_copy, awkward_dir
):
    before = read_stored_star(spark, awkward_dir)
    with warehouse_copy.load() as load:
        facts_df = warehouse_updates.merge_duplicate_students(Star(load.read), load)
    expected_by_key = {}
    for student in sorted(before.students.collect(), reverse=True):
        has_full_name = student.nom is not None and student.prenom is not None
        expected_by_key[student[1:4] if has_full_name else student.id_etudiant] = (
            student
        )
    assert_same_rows(warehouse_copy.read(schema.STUDENTS), expected_by_key.values())
    assert_same_rows(warehouse_copy.read(schema.FACTS), facts_df.drop("merged_facts"))


def test_pruning_unused_members_preserves_facts_and_is_idempotent(
    spark, warehouse_copy, awkward_dir
):
    for expect_removals in (True, False):
        with warehouse_copy.load() as load:
            assert (
                warehouse_updates.prune_unused_members(Star(load.read), load).isEmpty()
                != expect_removals
            )
    views = (
        export.flat_view_with_employment(star)
        for star in (Star(warehouse_copy.read), read_stored_star(spark, awkward_dir))
    )
    assert_same_rows(*views)
