"""Tests that warehouse restatement prunes unneeded columns before shuffling fact rows."""

from cohortmill.plans import export, warehouse_updates
from cohortmill.queries import warehouse
from cohortmill.sources.scratch import materialize
from cohortmill.sources.tables import read_stored_star
from tests.support.shuffles import get_shuffled_columns


def test_fact_shuffles_exclude_student_names(
    spark, tiny_dir, no_broadcast, monkeypatch
):
    shuffles = []

    def materialize_spy(df):
        shuffles.extend(get_shuffled_columns(df))
        return materialize(df)

    monkeypatch.setattr(warehouse_updates, "materialize", materialize_spy)
    warehouse.restate_warehouse(spark, tiny_dir)
    fact_shuffles = [columns for columns in shuffles if "id_template" in columns]
    assert fact_shuffles and not any("nom" in columns for columns in fact_shuffles)


def test_flat_view_drops_foreign_keys_after_joining(spark, large_dir, no_broadcast):
    shuffles = get_shuffled_columns(
        export.flat_view(read_stored_star(spark, large_dir))
    )
    post_join_shuffles = [
        columns for columns in shuffles if {"id_template", "nom"} <= columns
    ]
    assert post_join_shuffles and not any(
        columns & {"id_stage", "id_etudiant"} for columns in post_join_shuffles
    )
