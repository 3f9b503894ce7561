"""Test that staging rows resolve their keys in large dimensions without shuffling text columns."""

from itertools import product

import pytest
from pyspark.sql.functions import xxhash64

from cohortmill.plans import dimensions
from cohortmill.sources.scratch import materialize
from tests.support.frames import assert_same_rows, records, settings, staged
from tests.support.shuffles import get_shuffled_columns

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def rows_and_members(spark):
    columns = ("projet", "description_projet", "stage_pays", "stage_entreprise")
    values = (None, "", "a", " a", "NULL")
    person = {"nom": "Made-up", "prenom": "Person", "ecole": "A"}
    rows = [
        {**person, "annee": n, **dict(zip(columns, texts))}
        for n, texts in enumerate(product(values, repeat=4))
    ]
    staging_df = materialize(staged(spark, rows))
    return staging_df, dimensions.derive_star(staging_df)[0]


def test_project_and_internship_text_columns_are_not_shuffled(
    spark, rows_and_members, monkeypatch
):
    expected = records(dimensions.resolve_person_year_keys(*rows_and_members))
    monkeypatch.setattr(dimensions, "materialize", lambda df: df)
    with settings(spark, NO_BROADCAST_CONF):
        keys_df = dimensions.resolve_person_year_keys(*rows_and_members)
        shuffled = set().union(*get_shuffled_columns(keys_df))
        assert "nom" in shuffled and not shuffled & {
            "projet",
            "description_projet",
            "stage_pays",
            "stage_entreprise",
        }
        assert_same_rows(keys_df, expected)


def test_hash_collisions_are_resolved_by_text_columns(
    spark, rows_and_members, monkeypatch
):
    expected = records(dimensions.resolve_person_year_keys(*rows_and_members))
    monkeypatch.setattr(
        dimensions,
        "_hash",
        lambda table: xxhash64(*dimensions.SOURCE_COLUMNS[table].values()) % 2,
    )
    with settings(spark, NO_BROADCAST_CONF):
        profile = dimensions.build_hot_key_profile(rows_and_members[0])
        assert_same_rows(
            dimensions.resolve_person_year_keys(*rows_and_members, profile), expected
        )
