"""Test that jobs using salting, surrogate keys or iteration return the same rows after shuffle file loss."""

import pytest

from cohortmill.plans import export
from cohortmill.plans.warehouse import build
from cohortmill.schema import PRIMARY_KEYS
from cohortmill.sources.tables import staging_rows
from tests.support.frames import assert_same_rows, records, settings
from tests.support.outages import lost_shuffle_files

pytestmark = pytest.mark.usefixtures("no_broadcast")


def test_build_preserves_facts_and_consecutive_ids_after_shuffle_file_loss(
    spark, store, sample_dir
):
    def build_star():
        with store.load() as load:
            return build(staging_rows(spark, sample_dir), load)

    def denormalize_facts(star):
        return export.flat_view(star).drop(*PRIMARY_KEYS.values())

    expected = records(denormalize_facts(build_star()))
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), lost_shuffle_files(spark):
        star = build_star()
    assert_same_rows(denormalize_facts(star), expected)
    for table, key in PRIMARY_KEYS.items():
        ids = sorted(star.read(table).select(key).toArrow()[key].to_pylist())
        assert ids == list(range(1, len(ids) + 1))
