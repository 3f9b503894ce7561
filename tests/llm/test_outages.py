"""Test that corpus jobs with shuffles return the same rows when shuffle files are lost during execution."""

import pytest

import corpus_pipeline
from cohortmill.llm import queries
from tests.support.frames import assert_same_rows, records
from tests.support.outages import lost_shuffle_files


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, queries.archived_pages, queries.similar_embeddings]
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, tiny_dir, no_broadcast, job
):
    expected = records(job(spark, tiny_dir))
    with lost_shuffle_files(spark):
        assert_same_rows(job(spark, tiny_dir), expected)
