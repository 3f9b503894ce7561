"""Tests that streams recover from crashes before and after a commit and match the output of an uninterrupted run."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortmill import schema
from cohortmill.plans.staging import FILE_VALIDATION_RESULTS, STAGING
from cohortmill.queries import staging_sql, streams_sql
from cohortmill.sources import deliveries, filesystem
from cohortmill.sources.tables import read_table, sheet_rows, read_stored_star
from cohortmill.streaming import csv_intake, runner, sheet_jobs
from cohortmill.streaming.sheet_source import watch_sheet_rows
from tests.support import scenario
from tests.support.files import local
from tests.support.frames import (
    assert_same_rows,
    to_row_multiset,
    connect_duckdb,
    sheet,
)


@pytest.fixture
def expected(awkward_dir):
    with connect_duckdb(awkward_dir) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


@pytest.fixture
def crash_and_resume(store, monkeypatch):
    """Return a helper that streams two inputs with simulated crashes and returns the snapshot taken after the first."""

    def run(start_query, write_first_input, write_second_input):
        write_first_input()
        start_query().awaitTermination()
        first_snapshot = store.snapshot()
        # Simulate a crash after the store commits the batch, but before Spark records it in the checkpoint.
        max(
            local(store.root).glob("_streams/*/commits/[0-9]*"),
            key=lambda path: int(path.name),
        ).unlink()
        for checksum in local(store.root).glob("_streams/*/commits/.*.crc"):
            checksum.unlink()

        write_second_input()
        # Simulate a crash after the next batch's files are written, but before the store commits them.
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(filesystem, "rename", scenario.stop)
            start_query().awaitTermination()
        assert store.snapshot().load_id == first_snapshot.load_id
        start_query().awaitTermination()
        return first_snapshot

    return run


@pytest.fixture
def follow_sheet(spark, store, tmp_path, awkward_dir, crash_and_resume):
    """Return a helper that runs a sheet job through crash recovery, with the lowest row IDs arriving last."""
    input_dir = str(tmp_path / "arrivals")
    sheet_df = sheet_rows(spark, awkward_dir)
    return lambda job: crash_and_resume(
        lambda: job(watch_sheet_rows(spark, input_dir, 1), store),
        lambda: sheet_df.filter("row_id >= 2500").write.parquet(input_dir, "append"),
        lambda: sheet_df.filter("row_id < 2500").write.parquet(input_dir, "append"),
    )


def test_person_years(store, follow_sheet, expected):
    follow_sheet(sheet_jobs.follow_person_years)
    assert_same_rows(
        sheet_jobs.read_current_person_years(store),
        expected(streams_sql.STREAM_PERSON_YEARS),
    )


def test_daily_quality(spark, store, follow_sheet, expected):
    first_snapshot = follow_sheet(sheet_jobs.follow_daily_quality)
    first_count_df = first_snapshot.read(sheet_jobs.DAILY_QUALITY).agg(
        F.sum("rows_entered")
    )
    assert_same_rows(
        first_count_df, expected("SELECT count(*) FROM sheet_rows WHERE row_id >= 2500")
    )
    assert_same_rows(
        store.read(sheet_jobs.DAILY_QUALITY), expected(streams_sql.STREAM_DAILY_QUALITY)
    )
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_STORE_SETTINGS)


def test_distinct_rows(store, follow_sheet, expected):
    follow_sheet(sheet_jobs.follow_distinct_rows)
    assert_same_rows(
        store.read(sheet_jobs.DISTINCT_ROWS), expected(streams_sql.STREAM_DISTINCT_ROWS)
    )


def test_employment_ids_are_stable(spark, store, awkward_dir, follow_sheet, expected):
    with store.load() as load:
        existing_df = load.replace(
            schema.EMPLOYMENTS, read_stored_star(spark, awkward_dir).employments
        )
    first_snapshot = follow_sheet(sheet_jobs.follow_employments)
    members = to_row_multiset(store.read(schema.EMPLOYMENTS))
    assert (
        to_row_multiset(existing_df)
        < to_row_multiset(first_snapshot.read(schema.EMPLOYMENTS))
        < members
    )
    assert len({member[0] for member in members}) == members.total()
    inserted_df = sheet_jobs.read_employment_mentions(store).filter(
        col("id_employe") > max(row[0] for row in existing_df.collect())
    )
    assert_same_rows(
        inserted_df.drop("id_employe"), expected(streams_sql.STREAM_NEW_EMPLOYMENTS)
    )


def test_polling_stream_updates_table_as_files_arrive(spark, store, tmp_path):
    input_dir = str(tmp_path)
    query = sheet_jobs.follow_distinct_rows(
        watch_sheet_rows(spark, f"{input_dir}/wave*", 10), store, every="1 second"
    )
    try:
        for batch_index, (names, distinct_count) in enumerate([("aab", 2), ("bc", 3)]):
            sheet(spark, [{"nom": name} for name in names]).write.parquet(
                f"{input_dir}/draft"
            )
            filesystem.rename(
                spark, f"{input_dir}/draft", f"{input_dir}/wave{batch_index}"
            )
            query.processAllAvailable()
            assert store.read(sheet_jobs.DISTINCT_ROWS).count() == distinct_count
    finally:
        query.stop()


def test_csv_ingestion(spark, store, tmp_path, awkward_dir, crash_and_resume, expected):
    input_dir = str(tmp_path / "arrivals")
    files_df = read_table(spark, awkward_dir, "csv_files")
    crash_and_resume(
        lambda: csv_intake.start_csv_ingestion(input_dir, store, files_per_batch=5),
        lambda: deliveries.unpack_archive(
            files_df.filter("file_id <= 0"), "csv", input_dir
        ),
        lambda: deliveries.unpack_archive(
            files_df.filter("file_id > 0"), "csv", input_dir
        ),
    )
    assert_same_rows(
        store.read(STAGING).drop("file_name"),
        expected(streams_sql.STREAM_CSV_TO_STAGING),
    )
    assert_same_rows(
        store.read(FILE_VALIDATION_RESULTS).drop("file_name"),
        expected(staging_sql.VALIDATE_CSV_FILES),
    )
