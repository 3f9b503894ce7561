"""Queries that run each streaming job by replaying a full table in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from cohortmill import schema
from cohortmill.operators.joins import lookup_distinct
from cohortmill.plans.staging import STAGING
from cohortmill.sources import deliveries
from cohortmill.sources.scratch import create_scratch_store
from cohortmill.sources.tables import read_delivered_files, sheet_rows, read_stored_star
from cohortmill.streaming import csv_intake, sheet_jobs
from cohortmill.streaming.sheet_source import replay_sheet_rows

_NUM_BATCHES = 3


def _read_sheet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_sheet_rows(sheet_rows(spark, data_dir), _NUM_BATCHES)


def stream_person_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the person-year table from the sheet stream and return its final state."""
    store = create_scratch_store(spark, "clean")
    sheet_jobs.follow_person_years(
        _read_sheet_stream(spark, data_dir), store
    ).awaitTermination()
    return sheet_jobs.read_current_person_years(store)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per entry day from the sheet stream."""
    store = create_scratch_store(spark, "quality")
    sheet_jobs.follow_daily_quality(
        _read_sheet_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(sheet_jobs.DAILY_QUALITY)


def stream_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw rows of the sheet stream."""
    store = create_scratch_store(spark, "intake")
    sheet_jobs.follow_distinct_rows(
        _read_sheet_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(sheet_jobs.DISTINCT_ROWS)


def stream_new_employments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sheet into a copy of the employment dimension and return the inserted members."""
    store = create_scratch_store(spark, "dwh")
    with store.load() as load:
        existing_df = load.replace(
            schema.EMPLOYMENTS, read_stored_star(spark, data_dir).employments
        )
    sheet_jobs.follow_employments(
        _read_sheet_stream(spark, data_dir), store
    ).awaitTermination()
    return lookup_distinct(
        sheet_jobs.read_employment_mentions(store),
        existing_df,
        ["id_employe"],
        how="anti",
    )


def stream_csv_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid CSV files from a watched directory and return the staging table."""
    store = create_scratch_store(spark, "ods")
    files_df = read_delivered_files(spark, data_dir, "csv_files")
    files_per_batch = max(math.ceil(files_df.count() / _NUM_BATCHES), 1)
    csv_intake.start_csv_ingestion(
        deliveries.unpack_archive(files_df, "csv"), store, files_per_batch
    ).awaitTermination()
    return store.read(STAGING).drop("file_name")
