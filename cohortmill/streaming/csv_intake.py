"""Stream CSV files from a watched folder into the staging table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortmill.operators.rows import conform_schema
from cohortmill.plans.staging import (
    FILE_VALIDATION_RESULTS,
    STAGING,
    filter_accepted_records,
    parse_and_flag_records,
    validate_parsed_files,
)
from cohortmill.schema import RECORD_TYPES, to_ddl
from cohortmill.sources import deliveries
from cohortmill.sources.scratch import materialize
from cohortmill.sources.store import Load, Store
from cohortmill.streaming import runner

_COLUMN_TYPES = {
    "file_id": "bigint",
    "file_name": "string",
    "record_no": "int",
    **RECORD_TYPES,
}


def start_csv_ingestion(
    folder: str,
    store: Store,
    files_per_batch: int = 1000,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest each valid file exactly once and record every file's validation result, in one commit per micro-batch.

    Producers must write each file elsewhere or under a hidden name, then move it into place once it is complete.
    """
    spark = store.spark

    def process_batch(files_df: DataFrame, load: Load) -> None:
        parsed_df = materialize(parse_and_flag_records(files_df))
        # Empty and large files belong to the batch but yield no rows. At most ``files_per_batch`` are collected.
        unread_files = deliveries.find_unread_files(
            runner.list_batch_files(STAGING, load), parsed_df
        ).collect()
        if unread_files:
            chunks_df = deliveries.read_csv(spark, [file.path for file in unread_files])
            parsed_df = parsed_df.unionByName(
                materialize(parse_and_flag_records(chunks_df))
            )
        accepted_df = filter_accepted_records(
            parsed_df,
            load.append_batch(
                FILE_VALIDATION_RESULTS, validate_parsed_files(parsed_df)
            ),
        )
        load.append_batch(STAGING, conform_schema(accepted_df, _COLUMN_TYPES))

    if STAGING not in store.snapshot():
        with store.load() as load:
            load.replace(
                STAGING, spark.createDataFrame([], to_ddl(_COLUMN_TYPES)).limit(0)
            )
    return runner.start(
        STAGING,
        deliveries.watch_folder(spark, folder, files_per_batch),
        store,
        process_batch,
        "append",
        trigger_interval,
    )
