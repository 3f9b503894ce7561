"""Streaming Parquet file source for sheet rows."""

import math

from pyspark.sql import DataFrame, SparkSession

from cohortmill.schema import SHEET_ROW_TYPES, to_ddl
from cohortmill.sources.filesystem import get_input_files
from cohortmill.sources.scratch import new_scratch_path

_MIN_ROWS_PER_FILE = 5000


def watch_sheet_rows(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream sheet rows from the Parquet files arriving in ``input_dir``, using the declared schema."""
    return (
        spark.readStream.schema(to_ddl(SHEET_ROW_TYPES))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def replay_sheet_rows(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay a stored sheet as a stream of about ``num_batches`` micro-batches to backfill a streaming job."""
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "arrivals")
    rows_per_batch = math.ceil(df.count() / num_batches)
    rows_per_core = math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism)
    rows_per_file = min(max(rows_per_core, _MIN_ROWS_PER_FILE), rows_per_batch)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir)
    num_files = len(get_input_files(spark.read.schema(df.schema).parquet(staging_dir)))
    return watch_sheet_rows(spark, staging_dir, math.ceil(num_files / num_batches))
