"""Write a stream to a store with exactly-once semantics for each micro-batch."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cohortmill.sources import filesystem
from cohortmill.sources.scratch import temporary_steps
from cohortmill.sources.store import Load, Store

# Rows can arrive arbitrarily late, so state never expires. Use RocksDB to keep it on disk, not on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    name: str,
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Load], object],
    output_mode: str = "update",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch within a single store load.

    ``every`` is the trigger interval; if omitted, the query processes the available data and stops. The
    checkpoint is kept in the store, and each batch ID is committed with the batch's changes, so a batch
    replayed after a crash is detected and skipped.
    """
    batch_id_key = f"{name}_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.snapshot().notes.get(batch_id_key, -1) >= batch_id:
            # Already committed, but Spark only saves a batch's state when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_steps(store.spark), store.load() as load:
            load.notes[batch_id_key] = batch_id
            process_batch(batch_df, load)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _state_store_defaults(store.spark):
        return writer.option(
            "checkpointLocation", f"{store.root}/_streams/{name}"
        ).start()


def list_batch_files(name: str, load: Load) -> DataFrame:
    """Return the ``uri`` of each input file in the micro-batch for ``load``, read from the stream's checkpoint."""
    spark = load.spark
    checkpoint_dir = f"{load.root}/_streams/{name}"
    batch_id = load.notes[f"{name}_batch"]

    def read_log_offset(batch: int) -> int:
        return json.loads(
            filesystem.read_text(
                spark, f"{checkpoint_dir}/offsets/{batch}"
            ).splitlines()[-1]
        )["logOffset"]

    offsets = range(
        read_log_offset(batch_id - 1) + 1 if batch_id else 0,
        read_log_offset(batch_id) + 1,
    )
    log_paths = (
        f"{checkpoint_dir}/sources/0/{offset}{suffix}"
        for offset in offsets
        for suffix in ("", ".compact")
    )
    files_df = spark.read.json(
        [path for path in log_paths if filesystem.exists(spark, path)],
        "path string, batchId bigint",
    )
    return files_df.filter(col("batchId") >= offsets.start).select(
        col("path").alias("uri")
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults the user has not set. A query copies the settings at startup."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
