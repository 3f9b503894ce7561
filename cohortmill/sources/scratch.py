"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortmill.sources import filesystem
from cohortmill.sources.layouts import COMPRESSION
from cohortmill.sources.store import Store

_RUN_ID = f"cohortmill-{uuid4().hex}"

# Folders to delete when the innermost ``temporary_steps`` block exits.
_temporary_paths: ContextVar[list[str]] = ContextVar("temporary")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``.

    Only a session on one machine may leave that unset; it then gets a temporary folder. Like Spark's
    own checkpoints, the run's folder in shared storage is removed at exit only if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    root = f"{checkpoint_dir.rstrip('/') if checkpoint_dir else 'file:' + tempfile.gettempdir()}/{_RUN_ID}"
    if (
        not checkpoint_dir
        or spark.conf.get("spark.cleaner.referenceTracking.cleanCheckpoints", "false")
        == "true"
    ):
        filesystem.make_temporary_folder(spark, root)
    return f"{root}/{prefix}-{uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage like ``checkpoint()``, but downstream reads can still prune columns, and the
    optimizer gets accurate size statistics.
    """
    folder = new_scratch_path(df.sparkSession, "step")
    _temporary_paths.get([]).append(folder)
    df.write.parquet(folder, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate results it materialized."""
    folder = new_scratch_path(spark, "step")
    _temporary_paths.get([]).append(folder)
    with temporary_steps(spark):
        (result_df := compute()).write.parquet(folder, compression=COMPRESSION)
    return spark.read.schema(result_df.schema).parquet(folder)


def materialize_shuffle(shuffled_df: DataFrame) -> DataFrame:
    """Run a plan's final shuffle so that multiple jobs can reuse the same partitions.

    Otherwise each action would reshuffle, with different range bounds and coalesced partitions. No data is copied
    and the lineage is preserved: Spark recomputes a lost partition with the same rows, though their order may differ.
    """
    spark = shuffled_df.sparkSession
    jdf = shuffled_df._jdf
    internal_rdd = jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(internal_rdd, jdf.schema(), False),
        spark,
    )


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the data materialized inside the block on exit. Final results must be written elsewhere."""
    folders = []
    token = _temporary_paths.set(folders)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for folder in folders:
            filesystem.delete_path(spark, folder)


def create_scratch_store(
    spark: SparkSession, prefix: str, output_path: str | None = None
) -> Store:
    """Return the persistent store at ``output_path`` if given, otherwise an empty store in scratch storage."""
    return Store(spark, output_path or new_scratch_path(spark, prefix))
