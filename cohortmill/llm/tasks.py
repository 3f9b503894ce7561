"""Helpers for running NumPy and Arrow code in Spark tasks, in chunks small enough to bound worker memory."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.operators.rows import unique_column_name
from cohortmill.session import get_shuffle_partitions
from cohortmill.sources.scratch import materialize
from cohortmill.sources.shipping import ship_library

# Equal-length lists or arrays, keyed by column name.
Columns = Mapping[str, Any]

_SLICE_BYTES = 1 << 20
_OUTPUT_ROWS = 4096
_PARTITIONS_PER_SUMMARY_FILE = 8

# Spark's default 64 MB batch is buffered several times in both the JVM and Python. A user setting takes precedence.
_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def iter_slices(values: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a string or list array with about ``size`` bytes or items each. Values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def with_text_columns(
    df: DataFrame, text_col: str, schema: str, compute: Callable[[pa.Array], Columns]
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``text_col``, replacing any with the same names.

    ``compute`` receives slices of the text column with nulls replaced by empty strings. No other column leaves the JVM.
    """
    spark_schema, arrow_schema = _parse_schema(df, schema)

    def evaluate(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute(texts[chunk].fill_null("")), arrow_schema)
            for chunk in iter_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the output.
    udf = arrow_udf(evaluate, spark_schema).asNondeterministic()
    result_col = unique_column_name(df)
    computed = df.withColumn(result_col, udf(text_col))
    return computed.withColumns(
        {name: computed[result_col][name] for name in spark_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
):
    """Apply ``compute`` to each partition's Arrow batches and return the resulting DataFrame."""
    spark_schema, arrow_schema = _parse_schema(df, schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused, so release the memory that Arrow retained from earlier tasks.
        pa.default_memory_pool().release_unused()
        pending, num_rows, num_bytes = [], 0, 0
        for columns in compute(batches):
            pending.append(batch := pa.record_batch(columns, arrow_schema))
            num_rows = num_rows + len(batch)
            num_bytes = num_bytes + batch.get_total_buffer_size()
            if (
                num_rows >= _OUTPUT_ROWS
                or num_bytes >= _SLICE_BYTES
                or len(pending) >= _OUTPUT_ROWS
            ):
                yield pa.concat_batches(pending)
                pending, num_rows, num_bytes = [], 0, 0
        if num_rows:
            yield pa.concat_batches(pending)

    return df.mapInArrow(evaluate, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    compute: Callable[[pa.RecordBatch], Columns],
) -> DataFrame:
    """Apply ``compute`` to each group, with the group's rows sorted by ``id``.

    Keys must be non-null integers, and the caller must bound the group size. Many groups are transferred
    in each Arrow batch, since most have only two or three rows.
    """

    def apply_per_group(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        group_batches, current_key = [], None
        for key, rows in iter_key_runs(batches, keys):
            if group_batches and key != current_key:
                yield compute(pa.concat_batches(group_batches))
                group_batches = []
            group_batches.append(rows)
            current_key = key
        if group_batches:
            yield compute(pa.concat_batches(group_batches))

    partitioned = df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys, "id")
    return map_batches(partitioned, schema, apply_per_group)


def materialize_summary(df: DataFrame) -> DataFrame:
    """Coalesce and materialize an aggregation that produces only a few rows per partition.

    This avoids small files, which cost more to open than to process and whose footers push the table over
    the broadcast threshold. Every core still gets a task.
    """
    spark = df.sparkSession
    num_files = get_shuffle_partitions(spark) // _PARTITIONS_PER_SUMMARY_FILE
    return materialize(
        df.coalesce(max(num_files, spark.sparkContext.defaultParallelism))
    )


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Yield ``(key, rows)`` for each run of consecutive rows with equal integer keys within a batch."""
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield key_values[start].tolist(), batch.slice(start, end - start)


def stack_binary_values(values: pa.Array, dtype: type) -> np.ndarray:
    """Decode equal-length binary values into the rows of a NumPy matrix of type ``dtype``."""
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(values), -1)


def _parse_schema(df: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    ship_library(df.sparkSession)
    if df.sparkSession.conf.get(_BATCH_BYTES[0], None) is None:
        df.sparkSession.conf.set(*_BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)
