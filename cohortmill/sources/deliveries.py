"""Read folders of delivered files as DataFrames with ``file_id``, ``file_name``, ``length`` and ``content``.

``file_id`` is the numeric prefix of the file name, or null if there is none. Deliveries are ordered by
``file_id`` and then by name.
"""

from collections.abc import Iterator, Sequence
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    regexp_substr,
    replace,
    struct,
    substring_index,
    url_decode,
    xxhash64,
)

from cohortmill.operators.rows import InvalidInput
from cohortmill.operators.sizing import get_conf_bytes
from cohortmill.session import session_with
from cohortmill.sources import csv_ranges, filesystem
from cohortmill.sources.csv_dialect import Dialect
from cohortmill.sources.scratch import new_scratch_path

FILE_KEY = ("file_id", "file_name")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Parsing a CSV file as a single value takes several times its size in memory.
_WHOLE_FILE_BYTES = 16 << 20

# Spark's default open cost of 4 MB per file limits a task to 32 files, however small they are.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 64 << 10


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder or a single file as one row per file. File contents are read on the executors."""
    scan_df = _read_binary_files(spark, folder)
    return _with_file_key(scan_df).unionByName(
        find_empty_files(filesystem.list_scan_files(scan_df), _with_file_key(scan_df))
    )


def read_filled_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_folder``, but skip zero-byte files, which avoids a join when they need no validation."""
    return _with_file_key(_read_binary_files(spark, folder))


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    separator: str = ",",
    whole_bytes: int | None = None,
) -> DataFrame:
    """Read uncompressed CSV files of any size, or a folder of them, as chunks for ``csv_records``.

    A file of up to ``whole_bytes`` is a single chunk. Larger files are split across tasks, and each chunk includes
    the header and its record offset, ``records_before``.
    """
    scan_df = _read_binary_files(spark, paths)
    is_large = col("_metadata.file_size") > (
        get_max_whole_file_bytes(spark) if whole_bytes is None else whole_bytes
    )
    empty_files_df = find_empty_files(
        filesystem.list_scan_files(scan_df), _with_file_key(scan_df)
    )
    small_files_df = (
        _with_file_key(scan_df.filter(~is_large))
        .union(empty_files_df)
        .selectExpr(*FILE_KEY, "content", "0L AS records_before")
    )
    chunks_df = csv_ranges.pieces(scan_df.filter(is_large), Dialect(separator))
    return (
        small_files_df
        if chunks_df is None
        else chunks_df.select(*_file_key_columns(), "content", "records_before").union(
            small_files_df
        )
    )


def get_max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a CSV file that is read by a single task."""
    return min(
        _WHOLE_FILE_BYTES, get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )


def fingerprint(spark: SparkSession, folder: str) -> int | None:
    """Return a hash that changes when a file in the folder is added, removed or rewritten. Reads only metadata."""
    return (
        _read_binary_files(spark, folder)
        .agg(bit_xor(xxhash64("path", "length", "modificationTime")))
        .first()[0]
    )


def _read_binary_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Create a scan that packs many small files into each task. It retains the config of the session that opened it."""
    paths = [paths] if isinstance(paths, str) else paths
    for path in paths:
        if not filesystem.exists(spark, path):
            raise InvalidInput(f"There is no {path}.")
    open_cost = min(get_conf_bytes(spark, _OPEN_COST_SETTING), _OPEN_COST_BYTES)
    reader = session_with(spark, {_OPEN_COST_SETTING: str(open_cost)}).read.format(
        "binaryFile"
    )
    view = f"cohortmill_{uuid4().hex}"
    reader.load(list(map(filesystem.literal, paths))).select(
        "*", "_metadata"
    ).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def watch_folder(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream files as they arrive in a folder, skipping those that are empty or too large for a single task."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    stream_df = reader.option("maxFilesPerTrigger", files_per_batch).load(folder)
    return _with_file_key(
        stream_df.filter(col("length") <= get_max_whole_file_bytes(spark))
    )


def find_unread_files(listing_df: DataFrame, read_files_df: DataFrame) -> DataFrame:
    """Return the ``path`` for each ``uri`` in ``listing_df`` whose ``file_name`` is not in ``read_files_df``."""
    paths_df = listing_df.select(
        url_decode(replace("uri", lit("+"), lit("%2B"))).alias("path")
    )
    return paths_df.select("path", *_file_key_columns()).join(
        read_files_df.select("file_name").distinct(), "file_name", "anti"
    )


def find_empty_files(listing_df: DataFrame, read_files_df: DataFrame) -> DataFrame:
    """Return rows for zero-byte files, which Spark lists but does not read."""
    return find_unread_files(listing_df, read_files_df).selectExpr(
        *FILE_KEY, "0L AS length", "X'' AS content"
    )


def _with_file_key(files_df: DataFrame) -> DataFrame:
    return files_df.select(*_file_key_columns(), "length", "content")


def _file_key_columns() -> tuple[Column, Column]:
    file_name = substring_index("path", "/", -1)
    return regexp_substr(file_name, lit(r"\A-?\d+")).try_cast("bigint").alias(
        "file_id"
    ), file_name.alias("file_name")


def delivery_sort_key(position_column: str) -> Column:
    """Return a sort key that orders rows by file, then by ``position_column`` within the file."""
    return struct(*FILE_KEY, position_column)


def unpack_archive(
    files_df: DataFrame, extension: str, folder: str | None = None
) -> str:
    """Unpack an archive table into ``<file_id>.<extension>`` files and return the output folder.

    Executors write each file under a hidden temporary name and then rename it, so a failed or retried task never
    exposes a partial file. ``folder`` defaults to a new scratch path.
    """
    spark = files_df.sparkSession
    folder = filesystem.qualify_path(
        spark, folder or new_scratch_path(spark, "delivery")
    )
    filesystem.make_folder(spark, folder)
    folder_uri = quote(folder.replace("s3a://", "s3://", 1), safe="/:@")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder_uri)
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                temp_path = f"{root}/.{uuid4().hex}"
                with fs.open_output_stream(temp_path) as out:
                    out.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{file_id}.{extension}")
            yield batch.select(["file_id"])

    contents_df = files_df.select(
        col("file_id").cast("bigint"), col("content").cast("binary")
    )
    contents_df.mapInArrow(write_files, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()
    return folder
