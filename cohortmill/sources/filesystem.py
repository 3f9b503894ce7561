"""Utilities for listing folders and handling small text files on any file system that Spark supports."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Does nothing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def literal(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches a glob, keyed by path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(hadoop_path) or ()
    }


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob, sorted by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def find_last_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path, in sort order, that matches a glob, or None if there is no match."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each file Spark listed for a scan, including empty files. The listing stays in the JVM."""
    spark = scan_df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder if it exists. Use only on paths that the caller generated and created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if ``target`` already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, target)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], hadoop_path
    ):
        raise FileExistsError(target)


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the path's file system supports native file concatenation."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, target: str, parts: Sequence[str]) -> None:
    """Merge non-empty files into a new file in the same folder using the file system's native concatenation."""
    fs, hadoop_path = _get_filesystem_and_path(spark, target)
    sources = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"), len(parts)
    )
    for i, part in enumerate(parts):
        sources[i] = _get_filesystem_and_path(spark, part)[1]
    fs.create(hadoop_path, False).close()
    fs.concat(hadoop_path, sources)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()


def read_bytes(
    spark: SparkSession, path: str, start: int = 0, most: int | None = None
) -> bytes:
    """Read a small file in full, or up to ``most`` bytes of any file from offset ``start``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(start)
        return bytes(stream.readAllBytes() if most is None else stream.readNBytes(most))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if the file already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def get_input_files(df: DataFrame) -> Sequence[str]:
    """Return a DataFrame's input files. Unlike ``inputFiles()``, this fetches each path from the JVM lazily."""
    return df._jdf.inputFiles()


def get_input_bytes(df: DataFrame, up_to: int) -> float:
    """Return the total size of a DataFrame's input files, or infinity if unknown or as soon as it exceeds ``up_to``."""
    paths, total_bytes = get_input_files(df), 0
    for path in paths:
        fs, hadoop_path = _get_filesystem_and_path(df.sparkSession, unquote(path))
        total_bytes += fs.getFileStatus(hadoop_path).getLen()
        if total_bytes > up_to:
            return float("inf")
    return total_bytes if paths else float("inf")
