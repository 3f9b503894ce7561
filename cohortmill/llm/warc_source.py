"""The ``warc`` data source for reading and writing web archives as DataFrames.

The reader packs small files into one partition and splits large files at the record boundaries listed in
the hidden ``.<name>.cuts`` sidecar file written with each archive. A third-party archive without a
sidecar is read by a single task. Predicates on header columns are evaluated before a record's block is read,
and blocks are skipped entirely if the schema has no block columns.

Tasks open files through ``pyarrow.fs``, so paths must be local, ``s3://``, ``gs://`` or ``hdfs://``.
"""

import io
import logging
import operator
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import chain
from posixpath import basename, dirname
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql import types
from pyspark.sql.pandas.types import to_arrow_schema

from cohortmill.llm.http_bodies import MAX_BODY_BYTES, BodyDecodeError, decode_body
from cohortmill.llm.warc_records import (
    MalformedArchiveError,
    Record,
    compress_record,
    records,
)

log = logging.getLogger(__name__)

# Maps each string column to its WARC header.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}

_TEXT = types.StringType()
_COLUMN_TYPES = {
    **dict.fromkeys(HEADER_COLUMNS, _TEXT),
    "content_length": types.LongType(),
    "headers": types.MapType(_TEXT, _TEXT),
    "file": _TEXT,
    "offset": types.LongType(),
    "http_head": _TEXT,
    "payload": types.BinaryType(),
}
SCHEMA = types.StructType(
    [types.StructField(name, data_type) for name, data_type in _COLUMN_TYPES.items()]
)

# Readers can also select ``body``. It is not in the default schema because it would double the size of most rows.
READABLE_SCHEMA = (
    types.StructType([*SCHEMA])
    .add("body", types.BinaryType())
    .add("body_problem", types.StringType())
)

_BODY_COLUMNS = {"body", "body_problem"}
_BLOCK_COLUMNS = {"http_head", "payload", *_BODY_COLUMNS}
_PUSHDOWN_COLUMNS = {*HEADER_COLUMNS, "content_length", "file", "offset"}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 2048


class WarcDataSource(api.DataSource):
    """Data source with one row per WARC record.

    ``headers`` holds all WARC headers, keyed by lowercase name. The block of an ``application/http`` record is
    split into ``http_head`` and the raw ``payload``; for other records, the entire block is the
    payload. ``body`` is the payload with HTTP chunking and compression decoded, or null if decoding fails.
    ``body_problem`` then gives the reason: ``damaged``, ``unknown_encoding``, or ``too_large`` (over ``maxBodyBytes``).
    A corrupt file fails its task with the file name and offset. With ``ignoreCorruptFiles``, the error is
    logged instead: records before the corruption are kept, and the task continues with its next file.

    Options: ``partitionBytes``, ``pushDown`` and ``ignoreCorruptFiles`` for reading; ``fileBytes`` and
    ``compressionLevel`` for writing. Spark 4.1 applies the predicates last pushed into a loaded Python source
    to all queries on that DataFrame. ``pushDown`` is therefore off by default and is only safe if every query
    pushes the same filters, as ``warc.read`` ensures.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> types.StructType:
        return SCHEMA

    def reader(self, schema: types.StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", 128 << 20))
        flags = (
            self.options.get(name, "").lower() == "true"
            for name in ("pushDown", "ignoreCorruptFiles")
        )
        max_body_bytes = int(self.options.get("maxBodyBytes", MAX_BODY_BYTES))
        return WarcReader(
            self.options["path"], schema, partition_bytes, *flags, max_body_bytes
        )

    def writer(self, schema: types.StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only ever added to a folder. Use the append mode."
            )
        file_bytes = int(self.options.get("fileBytes", 1 << 30))
        level = int(self.options.get("compressionLevel", 1))
        return WarcWriter(self.options["path"], file_bytes, level)


@dataclass
class ByteRangePartition(api.InputPartition):
    """The ``(path, start, end)`` byte ranges read by one task."""

    ranges: list[tuple[str, int, int]]


class WarcReader(api.DataSourceReader):
    """Reads one archive, or all ``.warc`` and ``.warc.gz`` files under a directory, recursively."""

    def __init__(
        self,
        path: str,
        schema: types.StructType,
        partition_bytes: int,
        push_down: bool = False,
        ignore_corrupt_files: bool = False,
        max_body_bytes: int = MAX_BODY_BYTES,
    ):
        if unknown_columns := set(schema.names) - set(READABLE_SCHEMA.names):
            raise ValueError(
                f"WARC records have no column {', '.join(sorted(unknown_columns))}."
            )
        self._path = path
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._push_down = push_down
        self._lenient = ignore_corrupt_files
        self._max_body_bytes = max_body_bytes
        self._tests: list[Callable[[Mapping[str, Any]], bool | None]] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Push down supported predicates on header columns, and return the rest for Spark to evaluate."""
        if not self._push_down:
            return filters
        self._tests += [
            partial(_evaluate_predicate, condition)
            for condition in filters
            if _can_push_down(condition)
        ]
        return [condition for condition in filters if not _can_push_down(condition)]

    def partitions(self) -> list[ByteRangePartition]:
        """Plan partitions of about ``partitionBytes`` each, using only the file listing."""
        file_system, root = _resolve_file_system(self._path)
        archives = [file_system.get_file_info(root)]
        if not archives[0].is_file:
            entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
            archives = [
                file
                for file in entries
                if file.is_file and file.base_name.endswith((".warc", ".warc.gz"))
            ]
        partitions = [ByteRangePartition([])]
        remaining_bytes = self._partition_bytes
        for file in sorted(archives, key=lambda file: file.path):
            for start in range(0, file.size, self._partition_bytes):
                end = min(start + self._partition_bytes, file.size)
                if end - start > remaining_bytes:
                    partitions.append(ByteRangePartition([]))
                    remaining_bytes = self._partition_bytes
                partitions[-1].ranges.append((file.path, start, end))
                remaining_bytes -= end - start
        return partitions

    def read(self, partition: ByteRangePartition) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(
            self._rows(*byte_range) for byte_range in partition.ranges
        ):
            rows.append(row)
            batch_bytes += sum(len(row.get(name) or "") for name in _BLOCK_COLUMNS)
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict[str, Any]]:
        file_system, _ = _resolve_file_system(self._path)
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        body_limit = (
            None
            if _BODY_COLUMNS.isdisjoint(self._schema.names)
            else self._max_body_bytes
        )
        with file_system.open_input_file(path) as file:
            offsets = [0, *_read_split_offsets(file_system, path), file.size()]
            stream = io.BufferedReader(file, 1 << 20)
            try:
                for record in records(
                    stream,
                    offsets[bisect_left(offsets, start)],
                    offsets[bisect_left(offsets, end)],
                ):
                    row = _extract_header_columns(record, path)
                    if all(predicate(row) for predicate in self._tests):
                        yield (
                            {**row, **_extract_block_columns(record, body_limit)}
                            if needs_block
                            else row
                        )
            except MalformedArchiveError as error:
                if not self._lenient:
                    raise MalformedArchiveError(f"{path}: {error}") from error
                log.warning(
                    "Skipping the rest of this task's part of %s: %s", path, error
                )


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    """The final paths of the archives that one task attempt staged as hidden files."""

    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows with any subset of the source's columns as compressed records. Null headers are omitted.

    Each task attempt writes to its own hidden staging files, which are renamed only if Spark commits
    the attempt, so failed or retried tasks never produce duplicate records.
    """

    def __init__(
        self, path: str, file_bytes: int, level: int, cut_bytes: int = 1 << 20
    ):
        self._path = path
        self._file_bytes = file_bytes
        self._level = level
        self._cut_bytes = cut_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, directory = _resolve_file_system(self._path)
        file_system.create_dir(directory)
        rows = (
            row
            for batch in iterator
            for start in range(0, len(batch), 64)
            for row in batch[start : start + 64].to_pylist()
        )
        members, paths = map(self._member, rows), []
        for first_member in members:
            paths.append(f"{directory}/part-{uuid4().hex}.warc.gz")
            self._write_archive(file_system, paths[-1], chain([first_member], members))
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        file_system, directory = _resolve_file_system(self._path)
        file_system.create_dir(directory)
        with ThreadPoolExecutor(16) as pool:
            list(
                pool.map(
                    lambda path: file_system.move(
                        _get_hidden_path(path, "draft"), path
                    ),
                    _get_staged_paths(messages),
                )
            )

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        file_system, _ = _resolve_file_system(self._path)
        for path in _get_staged_paths(messages):
            if file_system.get_file_info(_get_hidden_path(path, "draft")).is_file:
                file_system.delete_file(_get_hidden_path(path, "draft"))
                file_system.delete_file(_get_hidden_path(path, "cuts"))

    def _write_archive(
        self, file_system: fs.FileSystem, path: str, members: Iterator[bytes]
    ) -> None:
        """Write gzip members to a staging file until it reaches the target size, then write its split offsets."""
        split_offsets, bytes_written = [0], 0
        with file_system.open_output_stream(
            _get_hidden_path(path, "draft"), buffer_size=1 << 20
        ) as archive:
            for member in members:
                bytes_written += archive.write(member)
                if bytes_written >= self._file_bytes:
                    break
                if bytes_written - split_offsets[-1] >= self._cut_bytes:
                    split_offsets.append(bytes_written)
        with file_system.open_output_stream(_get_hidden_path(path, "cuts")) as sidecar:
            sidecar.write(" ".join(map(str, split_offsets)).encode())

    def _member(self, row: Mapping[str, Any]) -> bytes:
        headers = {header: row.get(column) for column, header in HEADER_COLUMNS.items()}
        reserved_names = {
            "content-length",
            *(name.lower() for name, value in headers.items() if value is not None),
        }
        headers |= {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in reserved_names
        }
        head = (
            b""
            if row.get("http_head") is None
            else f"{row['http_head']}\r\n\r\n".encode()
        )
        non_null_headers = {
            name: value for name, value in headers.items() if value is not None
        }
        return compress_record(
            non_null_headers, head + (row.get("payload") or b""), self._level
        )


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _get_hidden_path(path: str, suffix: str) -> str:
    return f"{dirname(path) or '.'}/.{basename(path)}.{suffix}"


def _get_staged_paths(messages: list[WarcCommitMessage | None]) -> list[str]:
    return [path for message in messages if message for path in message.paths]


def _read_split_offsets(file_system: fs.FileSystem, path: str) -> list[int]:
    if not file_system.get_file_info(_get_hidden_path(path, "cuts")).is_file:
        return []
    with file_system.open_input_stream(_get_hidden_path(path, "cuts")) as sidecar:
        return list(map(int, sidecar.read().split()))


def _extract_header_columns(record: Record, path: str) -> dict[str, Any]:
    columns = {
        column: record.headers.get(header.lower())
        for column, header in HEADER_COLUMNS.items()
    }
    length = int(record.headers["content-length"])
    return {
        **columns,
        "content_length": length,
        "headers": record.headers,
        "file": path,
        "offset": record.offset,
    }


def _extract_block_columns(record: Record, body_limit: int | None) -> dict[str, Any]:
    if (
        not record.headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    ):
        return dict.fromkeys(["payload", "body"], record.block())
    head, _, payload = record.block().partition(b"\r\n\r\n")
    columns = {"http_head": head.decode(errors="replace"), "payload": payload}
    try:
        return (
            columns
            if body_limit is None
            else {**columns, "body": decode_body(head, payload, body_limit)}
        )
    except BodyDecodeError as error:
        return {**columns, "body_problem": str(error)}


def _can_push_down(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _can_push_down(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, api.IsNull, api.IsNotNull, api.EqualNullSafe)
    )
    return (
        is_supported
        and len(condition.attribute) == 1
        and condition.attribute[0] in _PUSHDOWN_COLUMNS
    )


def _evaluate_predicate(condition: api.Filter, row: Mapping[str, Any]) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, api.Not):
        result = _evaluate_predicate(condition.child, row)
        return None if result is None else not result
    value = row[condition.attribute[0]]
    if isinstance(condition, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    return (
        None
        if value is None or condition.value is None
        else _COMPARISONS[type(condition)](value, condition.value)
    )
