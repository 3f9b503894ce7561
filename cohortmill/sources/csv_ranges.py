"""Read CSV files of any size in parallel byte ranges, including files with multiline quoted fields.

Spark's text source gives each task the lines of one range. A task cannot tell from those lines whether its range
starts inside a quoted field, but there are only two possible states, so a prefix scan resolves it:

1. Parse each range under both initial quote states. For each state, summarise the final quote state, the number
   of records that start in the range, and the fragments of the records that cross its two boundaries.
2. Apply a window over these summaries, one row per range, to select the correct parse.
3. Read each range again to extract its complete records. Records that cross a boundary are reassembled from the
   summaries and are the only records that are shuffled.

The result is a DataFrame of *chunks*: small, self-contained CSV texts, each with the file's header followed by
consecutive records.
"""

import math
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    last,
    lead,
    length,
    lit,
    rtrim,
    split,
    substr,
    when,
    xxhash64,
)

from cohortmill.operators.profiling import create_small_df
from cohortmill.operators.rows import union_all
from cohortmill.session import session_with
from cohortmill.sources import filesystem
from cohortmill.sources.csv_dialect import Dialect
from cohortmill.sources.scratch import materialize
from cohortmill.sources.shipping import ship_library

# Cap the record fragments in a summary, since the wrong initial state can parse a whole range as one unclosed field.
# The few ranges where a longer record really does cross a boundary are read again without the cap.
_EDGE_BYTES = 1 << 16

# Byte counts to try when looking for the header. A quote still open at the largest size is treated as never closed.
_HEADER_PROBE_SIZES = (1 << 12, 1 << 18, 1 << 24)


class _FileMetadata(NamedTuple):
    """Metadata from a file's first and last bytes. The text source strips the BOM (``mark``) and each ``line_end``."""

    file: int
    path: str
    header: bytes
    mark: bytes
    line_end: str
    last_line_ends: bool


_FILE_METADATA_TYPES = dict(
    zip(
        _FileMetadata._fields,
        ("bigint", "string", "binary", "binary", "string", "boolean"),
    )
)


class _RangeParse:
    """Parser state for one byte range, assuming it starts either inside or outside quotes.

    ``head`` holds the leading bytes that continue a record from an earlier range. ``tail`` holds the last record
    started in this range while it is incomplete. Each becomes None once it exceeds ``keep`` bytes.
    """

    def __init__(self, starts_in_quotes: bool, keep: float = math.inf):
        self.inside = self._in_head = starts_in_quotes
        self.records = 0
        self.head = b""
        self.tail = b""
        self._keep = keep

    def feed(self, batch: pa.RecordBatch) -> tuple[int, bytes]:
        """Parse a batch and return the count of previously completed records and the newly completed records' text.

        Both cover only records that start in this range.
        """
        opens_quote, stays_quoted, non_blank = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("opens", "stays", "filled")
        )
        in_quotes = _compute_quote_states(self.inside, opens_quote, stays_quoted)
        record_offset = self.records - (self.inside and not self._in_head)
        self.records += np.count_nonzero(non_blank & ~in_quotes[:-1])
        self.inside = bool(in_quotes[-1])

        text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(batch)], batch["line"]), b""
        )[0].as_py()
        boundaries = np.concatenate([[0], np.cumsum(pc.binary_length(batch["line"]))])[
            ~in_quotes
        ]
        if not len(boundaries):
            self._hold(text)
            return record_offset, b""
        self._hold(text[: boundaries[0]])
        completed_text = (self.tail or b"") + text[boundaries[0] : boundaries[-1]]
        self._in_head, self.tail = False, b""
        self._hold(text[boundaries[-1] :])
        return record_offset, completed_text

    def summary(self) -> dict:
        """Return the range summary used by the prefix scan."""
        return {
            "ends_inside": self.inside,
            "records": self.records,
            "head": self.head,
            "tail": self.tail,
        }

    def _hold(self, text: bytes) -> None:
        buffer = self.head if self._in_head else self.tail
        buffer = (
            None
            if buffer is None or len(buffer) + len(text) > self._keep
            else buffer + text
        )
        self.head, self.tail = (
            (buffer, self.tail) if self._in_head else (self.head, buffer)
        )


def pieces(scan_df: DataFrame, dialect: Dialect) -> DataFrame | None:
    """Split the files of a ``binaryFile`` scan into chunks with ``path``, ``content`` and ``records_before``.

    Returns None if there are no files. Every file produces at least a header-only chunk. As with Spark's own list
    of splits, only one small row per file and range is collected and broadcast.
    """
    spark = scan_df.sparkSession
    with ThreadPoolExecutor(32) as pool:
        files = list(
            pool.map(
                partial(_probe_file, spark, dialect),
                scan_df.select(_file_path_hash(), "path", "length").collect(),
            )
        )
    if not files:
        return None
    ship_library(spark)
    metadata_df = create_small_df(spark, files, _FILE_METADATA_TYPES)
    lines_df = _read_lines(spark, files, dialect)
    ranges_df = _ranges(lines_df)
    records_df = (
        _extract_inner_records(lines_df, ranges_df)
        .withColumn("unclosed", lit(False))
        .unionByName(_assemble_boundary_records(ranges_df))
    )

    # A terminator was appended to every line. If the file had no final one, keep it out of an unclosed quoted field.
    extra_bytes = (col("unclosed") & ~col("last_line_ends")).cast("int")
    prefix = when(col("first") == 0, col("mark")).otherwise(
        concat("header", lit(b"\n"))
    )
    content = concat(prefix, substr("text", lit(1), length("text") - extra_bytes))
    chunks_df = records_df.join(broadcast(metadata_df), "file").select(
        "path", content, greatest(col("first") - 1, lit(0))
    )
    return metadata_df.selectExpr(
        "path", "header AS content", "0L AS records_before"
    ).union(chunks_df)


def _file_path_hash() -> Column:
    return xxhash64("_metadata.file_path").alias("file")


def _probe_file(spark: SparkSession, dialect: Dialect, listed: Row) -> _FileMetadata:
    for probe_size in _HEADER_PROBE_SIZES:
        prefix = filesystem.read_bytes(spark, listed.path, 0, probe_size)
        match = dialect.first_record(prefix)
        header, lookahead = (
            (match[0], match.string[match.end() : match.end() + 2])
            if match
            else ("", "")
        )
        if len(lookahead) == 2 or len(prefix) < probe_size:
            break
    line_end = "\r" if lookahead.startswith("\r") and lookahead != "\r\n" else "\n"
    has_trailing_newline = (
        filesystem.read_bytes(spark, listed.path, listed.length - 1, 1)
        == line_end.encode()
    )
    bom = BOM_UTF8 if prefix.startswith(BOM_UTF8) else b""
    return _FileMetadata(
        listed.file, listed.path, header.encode(), bom, line_end, has_trailing_newline
    )


def _read_lines(
    spark: SparkSession, files: Sequence[_FileMetadata], dialect: Dialect
) -> DataFrame:
    """Read each ``line`` with its terminator, byte range and quote state transitions.

    ``opens`` and ``stays`` indicate whether the line ends inside quotes when it starts outside or inside them,
    respectively.
    """
    # Spark sizes splits by the current core count. Pin it so both passes get the same splits, even after executor loss.
    pinned_session = session_with(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )

    def read_with_line_end(line_end: str) -> DataFrame:
        paths = [
            filesystem.literal(file.path) for file in files if file.line_end == line_end
        ]
        terminated_line = concat("value", lit(line_end))
        has_mixed_line_ends = rtrim("value", lit("\r")).contains(
            "\r\n".replace(line_end, "")
        )
        lines = when(
            has_mixed_line_ends, split(terminated_line, r"(?<=[\r\n])(?!\n?\z)")
        ).otherwise(array(terminated_line))
        start = col("_metadata.file_block_start").alias("start")
        return pinned_session.read.text(paths, lineSep=line_end).select(
            _file_path_hash(), start, explode(lines).alias("line")
        )

    # A union uses the session of its first input, so the pinned settings apply only to the scans.
    line = col("line")
    empty_df = (
        spark.range(0).selectExpr("id AS file", "id AS start", "'' AS line").limit(0)
    )
    return union_all(
        [empty_df, *map(read_with_line_end, {file.line_end for file in files})]
    ).select(
        "file",
        "start",
        line.cast("binary").alias("line"),
        (~line.startswith("\n") & ~line.startswith("\r")).alias("filled"),
        dialect.ends_inside_quotes(line, False).alias("opens"),
        dialect.ends_inside_quotes(line, True).alias("stays"),
    )


def _ranges(lines_df: DataFrame) -> DataFrame:
    """Return each range's resolved summary, initial quote state (``inside``) and record offset (``before``)."""
    summaries_df = materialize(_summarise_ranges(lines_df, _EDGE_BYTES))
    overflowed_ranges = (
        _resolve_range_states(summaries_df)
        .filter("head IS NULL OR tail IS NULL")
        .select("start")
        .collect()
    )
    if overflowed_ranges:
        needs_rescan = col("start").isin([start for (start,) in overflowed_ranges])
        summaries_df = summaries_df.filter(~needs_rescan).union(
            materialize(_summarise_ranges(lines_df.filter(needs_rescan), math.inf))
        )
    return _resolve_range_states(summaries_df)


def _summarise_ranges(lines_df: DataFrame, keep: float) -> DataFrame:
    summary_type = pa.struct(
        {
            "ends_inside": pa.bool_(),
            "records": pa.int64(),
            "head": pa.binary(),
            "tail": pa.binary(),
        }
    )
    schema = pa.schema(
        {"file": pa.int64(), "start": pa.int64(), "readings": pa.list_(summary_type)}
    )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), range_batches in _group_by_range(batches):
            parsers = _RangeParse(False, keep), _RangeParse(True, keep)
            for _, batch in range_batches:
                for parser in parsers:
                    parser.feed(batch)
            yield pa.record_batch(
                [[file], [start], [[parser.summary() for parser in parsers]]], schema
            )

    fields = "ends_inside: boolean, records: bigint, head: binary, tail: binary"
    return lines_df.mapInArrow(
        summarise, f"file bigint, start bigint, readings array<struct<{fields}>>"
    )


def _resolve_range_states(summaries_df: DataFrame) -> DataFrame:
    """Select each range's correct parse by applying the ``_compute_quote_states`` prefix scan to each file's ranges."""
    file_window = Window.partitionBy("file").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = col("ends")[0]
    stays_quoted = col("ends")[1]
    flipped = col("flipped")
    reset_state = last(
        when(opens_quote == stays_quoted, opens_quote != flipped), ignorenulls=True
    ).over(preceding_window)
    parse_index = col("inside").cast("int")
    states_df = (
        summaries_df.selectExpr(
            "file",
            "start",
            "readings.ends_inside AS ends",
            "readings.records AS counts",
        )
        .withColumn(
            "flipped",
            count_if(opens_quote & ~stays_quoted).over(preceding_window) % 2 == 1,
        )
        .withColumn("inside", coalesce(reset_state, lit(False)) != flipped)
        .withColumn(
            "before",
            coalesce(F.sum(col("counts")[parse_index]).over(preceding_window), lit(0)),
        )
        .withColumn("is_last", lead("start").over(file_window).isNull())
    )
    resolved_df = states_df.join(summaries_df, ["file", "start"]).withColumn(
        "reading", col("readings")[parse_index]
    )
    return resolved_df.select(
        "file", "start", "inside", "before", "is_last", "reading.*"
    )


def _compute_quote_states(
    starts_in_quotes: bool, opens_quote: np.ndarray, stays_quoted: np.ndarray
) -> np.ndarray:
    """Return whether a quoted field is open before each line and after the last line.

    Each line preserves, flips or resets the state, so the current state is the value at the last reset XOR the
    parity of the flips since then.
    """
    is_reset = np.concatenate([[True], opens_quote == stays_quoted])
    flipped = np.cumsum(np.concatenate([[False], opens_quote & ~stays_quoted])) % 2 == 1
    last_reset_index = np.maximum.accumulate(
        np.where(is_reset, np.arange(len(is_reset)), 0)
    )
    return (np.concatenate([[starts_in_quotes], opens_quote]) ^ flipped)[
        last_reset_index
    ] ^ flipped


def _extract_inner_records(lines_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return blocks of records contained in one range, with their ``text`` and ``first`` record number (header = 0)."""
    range_rows = ranges_df.select("file", "start", "inside", "before").collect()
    broadcast_states = lines_df.sparkSession.sparkContext.broadcast(
        {row[:2]: row[2:] for row in range_rows}
    )

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), range_batches in _group_by_range(batches):
            starts_in_quotes, records_before = broadcast_states.value[file, start]
            parser = _RangeParse(starts_in_quotes)
            for record_offset, text in (
                parser.feed(batch) for _, batch in range_batches
            ):
                if text:
                    yield pa.record_batch(
                        {
                            "file": [file],
                            "first": [records_before + record_offset],
                            "text": [text],
                        }
                    )

    return lines_df.mapInArrow(
        extract_records, "file bigint, first bigint, text binary"
    )


def _assemble_boundary_records(ranges_df: DataFrame) -> DataFrame:
    """Like ``_extract_inner_records``, but for records that span ranges or are still ``unclosed`` at end of file."""
    stack_args = (
        "before - 1, head, false, before + records - 1, tail, is_last AND ends_inside"
    )
    fragments_df = ranges_df.selectExpr(
        "file", "start", f"stack(2, {stack_args}) AS (first, text, unclosed)"
    )
    concat_expr = "aggregate(sort_array(collect_list((start, text))), X'', (whole, part) -> concat(whole, part.text))"
    by_record = fragments_df.filter("length(text) > 0 OR unclosed").groupBy(
        "file", "first"
    )
    return by_record.agg(
        expr(f"{concat_expr} AS text"), expr("bool_or(unclosed) AS unclosed")
    )


def _group_by_range(batches: Iterator[pa.RecordBatch]):
    """Group a task's lines by ``(file, start)``. Relies on the task reading its ranges sequentially, each in order."""

    def split_batches() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch["file"], batch["start"]])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for begin, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield keys[begin].tolist(), batch[begin:end]

    return groupby(split_batches(), itemgetter(0))
