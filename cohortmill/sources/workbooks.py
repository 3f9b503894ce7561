"""Read and validate workbooks in parallel. XLSX is not splittable, so each file is processed by a single task."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    get,
    lit,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortmill.functions.dates import strict_date
from cohortmill.sources import xlsx
from cohortmill.sources.deliveries import FILE_KEY

# Serialize the decoder with the tasks so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Strings that spreadsheet tools write for a missing value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DECODED_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "missing_headers": pa.string(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
        "cell_types": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000

# Maximum rows held as Python objects at once, since they use several times the memory of their raw text.
_ROWS_PER_CHUNK = 1000


def decode(
    files_df: DataFrame, headers: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Decode the first sheet of each workbook into rows, with ``cells`` in the order of ``headers``.

    ``cell_types`` holds a one-letter type code per cell. Row 1 is always emitted for a readable file, and an
    unreadable file yields one row with a null ``sheet_row``. For duplicate headers, the leftmost column is used.
    """
    return files_df.select(*FILE_KEY, "content").mapInArrow(
        _make_decoder(headers, optional), from_arrow_schema(_DECODED_SCHEMA)
    )


def _make_decoder(headers: Sequence[str], optional: Sequence[str]) -> Callable:
    """Build the ``mapInArrow`` function for ``decode``.

    Each file's rows are buffered as Arrow batches because corruption may only be detected at the end of the file.
    """

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), schema=_DECODED_SCHEMA)

    def decode_workbook(file_key: tuple, content: bytes) -> list[pa.RecordBatch]:
        header_positions = {}

        def iter_data_rows() -> Iterator[tuple]:
            nonlocal header_positions
            for row_number, cells in xlsx.FirstSheetReader(content).rows():
                if row_number == 1:
                    header_positions = {
                        text: column
                        for column, (text, _) in sorted(cells.items(), reverse=True)
                    }
                else:
                    values, types = zip(
                        *(
                            cells.get(header_positions.get(header), (None, xlsx.TEXT))
                            for header in headers
                        )
                    )
                    yield *file_key, None, row_number, values, "".join(types)

        rows, batches = chain([(*file_key, None, 1, None, None)], iter_data_rows()), []
        while chunk := list(islice(rows, _ROWS_PER_CHUNK)):
            batches.append(to_record_batch(chunk))
        missing = ",".join(sorted(set(headers) - set(optional) - set(header_positions)))
        field_index = _DECODED_SCHEMA.get_field_index("missing_headers")
        return [
            batch.set_column(
                field_index, "missing_headers", pa.repeat(missing, len(batch))
            )
            for batch in batches
        ]

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, file_name, content in zip(*batch.columns):
                file_key = file_id.as_py(), file_name.as_py()
                try:
                    decoded_batches = decode_workbook(file_key, content.as_py())
                except xlsx.CORRUPT_FILE_ERRORS:
                    decoded_batches = [
                        to_record_batch([(*file_key, None, None, None, None)])
                    ]
                yield from decoded_batches

    def decode_and_rebatch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, row_count = [], 0
        for decoded_batch in decode_files(batches):
            pending.append(decoded_batch)
            row_count += len(decoded_batch)
            if row_count >= _ROWS_PER_BATCH:
                yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
                pending, row_count = [], 0
        yield from pa.Table.from_batches(
            pending, _DECODED_SCHEMA
        ).combine_chunks().to_batches()

    return decode_and_rebatch


def validate(decoded_df: DataFrame) -> DataFrame:
    """Return each file's validation ``status``, ``missing_headers`` and ``data_rows`` count."""
    missing = col("missing_headers")
    counts_df = decoded_df.groupBy(*FILE_KEY, missing).agg(
        F.sum((col("sheet_row") > 1).cast("int")).alias("data_rows")
    )
    status = (
        when(missing.isNull(), "unreadable")
        .when(missing != "", "missing_headers")
        .when(col("data_rows") == 0, "no_rows")
        .otherwise("ok")
    )
    return counts_df.select(*FILE_KEY, status.alias("status"), missing, "data_rows")


def data_rows(
    decoded_df: DataFrame,
    headers: Sequence[str],
    null_values: Sequence[str] = NULL_MARKERS,
    typed: Sequence[str] = (),
) -> DataFrame:
    """Return the data rows of valid files, with one column per header: ``VARIANT`` if in ``typed``, else string."""
    null_markers = lit(list(null_values))

    def extract_column(index: int, header: str) -> Column:
        text = get("cells", index)
        cell = (
            _cell_to_variant(text, substring("cell_types", index + 1, 1))
            if header in typed
            else text
        )
        return when(~array_contains(null_markers, text), cell).alias(header)

    columns = (extract_column(index, header) for index, header in enumerate(headers))
    return decoded_df.where("missing_headers = '' AND sheet_row > 1").select(
        *FILE_KEY, "sheet_row", *columns
    )


def _cell_to_variant(text: Column, cell_type: Column) -> Column:
    values_by_type = {
        xlsx.NUMBER: text.try_cast("double"),
        xlsx.FLAG: text == "True",
        xlsx.DAY: strict_date(text),
    }
    variants = (
        when(cell_type == type_code, value.cast("variant"))
        for type_code, value in values_by_type.items()
    )
    return coalesce(*variants, text.cast("variant"))
