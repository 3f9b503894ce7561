"""Byte-pair encoding and decoding of a corpus. Each task streams its own partition, so no shuffle is needed."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col
from pyspark.sql.types import StructType

from cohortmill.llm.bpe_transducer import Decoder, Encoder, Vocabulary
from cohortmill.llm.tasks import Columns, map_batches, iter_slices
from cohortmill.llm.words import to_python_strings
from cohortmill.operators.rows import unique_column_name
from cohortmill.sources import filesystem

# Number of characters or token IDs fed to a transducer per call.
_CHUNK_SIZE = 1 << 15


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a tokenizer's JSON file from any file system. It is broadcast, so executors need no access to the path."""
    return Vocabulary(filesystem.read_text(spark, path))


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Encode each full text, replacing ``text_column`` with ``token_ids`` and overwriting any column of that name.

    Null text is treated as empty. Special tokens are not added, but those present in the text map to their IDs.
    Texts of any length are streamed, duplicate rows are preserved, and empty input produces empty output.
    """

    def encode_batch(texts: pa.Array, encoder: Encoder, _: Decoder) -> Columns:
        return {
            "token_ids": [
                np.frombuffer(packed, "<i4") for packed in _encode_texts(texts, encoder)
            ]
        }

    return _apply_transducer(
        docs_df,
        text_column,
        col(text_column),
        "token_ids array<int>",
        encode_batch,
        vocabulary,
        restore=False,
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    restore: bool = False,
) -> DataFrame:
    """Replace ``ids_column`` with its ``decoded`` text. Null lists count as empty; null and unknown IDs are skipped.

    If the tokenizer defines no decoder, raw token strings are returned unless ``restore`` requests readable text.
    """

    def decode_batch(id_lists: pa.Array, _: Encoder, decoder: Decoder) -> Columns:
        return {
            "decoded": [_decode_ids(row.values.to_numpy(), decoder) for row in id_lists]
        }

    non_null_ids = coalesce(array_compact(ids_column), array())
    return _apply_transducer(
        df,
        ids_column,
        non_null_ids,
        "decoded string",
        decode_batch,
        vocabulary,
        restore,
    )


def round_trip(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    restore: bool = False,
) -> DataFrame:
    """Encode and decode in a single pass, replacing ``text_column`` with ``tokens`` and ``decoded``.

    ``tokens`` holds the IDs as unsigned 32-bit little-endian integers, ready to append to a training shard.
    As in ``encode``, null text is treated as empty, duplicates are preserved, and empty input produces empty output.
    """

    def round_trip_batch(
        texts: pa.Array, encoder: Encoder, decoder: Decoder
    ) -> Columns:
        tokens = _encode_texts(texts, encoder)
        return {
            "tokens": tokens,
            "decoded": [
                _decode_ids(np.frombuffer(packed, "<u4"), decoder) for packed in tokens
            ],
        }

    return _apply_transducer(
        docs_df,
        text_column,
        col(text_column),
        "tokens binary, decoded string",
        round_trip_batch,
        vocabulary,
        restore,
    )


def _apply_transducer(
    df: DataFrame,
    source_column: str,
    values: Column,
    output_ddl: str,
    convert: Callable[[pa.Array, Encoder, Decoder], Columns],
    vocabulary: Vocabulary,
    restore: bool,
) -> DataFrame:
    """Replace ``source_column`` with the ``output_ddl`` columns, in small batches because output exceeds input size."""
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary)
    output_schema = StructType.fromDDL(output_ddl)
    temp_column = unique_column_name(df)
    prepared_df = df.withColumn(temp_column, values).drop(
        source_column, *output_schema.names
    )
    # Arrow functions do not support every column name, so rename the passthrough columns by position.
    renamed_df = prepared_df.toDF(
        *(f"other_{i}" for i in range(len(prepared_df.columns) - 1)), "values"
    )
    passthrough_schema = renamed_df.drop("values").schema

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = Encoder(broadcast_vocabulary.value)
        decoder = Decoder(broadcast_vocabulary.value, restore)
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["values"])
        ):
            yield {
                **{name: sub_batch[name] for name in passthrough_schema.names},
                **convert(sub_batch["values"], encoder, decoder),
            }

    converted_df = map_batches(
        renamed_df,
        StructType([*passthrough_schema, *output_schema]).toNullable().toDDL(),
        process_partition,
    )
    return converted_df.toDF(*prepared_df.columns[:-1], *output_schema.names)


def _encode_texts(texts: pa.Array, encoder: Encoder) -> list[bytes]:
    return [
        b"".join(encoder.feed(*chunk) for chunk in _iter_chunks(text or ""))
        for text in to_python_strings(texts)
    ]


def _decode_ids(ids: np.ndarray, decoder: Decoder) -> str:
    return "".join(
        decoder.feed(chunk.tolist(), is_last) for chunk, is_last in _iter_chunks(ids)
    )


def _iter_chunks(values: Sequence) -> Iterator[tuple[Sequence, bool]]:
    """Split a sequence into consecutive ``(chunk, is_last)`` pairs."""
    return (
        (values[start : start + _CHUNK_SIZE], start + _CHUNK_SIZE >= len(values))
        for start in range(0, len(values), _CHUNK_SIZE)
    )
