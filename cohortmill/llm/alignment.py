"""Align the tokens of two tokenizers, for model distillation or vocabulary replacement.

A token from A and a token from B are *linked* if their byte spans overlap. Token boundaries shared by both split
a text into *groups*. A corpus has about as many links as tokens, so links are never materialized as rows. Each task
builds an inverted index of its documents, with one compressed bitmap per token ID pair:

* Documents get ordinals, and 64 consecutive ordinals share a machine word. Empty words are omitted.
* Each word has several bit planes. Plane ``k`` stores bit ``k`` of each document's link count for the pair.

The popcount of the OR of all planes is the pair's document count, and the popcounts of the planes, weighted
by powers of two, sum to its link count. Reading the bitmaps as posting lists maps these counts back to documents.
The texts are tokenized once and never shuffled.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, monotonically_increasing_id

from cohortmill.llm.tasks import Columns, map_batches, iter_slices
from cohortmill.llm.tokenizer_pair import WORD_SEPARATOR, TokenizerPair, Tokens
from cohortmill.llm.words import distinct, to_python_strings
from cohortmill.operators.joins import lookup_distinct
from cohortmill.sources import filesystem
from cohortmill.sources.scratch import materialize

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

# Bytes of text per block. Documents in a block share one bitmap per pair.
_BLOCK_BYTES = 4 << 20

_POSTING_TYPES = {
    "block": "bigint",
    "a": "int",
    "b": "int",
    "bitmap": "array<struct<word: bigint, planes: array<bigint>>>",
}
_MEMBER_MASK_SQL = "aggregate(cell.planes, 0L, (merged, plane) -> merged | plane)"
_LINK_COUNT_SQL = "aggregate(reverse(cell.planes), 0L, (higher, plane) -> 2 * higher + bit_count(plane))"


@dataclass(frozen=True)
class LinkIndex:
    """Inverted index of a corpus's token alignments, materialized in scratch storage.

    ``documents`` has each row's ``ordinal``, key, ``COUNT_COLUMNS`` and retained group columns. ``postings``
    has a ``bitmap`` of ordinals per pair ``a``, ``b`` and document ``block``. ``pairs`` has each pair's corpus-wide
    ``n_docs`` and ``n_links``, plus ``is_best``, which is true if no ID from A has more links to that ``b``.
    """

    documents: DataFrame
    postings: DataFrame
    pairs: DataFrame

    def scores(self, broadcast_pairs: int = 2_000_000) -> DataFrame:
        """Return ``documents`` with the link frequency scores ``n_best`` and ``count_sum`` (0 if there are no links).

        ``n_best`` counts the links of best pairs; a ``b`` has several best pairs on a tie. ``count_sum`` sums
        the corpus-wide count of each link's pair. Up to ``broadcast_pairs`` pairs use a broadcast join; larger
        tables use a shuffle join, with the same result. A pair has only one row per block, so even the most
        frequent pair does not skew the join.
        """
        pair_counts_df = self.pairs.drop("n_docs")
        if pair_counts_df.count() <= broadcast_pairs:
            weighted_df = self.postings.join(broadcast(pair_counts_df), ["a", "b"])
        else:
            weighted_df = (
                self.postings.join(pair_counts_df, ["a", "b"])
                .repartition("block")
                .sortWithinPartitions("block")
            )
        schema = "ordinal bigint, n_best bigint, count_sum bigint"
        partial_scores_df = map_batches(
            weighted_df.drop("block", "a", "b"),
            schema,
            lambda batches: map(_score_postings, batches),
        )
        scores_df = partial_scores_df.groupBy("ordinal").agg(
            *(F.sum(name).alias(name) for name in ("n_best", "count_sum"))
        )
        return (
            lookup_distinct(self.documents, scores_df, ["ordinal"])
            .fillna(0, scores_df.columns[1:])
            .drop("ordinal")
        )

    def documents_linking(self, wanted: Column) -> DataFrame:
        """Return the ``documents`` that link any ``a``, ``b`` pair matching ``wanted``, by OR-merging the bitmaps."""
        cells_df = self.postings.filter(wanted).select(explode("bitmap").alias("cell"))
        merged_df = cells_df.groupBy("cell.word").agg(
            F.expr(f"bit_or({_MEMBER_MASK_SQL}) AS members")
        )
        bits_df = merged_df.withColumn(
            "bit",
            F.expr("explode(filter(sequence(0, 63), n -> getbit(members, n) = 1))"),
        )
        ordinals_df = bits_df.selectExpr("shiftleft(word, 6) + bit AS ordinal")
        return lookup_distinct(
            self.documents, ordinals_df, ["ordinal"], how="semi"
        ).drop("ordinal")


def load_tokenizers(spark: SparkSession, byte_level: str, pieces: str) -> TokenizerPair:
    """Load tokenizer A's JSON file and B's model from any file system. Executors receive them by broadcast."""
    return TokenizerPair(
        filesystem.read_text(spark, byte_level), filesystem.read_bytes(spark, pieces)
    )


def index(
    docs_df: DataFrame,
    tokenizers: TokenizerPair,
    key: str = "doc_id",
    text: str = "text",
    keep: Mapping[str, Column] | None = None,
) -> LinkIndex:
    """Align each full text, prefixed with a space, and count the links per token ID pair.

    A document's ``groups`` are formatted as ``a1,a2|b1;a3|b2,b3``. They are larger than the text, so ``keep``
    can provide named expressions over them, such as a checksum, to store instead.

    Special tokens are neither added nor recognized. A text that is null or empty, or that does not round-trip
    byte for byte through both tokenizers, has no tokens and empty groups. Task memory is proportional to the
    longest text. Duplicate rows and rows with null keys each count as a separate document. Other columns are
    ignored, and empty input produces an empty index.
    """
    broadcast_tokenizers = docs_df.sparkSession.sparkContext.broadcast(tokenizers)
    input_df = docs_df.select(monotonically_increasing_id(), key, text).toDF(
        "ordinal", "key", "text"
    )
    doc_types = {
        **dict(input_df.drop("text").dtypes),
        **dict.fromkeys(COUNT_COLUMNS, "bigint"),
        "groups": "string",
    }

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], _BLOCK_BYTES)
        ):
            for columns in _align_block(block, broadcast_tokenizers.value):
                nulls = pa.nulls(len(next(iter(columns.values()))))
                yield {
                    name: columns.get(name, nulls)
                    for name in (*doc_types, *_POSTING_TYPES)
                }

    # Documents and postings are written by the same task, so their ordinals stay consistent across task retries.
    index_df = map_batches(
        input_df,
        ", ".join(
            f"{name} {dtype}" for name, dtype in (doc_types | _POSTING_TYPES).items()
        ),
        index_partition,
    )
    group_columns = {"groups": col("groups")} if keep is None else keep
    materialized_df = materialize(
        index_df.withColumns(group_columns).select(
            "ordinal", "key", *COUNT_COLUMNS, *group_columns, *_POSTING_TYPES
        )
    )
    postings_df = materialized_df.filter("block IS NOT NULL").select(*_POSTING_TYPES)
    documents_df = materialized_df.filter("ordinal IS NOT NULL").select(
        "ordinal", col("key").alias(key), *COUNT_COLUMNS, *group_columns
    )
    return LinkIndex(documents_df, postings_df, materialize(_count_pairs(postings_df)))


def _count_pairs(postings: DataFrame) -> DataFrame:
    """Count documents and links per pair and flag the best pairs. A window partition has at most one row per A ID."""
    popcounts = {"n_docs": f"bit_count({_MEMBER_MASK_SQL})", "n_links": _LINK_COUNT_SQL}
    agg_exprs = (
        F.expr(f"sum(aggregate(bitmap, 0L, (n, cell) -> n + {expr})) AS {name}")
        for name, expr in popcounts.items()
    )
    counts_df = postings.groupBy("a", "b").agg(*agg_exprs)
    return counts_df.withColumn(
        "is_best", col("n_links") == F.max("n_links").over(Window.partitionBy("b"))
    )


def _align_block(block: pa.RecordBatch, tokenizers: TokenizerPair) -> Iterator[Columns]:
    """Yield a block's document columns, then its postings. Each distinct word is aligned only once."""
    doc_words = pa.array(
        [
            WORD_SEPARATOR.split(text) if text else []
            for text in to_python_strings(block["text"])
        ],
        pa.list_(pa.string()),
    )
    words = doc_words.flatten().dictionary_encode()
    a, b, word_ends = tokenizers.encode(to_python_strings(words.dictionary))

    word_ids, rows = (
        words.indices.to_numpy(),
        pc.list_parent_indices(doc_words).to_numpy(),
    )
    is_invalid = (
        np.bincount(rows, (np.diff(word_ends, prepend=0) == 0)[word_ids], len(block))
        > 0
    )
    word_ids, rows = word_ids[~is_invalid[rows]], rows[~is_invalid[rows]]
    doc_offsets = np.searchsorted(rows, np.arange(len(block) + 1))

    # Each span between consecutive token boundaries, from either tokenizer, corresponds to one link.
    link_ends = distinct(np.concatenate([a.ends, b.ends]))
    a_indices = np.searchsorted(a.ends, link_ends)
    b_indices = np.searchsorted(b.ends, link_ends)
    group_ends = link_ends[a.ends[a_indices] == b.ends[b_indices]]

    word_offsets = {
        name: _compute_offsets(ends, word_ends)
        for name, ends in zip(COUNT_COLUMNS, (a.ends, b.ends, group_ends, link_ends))
    }
    counts = {
        name: np.bincount(rows, np.diff(offsets)[word_ids], len(block)).astype(np.int64)
        for name, offsets in word_offsets.items()
    }
    groups = pc.binary_join_element_wise(
        _format_token_groups(a, group_ends), _format_token_groups(b, group_ends), "|"
    )
    doc_groups = _join_by_offsets(
        _join_by_offsets(groups, word_offsets["n_groups"], ";").take(word_ids),
        doc_offsets,
        ";",
    )
    yield {
        "ordinal": block["ordinal"],
        "key": block["key"],
        **counts,
        "groups": doc_groups,
    }

    if len(word_ids):
        pairs, link_to_pair = np.unique(
            a.ids[a_indices].astype(np.int64) << 32 | b.ids[b_indices],
            return_inverse=True,
        )
        links = (
            pa.ListArray.from_arrays(word_offsets["n_links"], link_to_pair)
            .take(word_ids)
            .flatten()
            .to_numpy()
        )
        entries = links * len(block) + np.repeat(
            np.arange(len(block)), counts["n_links"]
        )
        entries, link_counts = np.unique(entries, return_counts=True)
        pair_indices, row_indices = np.divmod(entries, len(block))
        pairs = pairs[distinct(pair_indices)]
        ordinals = block["ordinal"].to_numpy()
        bitmaps = _build_bitmaps(pair_indices, ordinals[row_indices], link_counts)
        yield {
            "block": np.full(len(pairs), ordinals[0]),
            "a": pairs >> 32,
            "b": pairs & 0xFFFFFFFF,
            "bitmap": bitmaps,
        }


def _compute_offsets(child_ends: np.ndarray, parent_ends: np.ndarray) -> np.ndarray:
    """Return list offsets: the index of each parent span's first child, followed by the total child count."""
    return np.concatenate([[0], np.searchsorted(child_ends, parent_ends, "right")])


def _join_by_offsets(parts: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), separator)


def _format_token_groups(tokens: Tokens, group_ends: np.ndarray) -> pa.Array:
    return _join_by_offsets(
        pa.array(tokens.ids).cast(pa.string()),
        _compute_offsets(tokens.ends, group_ends),
        ",",
    )


def _build_bitmaps(
    pair_indices: np.ndarray, ordinal: np.ndarray, link_counts: np.ndarray
) -> pa.Array:
    """Build one bitmap per pair from entries sorted by pair and ordinal. Each word stores only the planes it needs."""
    words = ordinal >> 6
    bit_masks = np.int64(1) << (ordinal & 63)
    cell_starts = np.flatnonzero(
        (np.diff(pair_indices, prepend=-1) != 0) | (np.diff(words, prepend=-1) != 0)
    )
    plane_counts = np.frexp(np.maximum.reduceat(link_counts, cell_starts))[1]
    shifts = np.arange(plane_counts.max())
    planes = np.column_stack(
        [
            np.bitwise_or.reduceat(bit_masks * (link_counts >> shift & 1), cell_starts)
            for shift in shifts
        ]
    )
    plane_lists = pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(plane_counts)]),
        planes[shifts < plane_counts[:, None]],
    )
    cells = pa.StructArray.from_arrays(
        [words[cell_starts], plane_lists], ["word", "planes"]
    )
    return pa.ListArray.from_arrays(
        np.flatnonzero(np.diff(pair_indices[cell_starts], prepend=-1, append=-1)), cells
    )


def _score_postings(postings: pa.RecordBatch) -> Columns:
    """Compute partial document scores from a batch of postings."""
    cells = postings["bitmap"].flatten()
    plane_lists = cells.field("planes")
    cell_indices = pc.list_parent_indices(plane_lists).to_numpy()
    shifts = np.arange(len(cell_indices)) - np.searchsorted(cell_indices, cell_indices)
    pair_indices = pc.list_parent_indices(postings["bitmap"]).to_numpy()[cell_indices]
    words, word_indices = np.unique(cells.field("word").to_numpy(), return_inverse=True)

    set_bits = np.flatnonzero(
        np.unpackbits(
            plane_lists.flatten().to_numpy().view(np.uint8), bitorder="little"
        ).view(bool)
    )
    plane_indices = set_bits >> 6
    slots = (word_indices[cell_indices] << 6)[plane_indices] | set_bits & 63
    scores = {}
    for name, weight_column in (("n_best", "is_best"), ("count_sum", "n_links")):
        scores[name] = np.zeros(len(words) * 64, np.int64)
        np.add.at(
            scores[name],
            slots,
            (
                postings[weight_column].cast(pa.int64()).to_numpy()[pair_indices]
                << shifts
            )[plane_indices],
        )
    used_slots = np.flatnonzero(scores["count_sum"])
    return {
        "ordinal": words[used_slots >> 6] << 6 | used_slots & 63,
        **{name: values[used_slots] for name, values in scores.items()},
    }
