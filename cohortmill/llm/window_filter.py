"""Find the shards of a large benchmark that may share a word window (n-gram) with a text, in bounded memory.

Each window is inserted into a Bloom filter twice: unsalted, and salted with its shard. Nearly all of a
text's n-grams fail the unsalted lookup, so only a few are checked against every shard. A saturated filter
returns more false positives, but never false negatives.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from cohortmill.llm.tasks import (
    Columns,
    map_batches,
    iter_key_runs,
    iter_slices,
    stack_binary_values,
)
from cohortmill.llm.words import Words, distinct, iter_ngram_hashes
from cohortmill.sources.scratch import materialize

_HASH_MULTIPLIERS = np.random.PCG64(1).random_raw(6) | np.uint64(1)
_BITS_PER_ITEM_BYTE = 16

# Cap the filter at 2^30 bits (128 MB).
_MAX_ADDRESS_BITS = 30

# Partial filters are shuffled in blocks, so no task has to load several complete filters.
_BLOCK_BYTES = 1 << 18
_BLOCKS_SCHEMA = "start int, bits binary, sizes array<int>"


class WindowFilter:
    """Bloom filter of ``window``-word n-grams, sized for about ``item_bytes`` of text. Shorter items are added whole."""

    def __init__(self, window: int, item_bytes: int):
        self.window = window
        self.address_bits = min(
            (max(item_bytes, 1) * _BITS_PER_ITEM_BYTE).bit_length(), _MAX_ADDRESS_BITS
        )
        self.bits = np.zeros(1 << (self.address_bits - 3), np.uint8)
        self.sizes: set[int] = set()
        self.shards: set[int] = set()

    def add(self, shard: int, items: Words) -> None:
        """Insert all windows from a batch of items that belong to ``shard``."""
        sizes = np.minimum(items.per_text, self.window)[items.rows]
        remaining = items.left()
        self.shards.add(shard)
        self.sizes.update(distinct(sizes).tolist())
        for size, hashes in self._runs(items):
            windows = hashes[(sizes == size) & (remaining >= size)]
            keys = np.concatenate([windows, _salt_with_shard(windows, shard)])
            for multiplier in _HASH_MULTIPLIERS:
                np.bitwise_or.at(self.bits, *self._address(keys, multiplier))

    def shards_of(self, texts: Words) -> list[list[int]]:
        """Return the shards that may contain a match for each text."""
        rows = [texts.rows[:0]]
        candidate_hashes = [np.zeros(0, np.uint64)]
        for _, hashes in self._runs(texts):
            indices = self._held(hashes)
            rows.append(texts.rows[indices])
            candidate_hashes.append(hashes[indices])
        rows = np.concatenate(rows)
        candidate_hashes = np.concatenate(candidate_hashes)
        candidate_shards = [[] for _ in texts.per_text]
        for shard in sorted(self.shards):
            for row in distinct(
                rows[self._held(_salt_with_shard(candidate_hashes, shard))]
            ).tolist():
                candidate_shards[row].append(shard)
        return candidate_shards

    def _runs(self, words: Words) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (size, hashes)
            for size, hashes in enumerate(iter_ngram_hashes(words, self.window), 1)
            if size in self.sizes
        )

    def _held(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys whose bits are all set."""
        indices = np.arange(len(keys))
        for multiplier in _HASH_MULTIPLIERS:
            byte_index, bit_mask = self._address(keys[indices], multiplier)
            indices = indices[self.bits[byte_index] & bit_mask > 0]
        return indices

    def _address(
        self, keys: np.ndarray, multiplier: np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        bit_index = ((keys * multiplier) >> np.uint64(64 - self.address_bits)).astype(
            np.int64
        )
        return bit_index >> 3, (1 << (bit_index & 7)).astype(np.uint8)


def build_window_filter(
    items: DataFrame,
    tokenize: Callable[[pa.Array], Words],
    window: int,
    item_bytes: int,
) -> WindowFilter:
    """Build a filter from the materialized ``items`` (``shard``, ``text``) on the executors, collecting only its bits."""

    def build_partial_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_filter = WindowFilter(window, item_bytes)
        for (shard,), rows in iter_key_runs(batches, ["shard"]):
            for row_slice in iter_slices(rows["text"]):
                partial_filter.add(shard, tokenize(rows["text"][row_slice]))
        for start in range(0, len(partial_filter.bits), _BLOCK_BYTES):
            if (bits := partial_filter.bits[start : start + _BLOCK_BYTES]).any():
                yield {
                    "start": [start],
                    "bits": [bits.tobytes()],
                    "sizes": [list(partial_filter.sizes)],
                }

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (start,), key_runs in groupby(
            iter_key_runs(batches, ["start"]), itemgetter(0)
        ):
            bits, sizes = np.uint8(0), set()
            for _, rows in key_runs:
                bits = bits | np.bitwise_or.reduce(
                    stack_binary_values(rows["bits"], np.uint8)
                )
                sizes.update(rows["sizes"].flatten().to_pylist())
            yield {"start": [start], "bits": [bits.tobytes()], "sizes": [list(sizes)]}

    partial_blocks = map_batches(
        items.select("shard", "text"), _BLOCKS_SCHEMA, build_partial_filter
    )
    blocks = materialize(
        map_batches(
            partial_blocks.repartition("start").sortWithinPartitions("start"),
            _BLOCKS_SCHEMA,
            merge_blocks,
        )
    )
    merged_filter = WindowFilter(window, item_bytes)
    merged_filter.shards.update(items.agg(collect_set("shard")).first()[0])
    for start, bits, sizes in blocks.toLocalIterator():
        merged_filter.bits[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
        merged_filter.sizes.update(sizes)
    return merged_filter


def _salt_with_shard(hashes: np.ndarray, shard: int) -> np.ndarray:
    return hashes + np.uint64(shard + 1)
