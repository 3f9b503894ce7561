"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a suffix automaton, and each document's words are streamed through it. A match
counts once it reaches ``window`` words, or covers an entire item that is shorter than that.

Matching is case-insensitive for A to Z only. Every non-alphanumeric ASCII character is a word separator.
"""

import math
import re
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_prepend,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from cohortmill.llm.selection import prefilter_by_keys, anti_join_keys
from cohortmill.llm.suffix_automaton import ROOT, SuffixAutomaton
from cohortmill.llm.tasks import (
    Columns,
    map_batches,
    iter_key_runs,
    iter_slices,
    with_text_columns,
)
from cohortmill.llm.window_filter import build_window_filter
from cohortmill.llm.words import Words, split_words, to_python_strings
from cohortmill.operators.joins import join_many_to_many
from cohortmill.operators.rows import unique_column_name, union_all
from cohortmill.session import get_shuffle_partitions
from cohortmill.sources.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NON_SPACE_SEPARATORS = r"[\x00-\x1F\x21-\x2F\x3A-\x60\x7B-\x7F]+"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_MATCHES_SCHEMA = (
    f"n_words bigint, longest_match bigint, spans {_SPANS_TYPE}, item_ids array<string>"
)

# Each task reads about this multiple of the shard size in text, which amortizes building its automaton.
_ROUTED_LOAD_FACTOR = 16


class _ItemIndex:
    """A compact index of benchmark items that is cheap to broadcast. Each worker builds the automaton lazily."""

    def __init__(self, item_ids: list[str | None], words: Words, window: int):
        self.window = window
        self.numbers = {
            word: word_id
            for word_id, word in enumerate(to_python_strings(words.vocabulary))
        }
        self.items = list(
            zip(item_ids, np.split(words.codes, np.cumsum(words.per_text)))
        )
        self.shortest = int(words.per_text[words.per_text > 0].min(initial=window))

    @cached_property
    def automaton(self) -> SuffixAutomaton:
        return SuffixAutomaton(words.tolist() for _, words in self.items)

    @cached_property
    def windows(self) -> tuple[list[int], dict[int, list[str]]]:
        """Each state's nearest window state along its suffix links, and the item ids for each window state."""
        lengths = self.automaton.lengths
        links = self.automaton.links
        items_by_state = {}
        for item_id, words in self.items:
            for state, length in self.automaton.longest_matches(words.tolist()):
                if length >= min(self.window, len(words)):
                    items_by_state.setdefault(state, []).append(item_id)
        nearest_window = [ROOT] * len(lengths)
        for state in sorted(range(1, len(lengths)), key=lengths.__getitem__):
            all_longer_than_window = lengths[links[state]] >= self.window
            has_window = not all_longer_than_window and (
                lengths[state] >= self.window or state in items_by_state
            )
            nearest_window[state] = (
                state if has_window else nearest_window[links[state]]
            )
            if all_longer_than_window and state in items_by_state:
                items_by_state.setdefault(nearest_window[state], []).extend(
                    items_by_state.pop(state)
                )
        return nearest_window, items_by_state

    def search(self, texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        word_ids = words.looked_up(self.numbers)
        offsets = np.cumsum(words.per_text) - words.per_text
        longest = [0] * len(texts)
        spans = [[] for _ in texts]
        matched_states = [set() for _ in texts]
        for start, stop in self._known_stretches(word_ids, words.rows):
            row = words.rows[start]
            for end, size, match_length, state in self._hits(
                word_ids[start:stop].tolist(), int(start - offsets[row])
            ):
                _add_span(spans[row], end - size, end)
                longest[row] = max(longest[row], match_length)
                matched_states[row].add(state)
        _, items_by_state = self.windows
        item_ids = [
            list({item for state in states for item in items_by_state[state]} - {None})
            for states in matched_states
        ]
        return {
            "n_words": words.per_text,
            "longest_match": longest,
            "spans": spans,
            "item_ids": item_ids,
        }

    def _known_stretches(
        self, word_ids: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the in-vocabulary ranges long enough to match. An out-of-vocabulary word resets the automaton."""
        in_vocab = word_ids >= 0
        continues = np.concatenate(
            [[False], in_vocab[1:] & in_vocab[:-1] & (rows[1:] == rows[:-1]), [False]]
        )
        starts = np.flatnonzero(in_vocab & ~continues[: len(in_vocab)])
        stops = np.flatnonzero(in_vocab & ~continues[1 : len(in_vocab) + 1]) + 1
        long_enough = stops - starts >= self.shortest
        return zip(starts[long_enough].tolist(), stops[long_enough].tolist())

    def _hits(
        self, word_ids: list[int], offset: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (end position, window size, full match length, window state) for each matching window."""
        lengths = self.automaton.lengths
        links = self.automaton.links
        nearest_window, _ = self.windows
        for end, (state, match_length) in enumerate(
            self.automaton.longest_matches(word_ids), offset + 1
        ):
            window_state = nearest_window[state]
            while window_state != ROOT:
                if (size := min(lengths[window_state], self.window)) <= match_length:
                    yield end, size, match_length, window_state
                window_state = nearest_window[links[window_state]]


def find(
    docs: DataFrame, items: DataFrame, window: int = 10, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Find overlaps between ``docs`` (``doc_id``, ``text``) and benchmark ``items`` (``item_id``, ``text``).

    The output has ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (zero-based, end-exclusive word
    ranges), ``n_hit`` (the number of words in the spans), ``longest_match`` (0 if nothing matches) and ``item_ids``
    (distinct, sorted strings). Extra columns are ignored, and rows with the same id and text are deduplicated.
    Null text has no words, an item without words matches nothing, and an item with a null id matches but is not
    listed. Text is never truncated. Empty ``docs`` produces no rows, and empty ``items`` produces no matches.

    Each automaton indexes a shard of about ``shard_bytes`` of items. A single shard is broadcast, and only the
    matches are shuffled. With multiple shards, each document is routed only to the shards it may match, and
    tasks build their own automata. The corpus is scanned at most twice, regardless of the benchmark size.
    """
    return _find_and_merge_matches(docs, _build_searcher(items, window, shard_bytes))


def remove(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove every span reported by ``find`` from ``text``, leaving all other columns unchanged.

    A document is dropped if spans cover more than ``max_coverage`` of its words. The other edited
    documents are searched again, since removing a span can join two halves of an item. Documents
    without a match, including null and empty ones, are unchanged, and duplicate rows are preserved.
    Empty input produces no rows.
    """
    clean_dfs = []
    hit_col = unique_column_name(docs, "_hit")
    search = _build_searcher(items, window, shard_bytes)
    while not (
        hits := materialize(_find_and_merge_matches(docs, search).filter("n_hit > 0"))
    ).isEmpty():
        clean_dfs.append(
            anti_join_keys(docs, hits, "doc_id", text_hash=xxhash64("text"))
        )
        low_coverage_hits = hits.filter(col("n_hit") <= max_coverage * col("n_words"))
        spans = low_coverage_hits.select(
            struct("doc_id", "text_hash", "spans").alias(hit_col)
        ).hint("shuffle_hash")
        join_cond = col("doc_id").eqNullSafe(col(hit_col)["doc_id"]) & (
            xxhash64("text") == col(hit_col)["text_hash"]
        )
        joined = prefilter_by_keys(docs, low_coverage_hits, "doc_id").join(
            spans, join_cond
        )
        docs = materialize(
            joined.withColumn(
                "text", arrow_udf(_remove_spans, "string")("text", f"{hit_col}.spans")
            ).drop(hit_col)
        )
    return union_all([*clean_dfs, docs])


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _NON_SPACE_SEPARATORS)


def _index(items: pa.Table, window: int) -> _ItemIndex:
    return _ItemIndex(
        items["item_id"].to_pylist(), _tokenize(items["text"].combine_chunks()), window
    )


def _build_searcher(
    items: DataFrame, window: int, shard_bytes: int
) -> Callable[[DataFrame], DataFrame]:
    """Prepare the items once and return a reusable search function that emits one or more result rows per text."""
    spark = items.sparkSession
    broadcast = spark.sparkContext.broadcast
    distinct_items = (
        items.select(col("item_id").cast("string"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    item_bytes = distinct_items.agg(F.sum(octet_length("text"))).first()[0] or 0
    if item_bytes <= shard_bytes:
        return partial(
            _find_matches, index=broadcast(_index(distinct_items.toArrow(), window))
        )

    shard = pmod(xxhash64("item_id", "text"), math.ceil(item_bytes / shard_bytes)).cast(
        "int"
    )
    partitioned = distinct_items.withColumn("shard", shard).repartition(
        get_shuffle_partitions(spark), "shard"
    )
    sharded = materialize(partitioned.sortWithinPartitions("shard"))
    router = broadcast(build_window_filter(sharded, _tokenize, window, item_bytes))
    # An empty index provides word counts for all texts, including those not routed to any shard.
    empty_index = broadcast(_index(distinct_items.limit(0).toArrow(), window))
    return lambda texts: _find_matches(texts, empty_index).union(
        _find_sharded_matches(texts, sharded, router, shard_bytes)
    )


def _find_and_merge_matches(
    docs: DataFrame, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    matches = search(docs.select("doc_id", "text", xxhash64("text").alias("text_hash")))
    merged = matches.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        _merge_spans(flatten(collect_set("spans"))).alias("spans"),
        F.max("longest_match").alias("longest_match"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    return merged.withColumn(
        "n_hit",
        expr("aggregate(spans, 0L, (words, span) -> words + span.end - span.start)"),
    )


def _find_matches(texts: DataFrame, index: Broadcast) -> DataFrame:
    return with_text_columns(
        texts, "text", _MATCHES_SCHEMA, lambda batch: index.value.search(batch)
    ).drop("text")


def _find_sharded_matches(
    texts: DataFrame, items: DataFrame, router: Broadcast, shard_bytes: int
) -> DataFrame:
    """Match each text against the shards that ``router`` selects for it.

    Skewed shards are salted, and their items are replicated for each salt. Items sort before
    texts, so a task holds one automaton at a time and streams the routed texts through it.
    """
    window = router.value.window
    sort_keys = ["shard", "salt", "is_visit"]

    def route(batch: pa.Array) -> Columns:
        return {"shard": router.value.shards_of(_tokenize(batch))}

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (*_, is_document), runs in groupby(
            iter_key_runs(batches, sort_keys), itemgetter(0)
        ):
            if not is_document:
                index = _index(
                    pa.Table.from_batches([rows for _, rows in runs]), window
                )
                continue
            for docs in (
                rows[row_slice]
                for _, rows in runs
                for row_slice in iter_slices(rows["text"])
            ):
                yield {
                    "doc_id": docs["doc_id"],
                    "text_hash": docs["text_hash"],
                    **index.search(docs["text"]),
                }

    routed = with_text_columns(texts, "text", "shard array<int>", route).withColumn(
        "shard", explode("shard")
    )
    with_size = materialize(routed.withColumn("bytes", octet_length("text")))
    salt_counts = with_size.groupBy("shard").agg(
        ceil(F.sum("bytes") / (_ROUTED_LOAD_FACTOR * shard_bytes)).alias("parts")
    )
    salt = pmod(xxhash64("doc_id", "text_hash"), col("parts"))
    salted = (
        with_size.join(F.broadcast(salt_counts), "shard")
        .withColumn("salt", salt)
        .drop("bytes", "parts")
    )
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    replicated_items = join_many_to_many(
        items, materialize(salted.select("shard", "salt").distinct()), ["shard"]
    )
    combined = salted.withColumn("is_visit", lit(1)).unionByName(
        replicated_items.withColumn("is_visit", lit(0)), allowMissingColumns=True
    )
    partitioned = combined.repartition(
        n_partitions, "shard", "salt"
    ).sortWithinPartitions(*sort_keys)
    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, {_MATCHES_SCHEMA}"
    return map_batches(partitioned, schema, search_partition).filter(
        "longest_match > 0"
    )


def _add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a span, merging it with overlapping or adjacent ones. It must not end before any existing span."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent.

    With starts and ends sorted separately, there is a gap wherever a start exceeds the previous end. This avoids
    building the array one span at a time, which would take quadratic time for a long text with many matches.
    """
    starts = sort_array(spans["start"])
    previous_ends = array_prepend(sort_array(spans["end"]), lit(None).cast("bigint"))
    merged_starts = zip_with(
        starts,
        previous_ends,
        lambda start, end: when(start <= end, None).otherwise(start),
    )
    merged_ends = zip_with(
        starts,
        previous_ends,
        lambda start, end: when(start <= end, None).otherwise(end),
    )
    return arrays_zip(array_compact(merged_starts), array_compact(merged_ends)).cast(
        _SPANS_TYPE
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(text: str, ranges: list[dict[str, int]]) -> str:
        word_offsets = [word.span() for word in re.finditer(_WORD_PATTERN, text)]
        starts = [0, *(word_offsets[span["end"] - 1][1] for span in ranges)]
        ends = [*(word_offsets[span["start"]][0] for span in ranges), len(text)]
        return "".join(text[start:end] for start, end in zip(starts, ends))

    return pa.array(
        (
            strip_spans(text.as_py(), ranges.as_py())
            for text, ranges in zip(texts, spans)
        ),
        pa.string(),
    )
