"""Test the suffix automaton and benchmark search against a sliding-window reference. Small corpora are synthetic."""

import hashlib
import random
import re
import string
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cohortmill.llm import decontamination, queries
from cohortmill.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    DOCUMENT_TYPES,
    documents,
    collect_sorted,
    get_executed_plan,
    generate_text,
    table,
)
from tests.support.frames import assert_same_rows, create_dataframe

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def benchmark(spark, rows):
    return create_dataframe(spark, {"item_id": "bigint", "text": "string"}, rows)


def words_of(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )
    )


def reference_decontamination(texts, items, window_size=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for offset in range(max(len(words) - window_size + 1, bool(words))):
            ngram_index[words[offset : offset + window_size]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for words in map(words_of, texts):
        spans = (
            (offset, offset + size)
            for size in ngram_sizes
            for offset in range(len(words) - size + 1)
        )
        hits = [(start, end) for start, end in spans if words[start:end] in ngram_index]
        ids = {
            str(item)
            for start, end in hits
            for item in ngram_index[words[start:end]]
            if item is not None
        }
        yield len(words), len(
            {position for hit in hits for position in range(*hit)}
        ), sorted(ids)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(items)
    expected = [
        max(
            size
            for size in range(end + 1)
            if any(text[end - size : end] in item for item in [*items, ""])
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.longest_matches(text)] == expected
    assert len(automaton.lengths) <= 2 * sum(map(len, items)) + 1


def test_sample_documents_match_reference(spark, sample_dir):
    docs = table(sample_dir, "documents")
    items = [tuple(row.values()) for row in table(sample_dir, "benchmark")]
    expected = [
        (
            row["doc_id"],
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for row, (n_words, n_hit, ids) in zip(
            docs, reference_decontamination([row["text"] for row in docs], items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.compute_benchmark_overlap(spark, sample_dir).drop("longest_match"),
        expected,
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 200])
def test_finds_overlapping_and_short_items_with_single_or_multiple_shards(
    spark, shard_bytes
):
    rng = random.Random(1)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "B", "b", "é", "É", "7"]) + rng.choice(" _,\n")
            for _ in range(num_words)
        )

    items = [(n % 25, make_text(rng.choice([2, 3, 3, 4, 9, 14]))) for n in range(30)]
    items += [
        (40, None),
        (41, "?!"),
        (None, "x y"),
        (42, "x\xa0y"),
        items[0],
        (43, items[1][1]),
    ]
    texts = [
        *(make_text(n % 30) for n in range(300)),
        None,
        "",
        "?!",
        "x",
        "y",
        "X.Y",
        "x\xa0y",
    ]
    results = collect_sorted(
        decontamination.find(
            documents(spark, texts), benchmark(spark, items), 4, shard_bytes
        )
    )
    assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in results] == list(
        reference_decontamination(texts, items, 4)
    )


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    long_text = generate_text(1, 200_000)
    prefix = generate_text(2, 30)
    suffix = generate_text(3, 30)
    nested_text = f"{prefix} red {passage} fox {suffix}"
    rows = [
        (0, None),
        (1, ""),
        (2, prefix),
        (3, f"{passage} ka"),
        (4, nested_text),
        (5, f"{long_text} {passage}."),
    ]
    rows += [(None, f"{prefix}, É {passage.upper()}! {suffix}")] * 2 + [
        (None, suffix),
        (5, suffix),
    ]
    docs = create_dataframe(spark, DOCUMENT_TYPES, rows).withColumns(
        {"spans": lit("own"), "_hit": lit("own")}
    )
    benchmark_df = benchmark(spark, [(1, passage), (2, "red fox")])
    expected = [
        *rows[:3],
        (4, f"{prefix}  {suffix}"),
        (5, f"{long_text} ."),
        *rows[-2:],
    ]
    expected += [(None, f"{prefix}, É ! {suffix}")] * 2
    assert_same_rows(
        decontamination.remove(docs, benchmark_df),
        [(*row, "own", "own") for row in expected],
    )
    (result,) = collect_sorted(
        decontamination.find(docs.filter("doc_id = 4"), benchmark_df)
    )
    assert (result["spans"], result["longest_match"]) == (
        [{"start": 31, "end": 42}],
        11,
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 4])
def test_finds_many_disjoint_spans_in_long_text(spark, shard_bytes):
    num_hits = 100_000
    benchmark_df = benchmark(spark, [(1, "a b c"), (2, "b"), (3, "d")])
    (result,) = collect_sorted(
        decontamination.find(
            documents(spark, ["a b c d x " * num_hits]), benchmark_df, 10, shard_bytes
        )
    )
    assert result["spans"] == [
        {"start": 5 * n, "end": 5 * n + 4} for n in range(num_hits)
    ]
    assert (result["n_hit"], result["item_ids"]) == (4 * num_hits, ["1", "2", "3"])


def test_corpus_is_scanned_only_twice_with_multiple_shards(spark):
    items = [(n, generate_text(n, 20)) for n in range(12)]
    texts = [f"{generate_text(100 + n, 50)} {text}" for n, text in items] + [
        generate_text(200 + n, 50) for n in range(20)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, texts)
    shard_bytes = sum(len(text) for _, text in items) // 6
    result_df = decontamination.find(
        docs.mapInArrow(count_rows, docs.schema),
        benchmark(spark, items),
        10,
        shard_bytes,
    )
    rows = sorted(result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect())
    assert [row[1:] for row in rows] == list(reference_decontamination(texts, items))
    assert rows_read.value == 2 * len(texts)


def test_multiple_shards_are_not_collected_to_driver_and_do_not_grow_plan(
    spark, no_broadcast, monkeypatch
):
    items = [(n, generate_text(n, 20)) for n in range(24)]
    texts = [
        f"{generate_text(100 + n, 50)} {text}"
        for n, (_, text) in enumerate([*items, *[items[0]] * 200])
    ]
    docs = documents(spark, texts)
    collected = []
    arrow_node_counts = set()
    original_to_arrow = type(docs).toArrow

    def spy_to_arrow(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    for num_shards in (3, 12):
        with monkeypatch.context() as patch:
            patch.setattr(type(docs), "toArrow", spy_to_arrow)
            shard_bytes = sum(len(text) for _, text in items) // num_shards
            result_df = decontamination.find(
                docs, benchmark(spark, items), 10, shard_bytes
            )
        assert not any(map(len, collected))
        arrow_node_counts.add(
            len(re.findall("ArrowEvalPython|MapInArrow", get_executed_plan(result_df)))
        )
        rows = [
            (row["n_words"], row["n_hit"], row["item_ids"])
            for row in collect_sorted(result_df)
        ]
        assert rows == list(reference_decontamination(texts, items))
    assert len(arrow_node_counts) == 1


@pytest.mark.parametrize("shard_bytes", [1 << 20, 8])
def test_repeated_removal_passes_do_not_rescan_benchmark(spark, shard_bytes):
    benchmark_df = benchmark(spark, [(1, "red fox"), (2, "blue jay")])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, ["a b c red blue jay fox d e f"])
    cleaned_df = decontamination.remove(
        docs,
        benchmark_df.mapInArrow(count_rows, benchmark_df.schema),
        shard_bytes=shard_bytes,
    )
    assert_same_rows(cleaned_df, [(0, "a b c  d e f")])
    assert rows_read.value == 2 * benchmark_df.count()


def test_empty_tables(spark):
    docs = documents(spark, ["a b"])
    assert_same_rows(decontamination.remove(docs, benchmark(spark, [])), docs)
    assert decontamination.find(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
