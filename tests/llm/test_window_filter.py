"""Tests for the filter that routes texts to benchmark shards, checked against brute-force n-gram matching."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmill.llm.window_filter import WindowFilter
from cohortmill.llm.words import split_words

WORD_LISTS = st.lists(st.lists(st.sampled_from("abcd"), max_size=8), max_size=4)


def tokenize_texts(texts):
    return split_words(pa.array([" ".join(words) for words in texts], pa.string()))


def filled(shards, window, item_bytes):
    window_filter = WindowFilter(window, item_bytes)
    for shard, items in enumerate(shards):
        window_filter.add(shard, tokenize_texts(items))
    return window_filter


def word_ngrams(words, size):
    return {
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    }


def find_matching_shards(text, shards, window):
    def shares_ngram(item):
        size = min(len(item), window)
        return size and word_ngrams(item, size) & word_ngrams(text, size)

    return [
        shard for shard, items in enumerate(shards) if any(map(shares_ngram, items))
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(WORD_LISTS, max_size=4),
    WORD_LISTS,
    st.integers(1, 5),
    st.sampled_from([0, 5, 1000]),
)
def test_no_false_negatives_at_any_fill_ratio(shards, texts, window, item_bytes):
    candidates_per_text = filled(shards, window, item_bytes).shards_of(
        tokenize_texts(texts)
    )
    assert len(candidates_per_text) == len(texts)
    for text, candidates in zip(texts, candidates_per_text):
        assert set(find_matching_shards(text, shards, window)) <= set(candidates)


def test_texts_are_routed_only_to_matching_shards():
    # Synthetic items and texts share a small vocabulary, so no single word distinguishes them.
    rng = random.Random(0)
    vocabulary = [f"word{n}" for n in range(50)]
    shards = [[rng.choices(vocabulary, k=40) for _ in range(20)] for _ in range(30)]
    clean_texts = [rng.choices(vocabulary, k=1000) for _ in range(100)]
    contaminated_texts = [
        text[:500] + items[7][30:] + text[500:]
        for text, items in zip(clean_texts, shards)
    ]
    window_filter = filled(
        shards, 10, sum(len(" ".join(item)) for items in shards for item in items)
    )
    assert window_filter.shards_of(tokenize_texts(clean_texts)) == [[]] * len(
        clean_texts
    )
    assert window_filter.shards_of(tokenize_texts(contaminated_texts)) == [
        [shard] for shard in range(len(shards))
    ]


def test_filter_size_is_capped():
    assert WindowFilter(10, 10**12).bits.nbytes == 128 << 20
