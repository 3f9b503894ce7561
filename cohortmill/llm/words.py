"""Vectorized word tokenization and shingling for batches of texts."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Match these explicitly: Arrow's Unicode splitter sometimes keeps trailing whitespace in an array's last string.
_OTHER_WHITE_SPACE = r"[^\PZ ]|[\x1c-\x1f\x85]"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in order. Word ``i`` is ``vocabulary[codes[i]]`` in text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray

    def looked_up(self, word_to_id: dict[str, int]) -> np.ndarray:
        """Map each word to its id in another vocabulary, or -1 if it is out of vocabulary."""
        return np.array(
            [word_to_id.get(word, -1) for word in to_python_strings(self.vocabulary)],
            np.int64,
        )[self.codes]

    def left(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.cumsum(self.per_text)[self.rows] - np.arange(len(self.rows))


def to_python_strings(values: pa.Array) -> list[str]:
    """Convert an Arrow string array to Python strings, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array, separators: str = _OTHER_WHITE_SPACE) -> Words:
    """Split non-null texts on ASCII whitespace and on the RE2 pattern ``separators``."""
    word_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts, separators, " ")
    )
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
    rows = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
    return Words(
        encoded.dictionary,
        codes[non_empty],
        rows,
        np.bincount(rows, minlength=len(texts)),
    )


def iter_ngram_hashes(words: Words, max_size: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``max_size``, yield 64-bit hashes of the n-grams starting at each word, truncated at text boundaries."""
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[words.codes]
    ngram_hashes = np.zeros_like(word_hashes)
    remaining = words.left()
    for offset in range(max_size):
        ngram_hashes = (
            ngram_hashes + np.roll(word_hashes, -offset) * (remaining > offset)
        ) * _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
        yield ngram_hashes


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` lowercased words, as sorted 64-bit hashes.

    Words are split on whitespace. A shorter text produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.utf8_lower(texts))
    (shingles,) = deque(iter_ngram_hashes(words, shingle_size), maxlen=1)
    starts = np.cumsum(words.per_text) - words.per_text
    counts = np.maximum(words.per_text - shingle_size + 1, words.per_text > 0)
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is faster than the hash table used by ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
