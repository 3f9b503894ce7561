"""Toxicity scoring with a weighted lexicon, matched against normalized text using Aho-Corasick.

Normalization folds case, strips accents and invisible characters, and replaces homoglyphs and leetspeak digits,
so ``1d10t`` and ``ｉｄｉｏｔ`` match ``idiot``. Terms match whole words, or word prefixes if they end
in ``*``. A symbol next to a letter is tried as both a letter (``id!ot``) and a separator (``idiot!Go``). Match
weights are summed and divided by the text length. Labelled documents extend the lexicon and set the threshold.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    explode,
    expr,
    ifnull,
    least,
    lit,
    log,
    substring,
    when,
)

from cohortmill.llm.selection import hash_sample
from cohortmill.llm.tasks import Columns, map_batches, with_text_columns
from cohortmill.llm.toxic_terms import ALLOWED_PHRASES, HOMOGLYPHS, SEED_TERMS
from cohortmill.llm.words import build_shingle_sets, to_python_strings
from cohortmill.sources.scratch import materialize

# Smoothing constant added to each word count, so that one mild term does not flag a very short text as toxic.
_LENGTH_PRIOR = 100

# Toxic-to-clean frequency ratios at which a word enters the lexicon and at which its weight reaches 1.
_MIN_RATIO = 8
_FULL_WEIGHT_RATIO = 100

# Prefix lengths for candidate stems, which match inflected forms not seen in training.
_STEM_LENGTHS = range(3, 9)

# Cap on a word's count per document, since documents tend to repeat their topic words.
_MAX_OCCURRENCES = 3

_MAX_PENDING_COUNTS = 300_000

_HOMOGLYPH_TO_LATIN = {
    glyph: letter
    for letter, glyphs in HOMOGLYPHS.items()
    for glyph in glyphs
    if glyph.isalnum()
}

# Symbols that can be either a letter substitute or a word separator.
_AMBIGUOUS_SYMBOLS = {
    glyph: letter
    for letter, glyphs in HOMOGLYPHS.items()
    for glyph in glyphs
    if not glyph.isalnum()
}

# Matches numbers, trailing exclamation marks and the @ of a mention, none of which are letter substitutes.
_LITERAL_SYMBOL_PATTERN = re.compile(
    r"[0-9$!@](?:(?<![\w$@].)[0-9$]*+(?![\w$@])|(?<=!)!*+(?!\w)|(?<=@)(?<!\w@)(?=\w))"
)


class _NormalizationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first use."""

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(code_point))
        visible = "".join(
            _HOMOGLYPH_TO_LATIN.get(char, char)
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Cf")
        )
        casefolded = (
            _HOMOGLYPH_TO_LATIN.get(char, char) for char in visible.casefold()
        )
        normalized = (
            (
                char
                if unicodedata.category(char)[0] in "LMN" or char in _AMBIGUOUS_SYMBOLS
                else " "
            )
            for char in casefolded
        )
        self[code_point] = "".join(normalized)
        return self[code_point]


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_words(text: str) -> list[str]:
    """Split text into normalized, deobfuscated words. ``l`` maps to ``i`` because ``1`` can represent either."""
    return _replace_symbols(_normalize_text(text), _AMBIGUOUS_SYMBOLS).split()


def _normalize_text(text: str) -> str:
    return _LITERAL_SYMBOL_PATTERN.sub(" ", text).translate(_NORMALIZATION_TABLE)


def _replace_symbols(text: str, replacements: Mapping[str, str]) -> str:
    for symbol, replacement in replacements.items():
        text = text.replace(symbol, replacement)
    return text


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases, and the threshold (match weight per word) at which the score is 0.5."""

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWED_PHRASES
    threshold: float = 0.005

    def measure(self, texts: pa.Array) -> Columns:
        """Compute ``n_matches``, ``rate`` (match weight per word) and ``score`` for non-null texts."""
        counts = np.zeros(len(texts), np.int64)
        rates = np.zeros(len(texts))
        for row, words in enumerate(
            _normalize_text(text).split() for text in to_python_strings(texts)
        ):
            weights = self._matched_weights(words)
            counts[row], rates[row] = len(weights), sum(weights) / (
                len(words) + _LENGTH_PRIOR
            )
        return {
            "n_matches": counts,
            "rate": rates,
            "score": rates / (rates + self.threshold),
        }

    def _matched_weights(self, words: list[str]) -> list[float]:
        """Return match weights, skipping matches nested in longer ones. Allowlisted phrases are zero-weight matches."""
        if not self._patterns:
            return []
        matches = sorted(
            {
                (end - length, -end, weight)
                for end, length, weight in self._matches(_join_padded(words))
            }
        )
        weights, max_end = [], 0
        for _, neg_end, weight in matches:
            if -neg_end > max_end and weight:
                weights.append(weight)
            max_end = max(max_end, -neg_end)
        return weights

    def _matches(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield the inclusive end index, length and weight of each match, including its surrounding separators."""
        if not any(symbol in text for symbol in _AMBIGUOUS_SYMBOLS):
            yield from ((end, *match) for end, match in self._automaton.iter(text))
            return
        separators = dict.fromkeys([*_AMBIGUOUS_SYMBOLS, " "], " ")
        for replacements in (_AMBIGUOUS_SYMBOLS, separators):
            for end, phrase in self._core_automaton.iter(
                _replace_symbols(text, replacements)
            ):
                for suffix in (
                    {"", separators.get(text[end + 1], "")}
                    if text[end - len(phrase)] in separators
                    else ()
                ):
                    if (pattern := f" {phrase}{suffix}") in self._patterns:
                        yield end + len(suffix), len(pattern), self._patterns[pattern]

    @cached_property
    def _patterns(self) -> dict[str, float]:
        """Weights keyed by normalized phrase, padded with a leading space and, except for stems, a trailing space."""
        patterns = {}
        for phrase, weight in [
            *self.terms.items(),
            *((phrase, 0.0) for phrase in self.exceptions),
        ]:
            if words := normalize_words(phrase):
                patterns[
                    (
                        _join_padded(words).rstrip()
                        if phrase.endswith("*")
                        else _join_padded(words)
                    )
                ] = weight
        return patterns

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        return _build_automaton(
            {
                pattern: (len(pattern), weight)
                for pattern, weight in self._patterns.items()
            }
        )

    @cached_property
    def _core_automaton(self) -> ahocorasick.Automaton:
        """An automaton that ignores word boundaries, for the few texts where a symbol may separate words."""
        return _build_automaton(
            {pattern.strip(): pattern.strip() for pattern in self._patterns}
        )


def _build_automaton(values: Mapping[str, object]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, value in values.items():
        automaton.add_word(pattern, value)
    automaton.make_automaton()
    return automaton


def score(
    docs: DataFrame, lexicon: Lexicon = Lexicon(SEED_TERMS), text_col: str = "text"
) -> DataFrame:
    """Add ``n_matches``, ``rate`` and ``score`` columns, replacing any with the same names.

    Scores range from 0 to 1, and 0.5 or higher is toxic. Null and empty texts score 0.
    Texts are never truncated, duplicate rows get the same score, and empty input gives empty output. No shuffle
    is required.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(replace(lexicon))
    schema = "n_matches bigint, rate double, score double"
    return with_text_columns(
        docs, text_col, schema, lambda texts: broadcast_lexicon.value.measure(texts)
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(SEED_TERMS),
    max_examples: int = 200_000,
) -> Lexicon:
    """Extend the ``seed`` lexicon with words and stems that indicate toxicity, and fit its threshold.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels
    are ignored, and a document with conflicting labels counts as toxic. Training uses at most ``max_examples``
    labelled documents, sampled by a hash of their ids, and keeps every term that the sample supports.
    Returns ``seed`` unchanged unless both classes are present.
    """
    examples = _sample_examples(docs, labels, max_examples)
    if examples.select("toxic").distinct().count() < 2:
        return seed
    lexicon = replace(
        seed, terms={**seed.terms, **_select_discriminative_terms(examples)}
    )
    return replace(
        lexicon,
        threshold=_find_best_threshold(score(examples, lexicon)) or seed.threshold,
    )


def _join_padded(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample ``(text, toxic)`` training examples, deduplicated by MinHash value within each class.

    Otherwise every rare word in a heavily duplicated toxic document would be learned as a toxic term.
    """

    def compute_minhash(texts: pa.Array) -> Columns:
        return {
            "origin": [
                shingles[:1].tobytes() for shingles in build_shingle_sets(texts, 5)
            ]
        }

    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    sampled = hash_sample(doc_labels, "doc_id", labels.count(), limit)
    labelled = docs.select("doc_id", ifnull("text", lit("")).alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    hashed = materialize(
        with_text_columns(labelled, "text", "origin binary", compute_minhash)
    )
    representative_ids = (
        hashed.groupBy("origin", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return hashed.join(broadcast(representative_ids), "doc_id", "semi").select(
        "text", "toxic"
    )


def _count_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial per-class counts for each word, with a 64-bit bitmap of the words that follow it in toxic texts.

    A bigram that recurs within one text, as in a repeated line, is counted once.
    """

    def flush_counts() -> Columns:
        words = list(toxic.keys() | clean.keys())
        columns = {"term": words}
        for name, counts in {
            "toxic": toxic,
            "clean": clean,
            "followers": successor_bitmaps,
        }.items():
            columns[name] = np.array(
                [counts.pop(word, 0) for word in words], np.uint64
            ).view(np.int64)
        return columns

    toxic = Counter()
    clean = Counter()
    successor_bitmaps = Counter()
    for batch in batches:
        for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            bigrams = set(pairwise([*normalize_words(text.as_py()), ""]))
            freqs = Counter(word for word, _ in bigrams)
            (toxic if is_toxic else clean).update(
                {word: min(count, _MAX_OCCURRENCES) for word, count in freqs.items()}
            )
            for word, successor in bigrams if is_toxic else ():
                successor_bitmaps[word] |= 1 << crc32(successor.encode()) % 64
            if len(toxic) + len(clean) >= _MAX_PENDING_COUNTS:
                yield flush_counts()
    yield flush_counts()


def _select_discriminative_terms(examples: DataFrame) -> dict[str, float]:
    """Return weights for terms significantly overrepresented in toxic documents, given the vocabulary size."""
    partial_counts = map_batches(
        examples,
        "term string, toxic bigint, clean bigint, followers bigint",
        _count_occurrences,
    )
    # A word in boilerplate shared by toxic texts always has the same successor and carries no signal. Cap its count
    # at the number of distinct successors, estimated by linear counting. A saturated bitmap imposes no cap.
    capped_toxic_count = expr(
        "least(sum(toxic), ceil(-64 * ln(1 - bit_count(bit_or(followers)) / 64))) AS toxic"
    )
    word_counts = materialize(
        partial_counts.groupBy("term").agg(
            capped_toxic_count, F.sum("clean").alias("clean")
        )
    )
    vocab_size, total_toxic, total_clean = word_counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return {}

    toxic, clean = col("toxic"), col("clean")

    def log_likelihood_gain(count: Column, total: int) -> Column:
        expected = (toxic + clean) * (total / (total_toxic + total_clean))
        return when(count > 0, count * log(count / expected)).otherwise(0)

    llr = log_likelihood_gain(toxic, total_toxic) + log_likelihood_gain(
        clean, total_clean
    )
    ratio = toxic / (clean + 1) * (total_clean / total_toxic)
    selected = word_counts.union(_count_stems(word_counts)).filter(
        (ratio >= _MIN_RATIO) & (llr >= math.log(vocab_size))
    )
    weight = least(log(float(_FULL_WEIGHT_RATIO), ratio), lit(1.0))
    return dict(sorted(selected.select("term", weight).collect()))


def _count_stems(word_counts: DataFrame) -> DataFrame:
    """Aggregate counts by word prefix. The largest toxic count is excluded so one word alone cannot qualify a stem."""
    stems = array(
        *(concat(substring("term", 1, length), lit("*")) for length in _STEM_LENGTHS)
    )
    exploded = word_counts.filter(F.length("term") >= _STEM_LENGTHS[0]).withColumn(
        "term", explode(array_distinct(stems))
    )
    return exploded.groupBy("term").agg(
        expr("sum(toxic) - max(toxic) AS toxic"), expr("sum(clean) AS clean")
    )


def _find_best_threshold(scored: DataFrame) -> float | None:
    """Return the midpoint of adjacent observed rates that minimizes misclassifications, or None if all are equal."""
    net_counts = scored.groupBy(F.round("rate", 6).alias("rate")).agg(
        expr("sum(if(toxic, 1, -1))")
    )
    rates, net_toxic_counts = (
        column.to_numpy() for column in net_counts.toArrow().sort_by("rate").columns
    )
    if len(rates) < 2:
        return None
    best_index = np.cumsum(net_toxic_counts)[:-1].argmin()
    return float(rates[best_index : best_index + 2].mean())
