"""Paragraph-level detection of licence notices in documents.

A multinomial logistic regression on sparse word unigrams and bigrams predicts each paragraph's licence
family, or ``unknown``. The families are trained on templates augmented with word dropout, and ``unknown``
on corpus paragraphs and hard negatives. The temperature and the ``unknown`` bias are calibrated on held-out
examples. A prediction is *confirmed* if a single span of the paragraph contains most of the bigrams and all
of the required words of one of that family's templates. The span is then masked and the rest is classified
again, so a paragraph may declare several licences.
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, pmod, sort_array, xxhash64

from cohortmill.llm.licence_templates import (
    FULL_TEXTS,
    HARD_NEGATIVES,
    REFERENCED_FAMILIES,
    TEMPLATES,
)
from cohortmill.llm.selection import hash_sample
from cohortmill.llm.tasks import Columns, with_text_columns
from cohortmill.llm.words import Words, distinct, split_words, to_python_strings

UNKNOWN = "unknown"

# A paragraph ends at a line that ends a sentence or has only comment markers. Other line breaks count as wrapping.
PARAGRAPH_BREAK = r"[.!?] *\r?\n|(?m:^)[ \t#*/;>-]*\r?\n"

_NOTICE_TYPE = "struct<paragraph: int, family: string, probability: double, similarity: double, confirmed: boolean>"
_EXAMPLES_PER_FAMILY = 200
_WORD_DROPOUT_RATE = 0.05
_CALIBRATION_FOLDS = 4

# A class label and a paragraph's feature IDs in ascending order.
_Example = tuple[int, list[int]]


class _Notice(NamedTuple):
    paragraph: int
    family: str
    probability: float
    similarity: float
    confirmed: bool


class _Template(NamedTuple):
    """A template phrase with its bigram codes (``pairs``) and the IDs of the words a match must contain (``names``)."""

    phrase: str
    pairs: np.ndarray
    names: np.ndarray


class _NgramVocabulary:
    """Maps the unigrams and bigrams of the given phrases to feature IDs. All other n-grams are ignored."""

    def __init__(self, phrases: Sequence[str]):
        words = _tokenize(pa.array(phrases, pa.string()))
        self._numbers = {
            word: word_id
            for word_id, word in enumerate(to_python_strings(words.vocabulary))
        }
        self._pairs = distinct(
            self._pair_codes(words.codes.astype(np.int64), words.rows)[1]
        )
        self.first_pair = len(self._numbers)
        self.count = self.first_pair + len(self._pairs)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature IDs in one flat array, plus the offsets that delimit the texts."""
        words = _tokenize(texts)
        word_ids = words.looked_up(self._numbers)
        bigram_rows, bigrams = self._pair_codes(word_ids, words.rows)
        is_known = np.isin(bigrams, self._pairs)
        rows = np.concatenate([words.rows[word_ids >= 0], bigram_rows[is_known]])
        features = np.concatenate(
            [
                word_ids[word_ids >= 0],
                self.first_pair + np.searchsorted(self._pairs, bigrams[is_known]),
            ]
        )
        rows, features = np.divmod(distinct(rows * self.count + features), self.count)
        return features, np.searchsorted(rows, np.arange(len(texts) + 1))

    def each(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array of distinct feature IDs per text."""
        features, offsets = self.of(texts)
        return np.split(features, offsets[1:-1])

    def numbers(self, text: str) -> np.ndarray:
        """Encode a text as a sequence of word IDs, using -1 for out-of-vocabulary words."""
        return _tokenize(pa.array([text])).looked_up(self._numbers)

    def pairs(self, word_ids: np.ndarray) -> np.ndarray:
        """Encode adjacent words as bigram codes, using -1 if either word is out of vocabulary."""
        is_known = (word_ids[:-1] >= 0) & (word_ids[1:] >= 0)
        return np.where(is_known, word_ids[:-1] * len(self._numbers) + word_ids[1:], -1)

    def features(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the distinct feature IDs for a sequence of word IDs."""
        bigram_indices = np.flatnonzero(np.isin(self._pairs, self.pairs(word_ids)))
        return np.concatenate(
            [distinct(word_ids[word_ids >= 0]), self.first_pair + bigram_indices]
        )

    def _pair_codes(
        self, word_ids: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(
            (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (rows[:-1] == rows[1:])
        )
        return (
            rows[starts],
            word_ids[starts] * len(self._numbers) + word_ids[starts + 1],
        )


@dataclass(frozen=True)
class LicenceModel:
    """Licence templates and per-class feature weights. Class 0 is ``unknown``, followed by the families in order."""

    templates: Mapping[str, Sequence[str]]
    grams: _NgramVocabulary
    weights: np.ndarray
    intercepts: np.ndarray
    paragraph_break: str

    def notices(self, texts: pa.Array, min_similarity: float) -> Columns:
        """Return the notices in each non-null text, from paragraphs whose ``unknown`` probability is below 0.5."""
        split = pc.split_pattern_regex(texts, self.paragraph_break)
        paragraphs = split.flatten()
        text_indices = pc.list_parent_indices(split).to_numpy()
        offsets = split.offsets.to_numpy()
        matches_by_text = [[] for _ in texts]
        for i in np.flatnonzero(
            _softmax(self.logits(*self.grams.of(paragraphs)))[:, 0] < 0.5
        ).tolist():
            word_ids = self.grams.numbers(paragraphs[i].as_py())
            text_index = text_indices[i]
            matches_by_text[text_index] += self._declared(
                word_ids, i - offsets[text_index], min_similarity
            )
        return {
            "notices": [
                _unconfirm_referenced_families(matches) if matches else []
                for matches in matches_by_text
            ]
        }

    def _declared(
        self, word_ids: np.ndarray, paragraph_index: int, min_similarity: float
    ) -> Iterator[tuple[_Notice, str | None]]:
        """Yield a paragraph's confirmed notices with their templates, or its top prediction if none is confirmed."""
        families = list(self.templates)
        confirmed_phrases = []
        while True:
            features = self.grams.features(word_ids)
            unknown_prob, *family_probs = _softmax(
                self.logits(features, np.array([0, len(features)]))
            )[0]
            ranked = (
                sorted(zip(family_probs, families), key=lambda pair: -pair[0])
                if unknown_prob < 0.5
                else []
            )
            candidates = (
                (prob, family, *self._closest(family, word_ids))
                for prob, family in ranked
            )
            if not (
                best := next(
                    (
                        candidate
                        for candidate in candidates
                        if candidate[2] >= min_similarity and candidate[2]
                    ),
                    None,
                )
            ):
                break
            prob, family, similarity, phrase, matched_positions = best
            if phrase not in confirmed_phrases:
                yield _Notice(paragraph_index, family, prob, similarity, True), phrase
            confirmed_phrases.append(phrase)
            word_ids[matched_positions] = -1
        for prob, family in [] if confirmed_phrases else ranked[:1]:
            yield _Notice(
                paragraph_index, family, prob, self._closest(family, word_ids)[0], False
            ), None

    def _closest(
        self, family: str, word_ids: np.ndarray
    ) -> tuple[float, str | None, list[int]]:
        """Return the family's best similarity, the matching template, and the word positions of all its best spans.

        Similarity is the fraction of a template's bigrams found in a span. The span must contain all of the
        template's required words and be at most 1.5 times the template's length.
        """
        bigrams = self.grams.pairs(word_ids)
        best = (0.0, None, [])
        for phrase, template_bigrams, required_ids in self._templates[family]:
            hits = (
                np.flatnonzero(np.isin(bigrams, template_bigrams))
                if np.isin(required_ids, word_ids).all()
                else ()
            )
            for i, start in enumerate(hits):
                window_hits = hits[
                    i : np.searchsorted(hits, start + 1.5 * len(template_bigrams))
                ]
                similarity = len(set(bigrams[window_hits])) / len(template_bigrams)
                span = range(start, window_hits[-1] + 2)
                if (
                    similarity > best[0] or (similarity, phrase) == best[:2]
                ) and np.isin(required_ids, word_ids[span]).all():
                    best = best if similarity == best[0] else (similarity, phrase, [])
                    best[2].extend(span)
        return best

    def logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a logit matrix with one row per text and one column per class."""
        n_texts = len(offsets) - 1
        rows = np.repeat(np.arange(n_texts), np.diff(offsets))
        return (
            np.column_stack(
                [
                    np.bincount(rows, weights[features], n_texts)
                    for weights in self.weights
                ]
            )
            + self.intercepts
        )

    @cached_property
    def _templates(self) -> dict[str, list[_Template]]:
        """Encoded templates by family.

        A template's required words are its capitalised words and "under", which distinguishes a grant from a mention.
        """

        def encode_template(phrase: str) -> _Template:
            required_words = re.findall(
                r"(?<!^)\b(?!Licen[cs]e|Version|International)[A-Z][A-Za-z]+|\bunder\b",
                phrase,
            )
            bigrams = distinct(self.grams.pairs(self.grams.numbers(phrase)))
            return _Template(
                phrase, bigrams, self.grams.numbers(" ".join(required_words))
            )

        return {
            family: list(map(encode_template, phrases))
            for family, phrases in self.templates.items()
        }


def _unconfirm_referenced_families(
    matches: list[tuple[_Notice, str | None]],
) -> list[_Notice]:
    """If a document contains a full licence text, mark the families that the text only references as unconfirmed."""
    full_text_families = {
        notice.family
        for notice, phrase in matches
        if phrase in FULL_TEXTS.get(notice.family, ())
    }
    referenced = {
        other
        for family in full_text_families
        for other in (*REFERENCED_FAMILIES.get(family, ()), "proprietary")
    } - full_text_families
    return [
        notice._replace(confirmed=notice.confirmed and notice.family not in referenced)
        for notice, _ in matches
    ]


def train(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    text_col: str = "text",
    paragraph_break: str = PARAGRAPH_BREAK,
    max_background: int = 5000,
) -> LicenceModel:
    """Fit and calibrate the classifier on a corpus, splitting paragraphs on the regex ``paragraph_break``.

    Each template must have at least two words. The ``unknown`` examples are paragraphs of any length from a hash
    sample of at most ``max_background`` documents, excluding paragraphs that match a template. If the corpus is
    empty, ``unknown`` is trained on the hard negatives only.
    """
    phrases = [
        phrase for family_phrases in templates.values() for phrase in family_phrases
    ]
    vocab = _NgramVocabulary([*phrases, *HARD_NEGATIVES])
    if too_short := [phrase for phrase in phrases if len(vocab.numbers(phrase)) < 2]:
        raise ValueError(f"One word cannot confirm a licence: {', '.join(too_short)}.")
    background = _exclude_matching_paragraphs(
        phrases,
        _sample_background_features(
            docs, text_col, paragraph_break, max_background, vocab
        ),
        vocab,
    )
    examples = _generate_examples(templates, background, vocab)
    train_examples = [
        example for i, example in enumerate(examples) if i % _CALIBRATION_FOLDS
    ]
    model = LicenceModel(
        templates,
        vocab,
        *_fit(docs.sparkSession, vocab, train_examples),
        paragraph_break,
    )
    return _calibrate(model, examples[::_CALIBRATION_FOLDS])


def scan(
    docs: DataFrame,
    model: LicenceModel,
    text_col: str = "text",
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add or replace the columns ``notices`` and ``licences``, without a shuffle.

    Each notice has a zero-based ``paragraph`` index, ``family``, ``probability``, ``similarity`` (the fraction
    of a template's bigrams that matched) and a ``confirmed`` flag. Ties go to the first family in the templates.
    ``licences`` is the sorted list of confirmed families. Both arrays are empty for a null or empty text.
    Texts are never truncated, duplicate rows get the same notices, and empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"notices array<{_NOTICE_TYPE}>"
    scanned = with_text_columns(
        docs,
        text_col,
        schema,
        lambda texts: broadcast_model.value.notices(texts, min_similarity),
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    return scanned.withColumn(
        "licences", sort_array(array_distinct(confirmed["family"]))
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words, normalising "licence" to "license" and every number to the token 0."""
    lowered = pc.replace_substring(pc.utf8_lower(texts), "licence", "license")
    return split_words(
        pc.replace_substring_regex(lowered, r"v?[0-9][0-9.]*", " 0 "), r"[^\pL0 ]+"
    )


def _sample_background_features(
    docs: DataFrame,
    text_col: str,
    paragraph_break: str,
    limit: int,
    vocab: _NgramVocabulary,
) -> list[set[int]]:
    """Collect the features of one paragraph from each of up to ``limit`` documents.

    Each feature set is small regardless of paragraph length.
    """
    n_docs = docs.count()
    text_hash = xxhash64(text_col)
    sampled_docs = docs.filter(pmod(xxhash64(text_hash), max(n_docs, 1)) < limit)
    split = sampled_docs.select(
        F.split(text_col, paragraph_break).alias("paragraphs"), text_hash.alias("draw")
    )
    sampled_paragraphs = split.selectExpr(
        "draw", "get(paragraphs, int(pmod(draw, size(paragraphs)))) AS paragraph"
    )
    with_features = with_text_columns(
        sampled_paragraphs,
        "paragraph",
        "features array<int>",
        lambda texts: {"features": vocab.each(texts)},
    )
    return [
        set(row.features)
        for row in hash_sample(
            with_features.drop("paragraph"), "draw", n_docs, limit
        ).collect()
    ]


def _exclude_matching_paragraphs(
    phrases: Sequence[str], paragraphs: list[set[int]], vocab: _NgramVocabulary
) -> list[set[int]]:
    """Drop the paragraphs that contain at least half of the bigrams of any phrase."""
    phrase_bigrams = [
        set(features[features >= vocab.first_pair].tolist())
        for features in vocab.each(pa.array(phrases))
    ]
    return [
        paragraph
        for paragraph in paragraphs
        if all(
            2 * len(paragraph & bigrams) < len(bigrams) for bigrams in phrase_bigrams
        )
    ]


def _generate_examples(
    templates: Mapping[str, Sequence[str]],
    background: list[set[int]],
    vocab: _NgramVocabulary,
) -> list[_Example]:
    """Generate shuffled examples. Phrases get word dropout, and about half are merged with a background paragraph."""
    rng = random.Random(0)

    def apply_word_dropout(phrase: str) -> str:
        return " ".join(
            word for word in phrase.split() if rng.random() >= _WORD_DROPOUT_RATE
        )

    examples = [(0, sorted(paragraph)) for paragraph in background]
    for label, phrases in enumerate([HARD_NEGATIVES, *templates.values()]):
        augmented = [
            apply_word_dropout(phrases[i % len(phrases)])
            for i in range(_EXAMPLES_PER_FAMILY * (1 if label else 5))
        ]
        for features in vocab.each(pa.array(augmented)):
            context = (
                rng.choice(background) if background and rng.random() < 0.5 else set()
            )
            examples.append((label, sorted(context.union(features.tolist()))))
    rng.shuffle(examples)
    return examples


def _fit(
    spark: SparkSession, vocab: _NgramVocabulary, examples: list[_Example]
) -> tuple[np.ndarray, np.ndarray]:
    rows = [
        (label, Vectors.sparse(vocab.count, features, np.ones(len(features))))
        for label, features in examples
    ]
    # The training set is small, and a single partition keeps the gradient summation order deterministic.
    train_df = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    lr_model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    ).fit(train_df)
    return lr_model.coefficientMatrix.toArray(), lr_model.interceptVector.toArray()


def _calibrate(model: LicenceModel, examples: list[_Example]) -> LicenceModel:
    """Return the model with the temperature and ``unknown`` bias that maximise held-out log-likelihood."""
    logits = (
        np.array([model.weights[:, features].sum(axis=1) for _, features in examples])
        + model.intercepts
    )
    labels = [label for label, _ in examples]
    is_unknown = np.arange(len(model.intercepts)) == 0

    def log_likelihood(params: tuple[float, float]) -> float:
        scale, bias = params
        return np.log(
            _softmax(logits * scale + bias * is_unknown)[np.arange(len(labels)), labels]
            + 1e-12
        ).sum()

    scale, bias = max(
        product(np.geomspace(0.5, 2, 13), np.linspace(-3, 3, 13)), key=log_likelihood
    )
    return replace(
        model,
        weights=model.weights * scale,
        intercepts=model.intercepts * scale + bias * is_unknown,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
