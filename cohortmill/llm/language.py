"""Language identification by word frequencies, backing off to character n-grams.

This is the HeLI method (Jauhiainen, Lindén and Jauhiainen, 2016). A word seen in any language is
scored by its log frequency in each language. An out-of-vocabulary word is scored by its longest character
n-grams seen in any language. Each text is assigned the language with the highest total score.

Words are lowercased runs of Unicode letters and marks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    ifnull,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    rint,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)

from cohortmill.llm.selection import anti_join_keys
from cohortmill.llm.tasks import Columns, map_batches, iter_slices, with_text_columns
from cohortmill.llm.words import Words, split_words, to_python_strings
from cohortmill.operators.joins import lookup, lookup_distinct
from cohortmill.operators.rows import unique_column_name, union_all
from cohortmill.session import get_shuffle_partitions
from cohortmill.sources.scratch import materialize, materialize_and_clean_up

UNDETERMINED = "und"

# The ``size`` that marks a feature as a whole word rather than an n-gram.
_WORD_FEATURE_SIZE = 0

# A task aggregates and flushes its buffered word counts once they reach this many rows.
_MAX_PENDING_COUNTS = 500_000

_PREDICTION_SCHEMA = "lang_pred string, score double, recognised boolean"

# Gains aggregated across a shuffle use fixed-point arithmetic, so the sum does not depend on row order.
_FIXED_POINT_UNIT = 2.0**-32


@dataclass(frozen=True)
class LanguageModel:
    """Sparse log frequencies: ``table`` has ``size``, ``feature``, ``lang`` and ``gain``, sorted in that order.

    A gain is a feature's log-likelihood ratio between that language and one in which the feature was never seen.
    ``languages`` is sorted by code point, and this order also breaks ties.

    If the vocabulary does not fit in ``table``, it holds only the most frequent words and ``stored`` holds all
    entries. ``table`` contains either all n-grams or none.
    """

    table: pa.Table
    languages: list[str]
    longest_gram: int
    stored: DataFrame | None = None

    def predict(self, texts: pa.Array) -> Columns:
        """Predict the language of non-null texts. The whole model must be in ``table``."""
        if self.stored is not None:
            raise ValueError(
                "This model is too large for one process. Apply it with identify()."
            )
        words = _tokenize(texts)
        if not self.languages:
            return _predict_languages(
                [UNDETERMINED],
                np.zeros((len(texts), 1)),
                words.per_text,
                pa.repeat(False, len(texts)),
            )
        gain_sums = _sum_gains_by_text(
            words, self._word_gains(to_python_strings(words.vocabulary))
        )
        return _predict_languages(
            self.languages, gain_sums, words.per_text, _has_letter(texts)
        )

    def tally(self, texts: pa.Array) -> Columns:
        """Return each text's gain ``sums`` over the words in ``table``, with the remaining words listed in ``rare``."""
        words = _tokenize(texts)
        frequent_word_ids = self._index[0].get(_WORD_FEATURE_SIZE, {})
        feature_ids = np.array(
            [
                frequent_word_ids.get(word, -1)
                for word in to_python_strings(words.vocabulary)
            ],
            np.int64,
        )
        known_indices = np.flatnonzero(feature_ids >= 0)
        is_rare = (feature_ids < 0)[words.codes]
        offsets = np.searchsorted(words.rows[is_rare], np.arange(len(texts) + 1))
        return {
            "sums": _sum_gains_by_text(
                words,
                self._summed_gains(
                    feature_ids[known_indices], known_indices, len(feature_ids)
                ),
            ).tolist(),
            "rare": pa.ListArray.from_arrays(
                offsets, words.vocabulary.take(words.codes[is_rare])
            ),
            "n_words": words.per_text,
            "has_letter": _has_letter(texts),
        }

    def rare_gains(self, batch: pa.RecordBatch) -> Columns:
        """Return ``id``, ``language`` and gain in fixed-point ``units``, using n-gram backoff for unmatched words."""
        matched = batch.filter(batch["lang"].is_valid())
        unmatched = batch.filter(batch["lang"].is_null())
        words = unmatched["word"].dictionary_encode()
        gains = self._word_gains(to_python_strings(words.dictionary))[
            words.indices.to_numpy()
        ]
        rows, lang_ids = np.nonzero(gains)
        return {
            "id": np.concatenate([matched["id"], unmatched["id"].take(rows)]),
            "language": np.concatenate(
                [pc.index_in(matched["lang"], pa.array(self.languages)), lang_ids]
            ),
            "units": np.rint(
                np.concatenate([matched["gain"], gains[rows, lang_ids]])
                / _FIXED_POINT_UNIT
            ).astype(np.int64),
        }

    def _word_gains(self, words: list[str]) -> np.ndarray:
        """Return a gain matrix with one row per word and one column per language."""
        ids_by_size, *_ = self._index
        gains = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for size in sorted(
            ids_by_size, key=lambda size: (size != _WORD_FEATURE_SIZE, -size)
        ):
            features_by_word = [
                _extract_ngrams(words[i], size) for i in unscored.tolist()
            ]
            get_feature_id = ids_by_size[size].get
            feature_ids = np.array(
                [
                    get_feature_id(feature, -1)
                    for features in features_by_word
                    for feature in features
                ],
                np.int64,
            )
            word_indices = np.repeat(
                unscored, np.fromiter(map(len, features_by_word), np.int64)
            )[feature_ids >= 0]
            match_counts = np.bincount(word_indices, minlength=len(words))
            gains += (
                self._summed_gains(
                    feature_ids[feature_ids >= 0], word_indices, len(words)
                )
                / np.maximum(match_counts, 1)[:, None]
            )
            unscored = unscored[match_counts[unscored] == 0]
        return gains

    def _summed_gains(
        self, feature_ids: np.ndarray, word_indices: np.ndarray, n_words: int
    ) -> np.ndarray:
        _, offsets, lang_ids, gains = self._index
        lengths = offsets[feature_ids + 1] - offsets[feature_ids]
        entries = np.repeat(
            offsets[feature_ids] - (np.cumsum(lengths) - lengths), lengths
        ) + np.arange(lengths.sum())
        flat_indices = (
            np.repeat(word_indices, lengths) * len(self.languages) + lang_ids[entries]
        )
        return np.bincount(
            flat_indices, gains[entries], n_words * len(self.languages)
        ).reshape(n_words, len(self.languages))

    @cached_property
    def _index(
        self,
    ) -> tuple[dict[int, dict[str, int]], np.ndarray, np.ndarray, np.ndarray]:
        """Feature IDs by size, each feature's row offset in ``table``, and each row's language ID and gain."""
        ids_by_size, offsets = {}, []
        for row, (size, feature) in enumerate(
            zip(self.table["size"].to_numpy(), to_python_strings(self.table["feature"]))
        ):
            if ids_by_size.setdefault(int(size), {}).setdefault(
                feature, len(offsets)
            ) == len(offsets):
                offsets.append(row)
        lang_ids = pc.index_in(self.table["lang"], pa.array(self.languages)).to_numpy()
        return (
            ids_by_size,
            np.array([*offsets, len(self.table)]),
            lang_ids,
            self.table["gain"].to_numpy(),
        )


def train(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_ngram_size: int = 4,
    max_features: int = 1_000_000,
) -> LanguageModel:
    """Train a model on the word and n-gram counts of rows with a text and a label. Rows are not deduplicated.

    The model keeps every feature but broadcasts at most ``max_features`` entries. That budget is split in the ratio
    1 to ``max_ngram_size`` between the most frequent words and the n-grams, which are broadcast only if they all fit.
    The rest stays in scratch storage, which does not affect results. Empty input gives a model with no languages.
    """
    labelled = docs.select(
        col(text_col).alias("text"), col(label_col).cast("string").alias("lang")
    ).dropna()
    partial_counts = map_batches(
        labelled, "lang string, feature string, count bigint", _count_words
    )
    repartitioned = partial_counts.repartition(
        get_shuffle_partitions(docs.sparkSession), "lang", "feature"
    )
    word_counts = repartitioned.groupBy("lang", "feature").agg(
        F.sum("count").alias("count")
    )

    with_sizes = word_counts.withColumn(
        "size", explode(sequence(lit(_WORD_FEATURE_SIZE), lit(max_ngram_size)))
    )
    features = coalesce(
        *(
            when(col("size") == n, _build_ngram_column("feature", n))
            for n in range(max_ngram_size + 1)
        )
    )
    occurrences = with_sizes.withColumn("feature", explode(features)).filter(
        "feature != ' '"
    )
    counts = materialize(
        occurrences.groupBy("lang", "size", "feature").agg(
            F.sum("count").alias("count")
        )
    )

    by_lang_and_size = counts.groupBy("lang", "size").agg(
        F.sum("count").alias("total"), count("*").alias("entries")
    )
    totals = materialize(by_lang_and_size)
    n_word_entries = F.sum(when(col("size") == _WORD_FEATURE_SIZE, col("entries")))
    summary = totals.agg(
        collect_set("lang"), F.max("total"), F.sum("entries"), n_word_entries
    )
    languages, max_total, n_entries, n_word_entries = summary.fillna(0).first()
    gain = log(col("count") / col("total")) - math.log(0.5 / (max_total or 1))
    gains = counts.join(broadcast(totals), ["lang", "size"]).withColumn("gain", gain)

    word_budget = max_features // (max_ngram_size + 1)
    sort_cols = ["size", "feature", "lang"]
    words_fit = n_word_entries <= word_budget
    ngrams_fit = n_entries - n_word_entries <= max_features - word_budget
    broadcast_gains = gains.filter(
        when(col("size") == _WORD_FEATURE_SIZE, words_fit).otherwise(ngrams_fit)
    )
    broadcast_gains = (
        broadcast_gains
        if words_fit
        else broadcast_gains.unionByName(_select_frequent_words(gains, word_budget))
    )
    table = (
        broadcast_gains.select(*sort_cols, "gain")
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_cols])
    )
    stored = None if words_fit and ngrams_fit else gains.select(*sort_cols, "gain")
    return LanguageModel(table, sorted(languages), max_ngram_size, stored)


def identify(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the columns ``lang_pred``, ``score`` (confidence from 0 to 1) and ``recognised``.

    A text is recognised if any of its features is in the model. Null texts and texts without letters get ``und`` with
    score 0, as does every text if the model has no languages. Ties go to the first language in code-point order.
    Texts are never truncated, duplicate rows get the same prediction, and empty input gives an empty result.

    A fully broadcast model needs no shuffle. A larger model scores rare words with a join and then joins the
    predictions back to ``docs``, so pass in only the columns needed downstream.
    """
    if model.stored is None:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(model))
        return with_text_columns(
            docs,
            text_col,
            _PREDICTION_SCHEMA,
            lambda texts: broadcast_model.value.predict(texts),
        )
    join_key = unique_column_name(docs, "_digest")
    prediction_col = unique_column_name(docs, "_verdict")
    predictions = materialize_and_clean_up(
        docs.sparkSession, lambda: _predict_by_digest(docs, model, text_col)
    )
    output_cols = predictions.columns[1:]
    packed = predictions.select("digest", struct(*output_cols)).toDF(
        join_key, prediction_col
    )
    joined = lookup(docs.withColumn(join_key, _digest(text_col)), packed, [join_key])
    return joined.withColumns(
        {name: col(prediction_col)[name] for name in output_cols}
    ).drop(join_key, prediction_col)


def filter_identified(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Keep the rows whose text is recognised with a confidence score above 0.5.

    This drops ties, texts without letters and texts in an unknown script. Columns are unchanged, and only the
    rejected texts and a few others are shuffled.
    """
    is_accepted = col("recognised") & (col("score") > 0.5)
    join_key = unique_column_name(docs, "_digest")
    if model.stored is None:
        packed = docs.select(docs[text_col].alias("text"), struct("*").alias("row"))
        return identify(packed, model).filter(is_accepted).select("row.*")
    rejected = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _predict_by_digest(docs, model, text_col).filter(~is_accepted),
    )
    return anti_join_keys(
        docs.withColumn(join_key, _digest(text_col)),
        rejected.select("digest").toDF(join_key),
        join_key,
    ).drop(join_key)


def _digest(text_col: str) -> Column:
    return unhex(sha2(ifnull(text_col, lit("")), 256))


def _predict_by_digest(
    docs: DataFrame, model: LanguageModel, text_col: str
) -> DataFrame:
    """Predict the language of each distinct text, keyed by digest, using a partially broadcast model.

    Frequent words are scored map-side. Only rare words are shuffled, each with its row ID. They are joined to their
    stored entries, falling back to n-gram scoring in the task if unmatched, and then joined back as partial sums.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        replace(model, stored=None)
    )
    languages = model.languages
    texts = docs.select(_digest(text_col).alias("digest"), col(text_col).alias("text"))
    schema = (
        "sums array<double>, rare array<string>, n_words bigint, has_letter boolean"
    )
    scored = with_text_columns(
        texts, "text", schema, lambda batch: broadcast_model.value.tally(batch)
    )
    partial_scores = materialize(
        scored.drop("text").withColumn("id", monotonically_increasing_id())
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            gain_sums, rare_sums = (
                np.array(batch["sums"].flatten()).reshape(-1, len(languages)),
                batch["added"].flatten(),
            )
            lang_ids, units = (
                rare_sums.field(name).to_numpy() for name in ("language", "units")
            )
            gain_sums[pc.list_parent_indices(batch["added"]).to_numpy(), lang_ids] += (
                units * _FIXED_POINT_UNIT
            )
            batch_predictions = _predict_languages(
                languages, gain_sums, batch["n_words"].to_numpy(), batch["has_letter"]
            )
            yield {"digest": batch["digest"], **batch_predictions}

    rare_words = partial_scores.select("id", explode("rare").alias("word"))
    joined = lookup(rare_words, _lookup_gains(rare_words, model), ["word"])
    gains = map_batches(
        joined,
        "id bigint, language int, units bigint",
        lambda batches: map(broadcast_model.value.rare_gains, batches),
    )
    totals = gains.groupBy("id", "language").agg(F.sum("units").alias("units"))
    rare_sums = totals.groupBy("id").agg(
        collect_list(struct("language", "units")).alias("added")
    )
    predictions = map_batches(
        lookup_distinct(partial_scores.drop("rare"), rare_sums, ["id"]),
        f"digest binary, {_PREDICTION_SCHEMA}",
        predict_batches,
    )
    return predictions.dropDuplicates(["digest"])


def _lookup_gains(rare_words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``word``, ``lang`` and ``gain`` for known words, plus unseen words if the n-grams are not broadcast."""

    def get_entries(size: int) -> DataFrame:
        return model.stored.filter(col("size") == size).drop("size")

    def compute_backoff_gains() -> DataFrame:
        unscored = rare_words.select("word").distinct()
        scored = [known_gains]
        for size in range(model.longest_gram, 0, -1):
            unscored = materialize(
                lookup_distinct(unscored, scored[-1], ["word"], how="anti")
            )
            features = (
                get_entries(size)
                .groupBy("feature")
                .agg(expr("collect_list((lang, gain)) AS gains"))
            )
            ngrams = unscored.withColumn(
                "feature", explode(_build_ngram_column("word", size))
            )
            scored.append(
                materialize(
                    _average_gains(lookup(ngrams, features, ["feature"], how="inner"))
                )
            )
        return union_all(scored[1:])

    known_gains = get_entries(_WORD_FEATURE_SIZE).withColumnRenamed("feature", "word")
    if not model.longest_gram or pc.max(model.table["size"]).as_py():
        return known_gains
    return known_gains.unionByName(
        materialize_and_clean_up(rare_words.sparkSession, compute_backoff_gains)
    )


def _average_gains(ngrams: DataFrame) -> DataFrame:
    """Return the ``gain`` per ``word`` and ``lang``, averaged over all of the word's matched n-grams."""
    entries = ngrams.select("word", posexplode("gains")).select("word", "pos", "col.*")
    total_gain = (
        F.sum(rint(col("gain") / _FIXED_POINT_UNIT).cast("bigint")) * _FIXED_POINT_UNIT
    )
    gain_sums = entries.groupBy("word", "lang").agg(
        total_gain.alias("gain"), expr("count_if(pos = 0) AS grams")
    )
    by_word = gain_sums.groupBy("word").agg(
        expr("collect_list((lang, gain)) AS sums"), F.sum("grams").alias("grams")
    )
    return by_word.select("word", "grams", inline("sums")).selectExpr(
        "word", "lang", "gain / grams AS gain"
    )


def _sum_gains_by_text(words: Words, gains: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(words.rows, gain[words.codes], len(words.per_text))
            for gain in gains.T
        ]
    )


def _predict_languages(
    languages: list[str],
    gain_sums: np.ndarray,
    n_words: np.ndarray,
    has_letter: pa.Array,
) -> Columns:
    # Words in a text are far from independent, so confidence grows only with the square root of the word count.
    logits = (gain_sums - gain_sums.max(axis=1, keepdims=True)) / np.sqrt(
        np.maximum(n_words, 1)
    )[:, None]
    letter_mask = has_letter.to_numpy(zero_copy_only=False)
    return {
        "lang_pred": np.where(
            letter_mask,
            np.array(languages, object)[gain_sums.argmax(axis=1)],
            UNDETERMINED,
        ),
        "score": letter_mask / np.exp(logits).sum(axis=1),
        "recognised": letter_mask & gain_sums.any(axis=1),
    }


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), r"[^\pL\pM ]+")


def _extract_ngrams(word: str, size: int) -> list[str]:
    if size == _WORD_FEATURE_SIZE:
        return [word]
    padded = f" {word} "
    return [padded[start : start + size] for start in range(len(padded) - size + 1)]


def _build_ngram_column(word_col: str, size: int) -> Column:
    if size == _WORD_FEATURE_SIZE:
        return array(word_col)
    return regexp_extract_all(
        concat(lit(" "), word_col, lit(" ")), lit(f"(?=(.{{{size}}})).")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    pending = []
    for chunk in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        words = _tokenize(chunk["text"])
        labels = chunk["lang"].dictionary_encode()
        pair_codes = (
            words.codes.astype(np.int64) * len(labels.dictionary)
            + labels.indices.to_numpy()[words.rows]
        )
        pair_codes, counts = np.unique(pair_codes, return_counts=True)
        word_ids, label_ids = np.divmod(pair_codes, len(labels.dictionary))
        columns = {
            "lang": labels.dictionary.take(label_ids),
            "feature": words.vocabulary.take(word_ids),
            "count": counts,
        }
        pending.append(pa.table(columns))
        if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
            yield _sum_counts(pending)
            pending = []
    if pending:
        yield _sum_counts(pending)


def _sum_counts(counts: list[pa.Table]) -> Columns:
    sums = (
        pa.concat_tables(counts)
        .group_by(["lang", "feature"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return {
        name.removesuffix("_sum"): sums[name].combine_chunks()
        for name in sums.column_names
    }


def _select_frequent_words(gains: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` entries for the most frequent words, keeping all languages of each selected word.

    The cutoff comes from a histogram of the counts, so no task has to sort the whole vocabulary.
    """
    entries = gains.filter(col("size") == _WORD_FEATURE_SIZE)
    word_counts = materialize(
        entries.groupBy("feature").agg(
            F.sum("count").alias("uses"), count("*").alias("entries")
        )
    )
    histogram = word_counts.groupBy("uses").agg(F.sum("entries").alias("entries"))
    ranked = histogram.withColumn(
        "rank", F.sum("entries").over(Window.orderBy(desc("uses")))
    )
    min_count = ranked.filter(col("rank") <= limit).agg(F.min("uses")).first()[0]
    return lookup_distinct(
        entries,
        word_counts.filter(col("uses") >= lit(min_count)),
        ["feature"],
        how="semi",
    )
