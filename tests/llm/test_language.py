"""Test language identification on held-out documents and against a reference scorer on two synthetic languages."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from cohortmill.llm import language, queries
from tests.llm.support import (
    documents,
    collect_sorted,
    get_executed_plan,
    generate_text,
    table,
)
from tests.support.frames import assert_same_rows, create_dataframe

SYLLABLES = {"north": ("ka", "lo", "mi", "ren"), "south": ("ka", "zé", "шо", "𐐨u")}
LABELLED_ROWS = [
    (generate_text(seed, 80, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(len(lang) + len(syllables[2]))
]


def make_labelled_df(spark, rows):
    return create_dataframe(spark, {"text": "string", "lang": "string"}, rows)


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        make_labelled_df(
            spark, [*LABELLED_ROWS, (None, "east"), ("zzz", None), ("", "west")]
        )
    )


def brute_force(text):
    def extract_features(word, size):
        return (
            [f" {word} "[i : i + size] for i in range(len(word) + 3 - size)]
            if size
            else [word]
        )

    counts = defaultdict(Counter)
    for training_text, lang in LABELLED_ROWS:
        for size in range(5):
            counts[lang, size].update(
                feature
                for word in training_text.split()
                for feature in extract_features(word, size)
                if feature != " "
            )
    unseen_prob = 0.5 / max(counter.total() for counter in counts.values())
    log_scores = dict.fromkeys(SYLLABLES, 0)
    for word in text.split():
        for size in (0, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in extract_features(word, size)
                if any(counts[lang, size][feature] for lang in log_scores)
            ]:
                for lang in log_scores:
                    lang_counts = counts[lang, size]
                    log_scores[lang] += np.mean(
                        [
                            math.log(
                                lang_counts[feature] / lang_counts.total()
                                or unseen_prob
                            )
                            for feature in known_features
                        ]
                    )
                break
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, 1 / sum(
        math.exp((score - log_scores[best_lang]) / len(text.split()) ** 0.5)
        for score in log_scores.values()
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = {row["doc_id"]: row["lang"] for row in table(sample_dir, "documents")}
    result = collect_sorted(queries.detect_languages(spark, sample_dir))
    assert [row["held_out"] for row in result] == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in result
                if row["held_out"]
            ]
        )
        >= 0.99
    )

    masked_lang = expr("if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    queries.documents(spark, sample_dir).withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.detect_languages(spark, str(tmp_path)), result)


def test_scores_known_words_first_and_backs_off_to_ngrams(spark, model):
    texts = [
        "ka",
        "lo zé zé",
        "lomilomilomi",
        "шошошошошошо",
        "qéq",
        "𐐨",
        "ka qqq",
        "rq",
    ]
    for text, row in zip(
        texts, collect_sorted(language.identify(documents(spark, texts), model))
    ):
        assert (row["lang_pred"], row["score"]) == pytest.approx(brute_force(text))


def test_edge_case_rows(spark, model):
    mixed_text = f"{generate_text(1, 5000, SYLLABLES['north'])} {generate_text(1, 300_000, SYLLABLES['south'])}"
    docs = documents(
        spark, [None, "", "12 ?!", "́", "qqq", "LO,MI", "LO,MI", mixed_text]
    )
    result_df = language.identify(
        docs.withColumns({"score": lit("own"), "_spare": lit("own")}), model
    )
    rows = collect_sorted(result_df)
    assert [row["lang_pred"] for row in rows] == [*["und"] * 4, *["north"] * 3, "south"]
    assert [row["score"] for row in rows[:5]] == [0, 0, 0, 0, 0.5] and rows[0][
        "_spare"
    ] == "own"
    plan = get_executed_plan(result_df.filter("score > 0.5"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_model_respects_max_features_and_still_distinguishes_languages(spark):
    small_model = language.train(
        make_labelled_df(spark, LABELLED_ROWS), max_features=100
    )
    docs = documents(
        spark, [generate_text(99, 20, syllables) for syllables in SYLLABLES.values()]
    )
    assert len(small_model.table) <= 100
    assert [
        row["lang_pred"] for row in collect_sorted(language.identify(docs, small_model))
    ] == list(SYLLABLES)


@pytest.mark.parametrize("max_features", [0, 100, 600])
def test_model_too_large_to_broadcast_still_uses_all_features(
    spark, no_broadcast, max_features
):
    large_model = language.train(
        make_labelled_df(spark, LABELLED_ROWS), max_features=max_features
    )
    texts = sorted({word for text, _ in LABELLED_ROWS for word in text.split()})
    texts += [
        LABELLED_ROWS[0][0],
        "lo zé zé",
        "lomilomilomi ka lomilomilomi",
        "шошошошошошо",
        "qéq",
        "𐐨",
        "rq",
        "rq",
        "qqq",
    ]
    docs = documents(spark, [*texts, None, "", "12 ?!"]).withColumns(
        dict.fromkeys(["score", "_digest"], lit("own"))
    )
    rows = collect_sorted(language.identify(docs, large_model))
    for row, expected in zip(
        rows, [*map(brute_force, texts), *[("und", 0)] * 3], strict=True
    ):
        assert (row["lang_pred"], row["score"], row["_digest"]) == pytest.approx(
            (*expected, "own")
        )
    assert len(large_model.table) <= max_features and large_model.stored
    assert (max(large_model.table["size"].to_pylist(), default=0) > 0) == (
        max_features == 600
    ), "Tasks have the n-grams."


@pytest.mark.parametrize("max_features", [1_000_000, 600])
def test_filters_out_ties_and_unknown_scripts(spark, max_features):
    symmetric_rows = [
        (f"{generate_text(0, 300, alphabet)} xo", lang)
        for lang, alphabet in (("north", "abcd"), ("south", "efgh"))
    ]
    docs = documents(spark, ["abab cd", "xo", "日本語", None, "hgfe"]).withColumn(
        "_digest", lit("own")
    )
    filtered_df = language.filter_identified(
        docs,
        language.train(
            make_labelled_df(spark, symmetric_rows), max_features=max_features
        ),
    )
    assert_same_rows(filtered_df, [(0, "abab cd", "own"), (4, "hgfe", "own")])


def test_single_language_model_filters_out_unknown_scripts(spark):
    single_lang_model = language.train(make_labelled_df(spark, LABELLED_ROWS[:1]))
    assert_same_rows(
        language.filter_identified(
            documents(spark, ["lomi", "日本語"]), single_lang_model
        ),
        [(0, "lomi")],
    )


def test_empty_tables(spark, model):
    empty_model = language.train(make_labelled_df(spark, []))
    assert_same_rows(
        language.identify(documents(spark, ["ka"]), empty_model),
        [(0, "ka", "und", 0.0, False)],
    )
    assert language.identify(documents(spark, []), model).isEmpty()
