"""Tests for the toxicity lexicon. All insults, obfuscated spellings and labels are synthetic."""

import random
import re
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from cohortmill.llm import queries, toxicity
from cohortmill.llm.toxicity import Lexicon
from tests.llm.support import documents, collect_sorted, generate_text, table
from tests.support.frames import assert_same_rows, create_dataframe

LEXICON = Lexicon(
    {
        "idiot": 1.0,
        "loser": 0.5,
        "ass": 0.25,
        "trash": 0.125,
        "white trash": 1.0,
        "scum*": 0.75,
    }
)


def labels(spark, rows):
    return create_dataframe(spark, {"doc_id": "bigint", "toxic": "int"}, rows)


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        *(
            (obfuscated, 1.0)
            for obfuscated in (
                "IDIOT!!",
                "1d10t",
                "іdіоt",
                "ｉｄｉｏｔ",
                "i​díot",
                "id!ot",
                "@idiot",
            )
        ),
        *((obfuscated, 0.5) for obfuscated in ("l0$3r", "1oser", "(Loser)")),
        *(
            (unspaced, 1.0)
            for unspaced in (
                "You idiot!Go away",
                "Go!idiot",
                "id!ot!Go",
                "idiot@home",
                "white!trash",
            )
        ),
        ("a55", 0.25),
        ("455 $455 class idiotic", 0),
        ("idiot idiot,loser", 2.5),
        ("a trash\ncan", 0),
        ("trash in a TR4SH CAN", 0.125),
        ("white trash", 1.0),
        ("scumbags scum viscum", 1.5),
    ],
)
def test_matching_handles_obfuscation_word_boundaries_and_exceptions(text, weight):
    (rate,) = LEXICON.measure(pa.array([text]))["rate"]
    assert rate * (len(toxicity.normalize_words(text)) + 100) == pytest.approx(weight)


def reference_match_weight(text):
    """Sum the weights of non-nested matches, using one regex per phrase that reads symbols as letters or separators."""
    text, spans = f" {' '.join(toxicity._normalize_text(text).split())} ", set()
    for phrase, weight in [
        *LEXICON.terms.items(),
        *((phrase, 0) for phrase in LEXICON.exceptions),
    ]:
        words = " ".join(toxicity.normalize_words(phrase))
        obfuscated = words.translate(
            {ord("a"): "[a@]", ord("i"): "[i!]", ord("s"): "[s$]"}
        )
        pattern = f"(?=([ !@$](?:{obfuscated}|{words.replace(' ', '[ !@$]')}){'' if '*' in phrase else '[ !@$]'}))"
        spans |= {(*match.span(1), weight) for match in re.finditer(pattern, text)}
    return sum(
        span[2]
        for span in spans
        if not any(
            start <= span[0] and span[1] <= end for start, end, _ in spans - {span}
        )
    )


def test_match_weights_equal_regex_reference_on_random_texts():
    rng = random.Random(1)
    tokens = [
        "idiot",
        "ID!OT",
        "l0ser",
        "a$$",
        "trash",
        "white",
        "can",
        "scum",
        "pond",
        "go",
        *"   !@$,",
    ]
    texts = ["".join(rng.choices(tokens, k=12)) for _ in range(3000)]
    for text, rate in zip(texts, LEXICON.measure(pa.array(texts))["rate"]):
        assert rate * (len(toxicity.normalize_words(text)) + 100) == pytest.approx(
            reference_match_weight(text)
        ), text


def test_train_does_not_cap_lexicon_size(spark):
    words = ["".join(letters) for letters in product("bcdfghjkmnpqrtvw", repeat=4)][
        :52_000
    ]
    rng = random.Random(2)
    texts = [" ".join(rng.sample(words * 3, 3 * len(words))) for _ in range(4)]
    texts += [
        " ".join(f"z{word}" for word in rng.sample(words * 3, 3 * len(words)))
        for _ in range(20)
    ]
    lexicon = toxicity.train(
        documents(spark, texts),
        labels(spark, [(n, int(n < 4)) for n in range(len(texts))]),
    )
    assert sum(word in lexicon.terms for word in words) > 51_000


def test_held_out_predictions_match_labels(spark, large_dir):
    label_by_id = {row["doc_id"]: row["toxic"] for row in table(large_dir, "labels")}
    result = collect_sorted(queries.score_toxicity(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in result
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in result
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        predictions = [
            row["predicted"]
            for row in result
            if row["held_out"] and label_by_id.get(row["doc_id"]) == label
        ]
        assert (
            len(predictions) > 50
            and np.mean(np.equal(predictions, label)) >= min_recall
        )


def test_held_out_labels_do_not_affect_scores(spark, tiny_dir, tmp_path):
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = spark.read.parquet(f"{tiny_dir}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.documents(spark, tiny_dir).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        queries.score_toxicity(spark, str(tmp_path)),
        queries.score_toxicity(spark, tiny_dir),
    )


def test_train_learns_words_and_stems_but_ignores_duplicates_and_boilerplate(spark):
    toxic_texts = [
        f"grukk {generate_text(n, 2)} snarf{generate_text(n, 1)} {generate_text(n, 60)} kettle forum"
        for n in range(30)
    ]
    texts = [
        *toxic_texts,
        *[f"{generate_text(50, 60)} grukk teapot grukk"] * 60,
        *(generate_text(100 + n, 60) for n in range(200)),
        None,
    ]
    label_rows = [
        *((n, int(n < 90)) for n in range(len(texts))),
        (0, 0),
        (95, None),
        (None, 1),
        (9999, 1),
    ]
    lexicon = toxicity.train(documents(spark, texts), labels(spark, label_rows))
    eval_texts = [
        "grukk ka grukk",
        "snarfed ka snarfing",
        "teapot kettle forum",
        generate_text(999, 60),
    ]
    assert (lexicon.measure(pa.array(eval_texts))["score"] >= 0.5).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_score_handles_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    docs_df = documents(
        spark,
        [
            None,
            "",
            "you idiot",
            "you idiot",
            f"{long_text} idiot",
            long_text + " idiot" * 3000,
        ],
    )
    rows = collect_sorted(
        toxicity.score(docs_df.withColumns({"score": lit("own"), "_spare": lit("own")}))
    )
    assert [row["n_matches"] for row in rows] == [0, 0, 1, 1, 1, 3000] and rows[0][
        "_spare"
    ] == "own"
    assert [row["score"] >= 0.5 for row in rows] == [
        False,
        False,
        True,
        True,
        False,
        True,
    ] and rows[0]["score"] == 0


def test_train_returns_seed_lexicon_when_a_class_is_missing(spark):
    assert toxicity.train(documents(spark, []), labels(spark, []), LEXICON) == LEXICON
    assert (
        toxicity.train(
            documents(spark, ["a", ""]), labels(spark, [(0, 0), (1, 1)]), LEXICON
        )
        == LEXICON
    )
    assert toxicity.score(documents(spark, [])).isEmpty()
