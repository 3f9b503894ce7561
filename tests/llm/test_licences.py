"""Test licence notice detection on the sample table and synthetic texts."""

import random
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cohortmill.llm import licences, queries
from cohortmill.llm.licence_templates import HARD_NEGATIVES, TEMPLATES
from tests.llm.support import documents, collect_sorted, generate_text, table

LICENCE_MARKERS = {
    "Apache": "Apache License",
    "CC-BY-NC": "CC BY-NC",
    "GPL": "General Public License",
    "MIT": "MIT License",
    "proprietary": "All rights reserved",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return licences.train(queries.documents(spark, sample_dir))


def confirmed(model, text):
    (notices,) = model.notices(pa.array([text]), 0.7)["notices"]
    return [family for _, family, _, _, is_confirmed in notices if is_confirmed]


def test_detects_sample_table_notices_without_false_positives(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}
    expected = [
        ",".join(
            family
            for family, marker in LICENCE_MARKERS.items()
            if marker in texts[doc_id]
        )
        for doc_id in sorted(texts)
    ]
    result = collect_sorted(queries.detect_licences(spark, sample_dir))
    assert [row["licences"] for row in result] == expected and set(expected) >= set(
        LICENCE_MARKERS
    )
    assert all(row["confirmed"] == bool(row["licences"]) for row in result)


def test_each_template_matches_only_its_own_family(model):
    for family, phrases in TEMPLATES.items():
        assert [confirmed(model, phrase) for phrase in phrases] == [[family]] * len(
            phrases
        )


@pytest.mark.parametrize(
    ("text", "families"),
    [
        (
            "This project is licensed under the MIT licence; see the file for details.",
            ["MIT"],
        ),
        (
            '# Licensed under the Apache License, Version 1.1 (the "License");',
            ["Apache"],
        ),
        (
            "Distributed under the GNU Lesser General Public License, v2.1 or later",
            ["LGPL"],
        ),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike License 3.0; terms apply.",
            ["CC-BY-SA"],
        ),
        ("© 2031 Vornet & Bruzac. ALL RIGHTS RESERVED.", ["proprietary"]),
        (
            "Licensed under a Creative Commons Attribution\n-NonCommercial 4.0 International License.",
            ["CC-BY-NC"],
        ),
        ("It is compatible with the GNU Affero General Public License.", []),
        ("Licensed under the Vornet Source License, Version 2.0", []),
        ("Released under the Bruzac License", []),
        ("He lost his license under the general rules for public roads.", []),
        ("Wir fahren mit dem Zug.", []),
    ],
)
def test_classifies_wordings_not_seen_in_training(model, text, families):
    assert confirmed(model, text) == families


def test_detects_multiple_licences_in_one_paragraph(model):
    dual_notice = "Licensed under the Apache License, Version 2.0 or released under the MIT License"
    assert (
        sorted(confirmed(model, dual_notice))
        == sorted(confirmed(model, f"{dual_notice}, " * 500))
        == ["Apache", "MIT"]
    )


@pytest.mark.parametrize(
    "name",
    "Apache-2.0 BSD CC0-1.0 GPL-2 GPL-3 LGPL-2 LGPL-2.1 LGPL-3 MPL-1.1 MPL-2.0".split(),
)
def test_full_licence_text_matches_only_its_own_family(model, name):
    path = Path("/usr/share/common-licenses", name)
    if not path.exists():
        pytest.skip("This system keeps no licence texts.")
    assert set(confirmed(model, path.read_text())) == {
        name.split("-")[0].replace("CC0", "public-domain")
    }


def reference_first_notice(model, text):
    """Return (family, probability, similarity) for the most likely family with a matching template, or None.

    This reference implementation sums feature weights and checks sliding windows one at a time.
    """

    def tokenize(phrase):
        return re.findall("[a-z]+|0", re.sub(r"v?[0-9][0-9.]*", " 0 ", phrase.lower()))

    def compute_similarity(phrase):
        template_bigrams = set(pairwise(tokenize(phrase)))
        max_similarity = 0
        keywords = {
            word.lower()
            for word in re.findall(r"\b[A-Z][A-Za-z]+|\bunder\b", f"x{phrase}")
        }
        hits = [
            position
            for position, bigram in enumerate(bigrams)
            if bigram in template_bigrams
        ]
        for start in hits:
            window_hits = [
                position
                for position in hits
                if start <= position < start + 1.5 * len(template_bigrams)
            ]
            if keywords - {"license", "version", "international"} <= set(
                words[start : window_hits[-1] + 2]
            ):
                max_similarity = max(
                    max_similarity,
                    len({bigrams[position] for position in window_hits})
                    / len(template_bigrams),
                )
        return max_similarity

    words = tokenize(text)
    bigrams = list(pairwise(words))
    features = set(
        np.concatenate(model.grams.each(pa.array([*words, *map(" ".join, bigrams)])))
    )
    odds = np.exp(
        model.intercepts + sum(model.weights[:, feature] for feature in features)
    )
    background_prob, *family_probs = odds / odds.sum()
    for prob, family in (
        sorted(zip(family_probs, TEMPLATES), reverse=True)
        if background_prob < 0.5
        else ()
    ):
        if (max_similarity := max(map(compute_similarity, TEMPLATES[family]))) >= 0.7:
            return family, pytest.approx(prob), max_similarity


def test_corrupted_notices_match_reference_scorer_and_template_check(model):
    rng = random.Random(1)
    phrases = [
        *HARD_NEGATIVES,
        *(phrase for templates in TEMPLATES.values() for phrase in templates),
    ]
    outcomes = set()
    for seed in range(300):
        words = f"{generate_text(seed, 3)} {' '.join(rng.sample(phrases, rng.randint(1, 2)))}".split()
        text = " ".join(word for word in words if rng.random() > 0.1)
        (notices,) = model.notices(pa.array([text]), 0.7)["notices"]
        first_notice = next(
            (notice[1:4] for notice in notices if notice.similarity >= 0.7), None
        )
        assert first_notice == reference_first_notice(model, text), text
        outcomes.add(first_notice and first_notice[0])
    assert outcomes == {None, *TEMPLATES}


def test_ties_resolve_to_first_family(spark):
    tied_model = licences.train(
        documents(spark, []),
        dict.fromkeys(["One", "Other"], ["shared by the rules of the house"]),
    )
    tied_model.weights[2], tied_model.intercepts[2] = (
        tied_model.weights[1],
        tied_model.intercepts[1],
    )
    assert confirmed(tied_model, "Shared by the rules of the house") == ["One"]


def test_background_sampling_includes_long_paragraphs(spark, model):
    docs = documents(spark, [f"{generate_text(1, 5000)} museum"])
    (features,) = licences._sample_background_features(
        docs, "text", licences.PARAGRAPH_BREAK, 10, model.grams
    )
    assert features == set(model.grams.numbers("museum"))


def test_edge_case_rows(spark, model):
    two_notices = "All rights reserved.\n\nReleased under the MIT License."
    docs = documents(
        spark,
        [
            None,
            "",
            "\n",
            two_notices,
            two_notices,
            f"{generate_text(1, 200_000)} Released under the BSD License",
        ],
    )
    rows = collect_sorted(
        licences.scan(
            docs.withColumns({"notices": lit(1), "family": lit("own")}), model
        )
    )
    assert [row["licences"] for row in rows] == [
        [],
        [],
        [],
        ["MIT", "proprietary"],
        ["MIT", "proprietary"],
        ["BSD"],
    ]
    assert [notice["paragraph"] for notice in rows[3]["notices"]] == [0, 2] and rows[0][
        "family"
    ] == "own"
    assert licences.scan(docs.limit(0), model).isEmpty()


def test_custom_templates_with_empty_corpus(spark):
    custom_model = licences.train(
        documents(spark, []), {"House": ["shared by the rules of the house"]}
    )
    assert confirmed(custom_model, "Shared by the rules of the House.") == [
        "House"
    ] and not confirmed(custom_model, "the rules")
