"""Test PII detection against reference regexes and injected spans. All names, numbers and keys here are synthetic."""

import random
import re
import time
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cohortmill.llm import pii, queries
from tests.llm.support import (
    documents,
    collect_sorted,
    get_executed_plan,
    generate_text,
    table,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a@b.c",
    "@",
    ".",
    "-",
    "_",
    " ",
    "+",
    "(",
    "x",
    "😀",
    "\n",
    "0",
    "255",
    "256",
    "1.2",
    "4111 1111",
    "٣",
]


def passes(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if passes(kind, match[0])),
        key=lambda span: span[1],
    )


def spans_of(row):
    return [(span["kind"], span["start"], span["end"]) for span in row["spans"]]


def planted(seed):
    """Return a synthetic text containing one PII value or hard negative, along with its expected spans."""
    rng = random.Random(seed)

    def generate_digits(n):
        return "".join(rng.choices("1234567", k=n))

    def generate_name():
        return generate_text(rng.random(), 1).title()

    known_name = f"{rng.choice(['Mary', 'Pierre', 'Sabine', 'Carlos'])} {rng.choice(['Smith', 'Dubois', generate_name()])}"
    hex_string = f"a1{rng.getrandbits(152):038x}"
    kind, context, value = rng.choice(
        [
            (
                "name",
                rng.choice(
                    ["my name is", "said Dr.", "countersigned by", "countersigned by"]
                ),
                known_name,
            ),
            ("name", "my name is", f"{generate_name()} {generate_name()}"),
            (
                "address",
                rng.choice(["she lives at", "send it to"]),
                f"{generate_digits(3)} {generate_name()} Street",
            ),
            (
                "local_phone",
                rng.choice(["please call", "reach me on"]),
                f"({generate_digits(3)}) {generate_digits(3)}-{generate_digits(4)}",
            ),
            (
                "id_number",
                rng.choice(["her ssn is", "filed as"]),
                f"1{generate_digits(2)}-{generate_digits(2)}-{generate_digits(4)}",
            ),
            (
                "birth_date",
                "was born on",
                f"19{generate_digits(2)}-0{generate_digits(1)}-1{generate_digits(1)}",
            ),
            ("secret", rng.choice(["token =", "password:"]), hex_string),
            (None, "studied at the", f"{generate_name()} University"),
            (None, "a trip to", f"{generate_name()} {generate_name()}"),
            (None, "see commit", hex_string),
            (None, "your order", generate_digits(10)),
            (
                None,
                "was published on",
                f"20{generate_digits(2)}-0{generate_digits(1)}-1{generate_digits(1)}",
            ),
        ]
    )
    prefix = f"{generate_text(seed, 8)} {context} "
    return f"{prefix}{value} {generate_text(-seed, 8)}", (
        [(kind, len(prefix), len(prefix + value))] if kind else []
    )


@pytest.fixture(scope="module")
def model(spark):
    return pii.train(documents(spark, [planted(seed)[0] for seed in range(1500)]))


def test_sample_documents_yield_exactly_base_spans_and_secrets(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}
    result_df = queries.detect_pii(spark, sample_dir)
    for row in collect_sorted(result_df):
        base_spans = reference_spans(text := texts[row["doc_id"]])
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        ]
        assert (
            row["base_sha256"]
            == sha256(
                ",".join("%s:%d:%d" % span for span in base_spans).encode()
            ).hexdigest()
        )
        secret_spans = [
            ("secret", *match.span(1))
            for match in re.finditer(r'(?i)token = "([0-9a-f]{40})"', text)
        ]
        assert row["spans"] == ",".join(
            "%s:%d:%d" % span
            for span in sorted(base_spans + secret_spans, key=lambda span: span[1])
        )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_base_spans_match_reference_patterns_on_random_text(spark, model):
    rng = random.Random(2)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(5000)]
    texts += [
        "a@b.c_d@e.f",
        "0000000000001.2.3.4",
        "9" * 30 + ".1.1.1",
        "1.2.3.999.5.6.7",
        "+4222222222222",
    ]
    kind_counts = Counter()
    for text, row in zip(
        texts, collect_sorted(pii.find(documents(spark, texts), model)), strict=True
    ):
        assert [
            span for span in spans_of(row) if span[0] in REFERENCE_PATTERNS
        ] == reference_spans(text), text
        kind_counts.update(kind for kind, *_ in reference_spans(text))
    assert min(kind_counts[kind] for kind in REFERENCE_PATTERNS) >= 3


def test_detects_held_out_spans_and_ignores_hard_negatives(spark, model):
    texts, expected = zip(*map(planted, range(5000, 5600)))
    actual = map(spans_of, collect_sorted(pii.find(documents(spark, texts), model)))
    assert (
        np.mean(
            [
                spans == expected_spans
                for spans, expected_spans in zip(actual, expected, strict=True)
            ]
        )
        >= 0.97
    )


def test_classifier_generalizes_beyond_labeling_functions(spark, model):
    texts = [
        "it was countersigned by Quorvin Zathmere today",
        "it was a trip to Quorvin Zathmere today",
    ]
    assert list(
        map(spans_of, collect_sorted(pii.find(documents(spark, texts), model)))
    ) == [[("name", 24, 40)], []]


def simulate_labeler_votes(vote_probs):
    """Simulate labeler votes on candidates with a 30% positive rate and count each vote pattern.

    ``vote_probs`` holds each labeler's vote distributions for negative and positive candidates, in that order.
    """
    rng = np.random.default_rng(3)
    labels = rng.random(50_000) < 0.3
    votes = [
        np.where(
            labels,
            *(
                rng.choice(list(pii.VOTES), len(labels), p=p)
                for p in labeler_probs[::-1]
            ),
        )
        for labeler_probs in vote_probs
    ]
    return Counter(map("".join, zip(*votes)))


def test_estimates_labeler_reliability_without_labels():
    accurate_labelers = [
        ([0.5, 0.48, 0.02], [0.02, 0.08, 0.9]),
        ([0.6, 0.35, 0.05], [0.05, 0.15, 0.8]),
    ]
    weak_labeler = ([0.4, 0.4, 0.2], [0.1, 0.2, 0.7])
    random_labeler = ([0.3, 0.4, 0.3],) * 2
    estimate = pii.estimate_reliability(
        simulate_labeler_votes([*accurate_labelers, weak_labeler]), trust=0
    )
    assert estimate.share == pytest.approx(0.3, abs=0.02) and np.allclose(
        estimate.votes, [*accurate_labelers, weak_labeler], atol=0.03
    )
    accurate_posterior, random_posterior = pii.estimate_reliability(
        simulate_labeler_votes([*accurate_labelers, random_labeler])
    ).posterior(["+00", "00+"])
    assert accurate_posterior > 0.5 > random_posterior


def test_edge_case_rows(spark, model):
    docs = documents(spark, [None, "", "😀 a@b.c", "😀 a@b.c", "1.2.3.4@b.c"])
    docs = docs.withColumns(
        dict.fromkeys(["spans", "kind", "features", "_spare"], lit("own"))
    )
    result_df = pii.find(docs, model)
    expected = [
        [],
        [],
        [("email", 2, 7)],
        [("email", 2, 7)],
        [("email", 0, 11), ("ip", 0, 7)],
    ]
    assert list(
        map(spans_of, collect_sorted(result_df))
    ) == expected and "Exchange" not in get_executed_plan(result_df)
    redacted_df = pii.redact(docs, pii.train(docs))
    assert [row["text"] for row in collect_sorted(redacted_df)] == [
        None,
        "",
        "😀 [EMAIL]",
        "😀 [EMAIL]",
        "[EMAIL]",
    ]
    assert (
        redacted_df.dtypes == docs.dtypes
        and redacted_df.where("spans = 'own' AND _spare = 'own'").count() == 5
    )


def test_redaction_preserves_non_pii_characters(spark, model):
    text = "﻿é😀 my name is Mary Smith,﻿ +1 (212) 555-0117 a@b.c﻿ 10.0.0.1"
    (row,) = collect_sorted(pii.redact(documents(spark, [text]), model))
    assert row["text"] == "﻿é😀 my name is [NAME],﻿ [PHONE] [EMAIL]﻿ [IP]"


def test_very_long_texts_and_character_runs_take_near_linear_time(spark, model):
    texts = [
        "é a@b.c " * 50_000,
        "a" * 500_000 + " @1",
        "1" * 500_000,
        "1 " * 250_000,
        "a@" + "b." * 250_000 + "c",
    ]
    start_time = time.monotonic()
    rows = collect_sorted(pii.find(documents(spark, texts), model))
    assert [len(row["spans"]) for row in rows] == [50_000, 0, 0, 0, 1]
    assert (
        spans_of(rows[0])[-1] == ("email", 399_994, 399_999)
        and time.monotonic() - start_time < 60
    )


def test_empty_tables(spark, model):
    empty_model = pii.train(documents(spark, []))
    (row,) = collect_sorted(
        pii.find(documents(spark, ["my name is Mary Smith, a@b.c"]), empty_model)
    )
    assert (
        spans_of(row) == [("email", 23, 28)]
        and pii.find(documents(spark, []), model).isEmpty()
    )
