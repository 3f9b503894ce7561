"""Tests for URL rules, and for the character n-gram models against a Witten-Bell reference. All URLs are synthetic."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cohortmill.llm import queries, urls
from tests.llm.support import collect_sorted, get_executed_plan, generate_text, table
from tests.support.frames import assert_same_rows, create_dataframe, records

TOKENS_BY_VERDICT = {
    "allow": ("wiki", "news", "docs", "lib"),
    "block": ("bet", "win", "777", "x-"),
}


def pages(spark, page_urls):
    return create_dataframe(
        spark, {"page_id": "bigint", "url": "string"}, enumerate(page_urls)
    )


def generate_labeled_urls(seeds):
    return [
        (f"https://{generate_text(seed, 1, tokens)}.test/{seed}", verdict)
        for verdict, tokens in TOKENS_BY_VERDICT.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def examples(spark):
    return create_dataframe(
        spark,
        {"url": "string", "verdict": "string"},
        [*generate_labeled_urls(range(150)) * 2, ("unlabelled", None)],
    )


@pytest.fixture(scope="module")
def model(examples):
    return urls.train(examples, order=3)


def log_likelihood(url, corpus, order=3):
    def get_transitions(text):
        padded = "\x02" * order + text + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, char in (
        transition for text in corpus for transition in get_transitions(text)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][char] += 1
    total = 0
    for context, char in get_transitions(url):
        probability = 1 / 256
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order, -1, -1))
        ):
            probability = (counts[char] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / (len(url) + 1)


def test_apply_rules_parses_host_and_path_and_picks_longest_match(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?to=://org/fr/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/#x": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "://net/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://example.net:80/en/": ("example.net:80", "/en/", None, None),
        "http://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "http://planet/": ("planet", "/", None, None),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = urls.apply_rules(pages(spark, cases), queries.URL_RULES).drop("page_id")
    assert_same_rows(result_df, [(url, *expected) for url, expected in cases.items()])


@pytest.mark.parametrize("broadcast_grams", [500_000, 50])
def test_scores_match_reference_scorer(
    spark, examples, model, no_broadcast, broadcast_grams
):
    training_rows = records(examples.where("pmod(xxhash64(url), 5) != 0").distinct())
    allowed_urls, blocked_urls = (
        [row["url"] for row in training_rows if row["verdict"] == verdict]
        for verdict in TOKENS_BY_VERDICT
    )
    eval_urls = [
        "https://newswiki.test/1",
        "https://777bet.test/",
        "",
        None,
        "語😀\n😀",
        "docs" * 20_000 + "bet" * 9,
    ]
    scored_df = urls.score(
        pages(spark, eval_urls * 2), model, broadcast_grams=broadcast_grams
    )
    expected = [
        log_likelihood(url or "", allowed_urls)
        - log_likelihood(url or "", blocked_urls)
        for url in eval_urls
    ]
    assert [
        row["score"] for row in collect_sorted(scored_df, "page_id")
    ] == pytest.approx(expected * 2, abs=1e-8)


def test_model_classifies_held_out_urls_and_rules_take_precedence(spark, model):
    held_out = generate_labeled_urls(range(1000, 1100))
    pages_df = pages(spark, ["https://777bet.org/", *(url for url, _ in held_out)])
    conflicting_df = pages_df.withColumns(
        dict.fromkeys(["host", "score", "verdict", "gram", "_spare"], lit("own"))
    )
    rule_row, *model_rows = collect_sorted(
        urls.classify(conflicting_df, [urls.Rule("allow", "org")], model), "page_id"
    )
    assert (rule_row["verdict"], rule_row["gram"], rule_row["_spare"]) == (
        "allow",
        "own",
        "own",
    ) and rule_row["acceptance"] < 0.5
    assert (
        np.mean(
            [
                row["verdict"] == verdict
                for row, (_, verdict) in zip(model_rows, held_out)
            ]
        )
        >= 0.98
    )
    assert (
        np.mean(
            [
                (row["acceptance"] - (verdict == "allow")) ** 2
                for row, (_, verdict) in zip(model_rows, held_out)
            ]
        )
        < 0.02
    )


def test_classifies_sample_table_without_python_udfs(spark, sample_dir, monkeypatch):
    plans, original_materialize = [], urls.materialize
    monkeypatch.setattr(
        urls,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    classified_df = queries.classify_urls(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop|Cartesian",
        " ".join([*plans, get_executed_plan(classified_df)]),
    )
    rows = records(classified_df)
    assert len(rows) == len(table(sample_dir, "pages"))
    assert {row["verdict"] for row in rows if not row["rule"]} == {"allow", "block"}
    assert (
        np.mean(
            [
                (row["acceptance"] >= 0.5) == (row["verdict"] == "allow")
                for row in rows
                if row["rule"]
            ]
        )
        >= 0.9
    )


def test_allows_all_urls_without_training_examples(spark):
    classified_df = urls.classify(pages(spark, ["http://a.test/", None]), [])
    assert_same_rows(
        classified_df.select("verdict", "score", "acceptance"),
        [("allow", 0.0, 0.5)] * 2,
    )
    assert urls.classify(pages(spark, []), queries.URL_RULES).isEmpty()


def test_preserves_columns_with_special_names_under_url_skew(spark, no_broadcast):
    column_names = ["_salt", "_spare", "a.b", "back`tick"]
    pages_df = spark.range(3000).select(
        lit("http://x.net/").alias("url"), *(lit(n).alias(n) for n in column_names)
    )
    classified_df = urls.classify(pages_df, queries.URL_RULES).drop(
        "url", "host", "path", "score", "acceptance"
    )
    assert_same_rows(classified_df, [(*column_names, "net/", urls.BLOCK)] * 3000)


def test_rule_order_breaks_length_ties(spark):
    rules = [urls.Rule(urls.ALLOW, "a.test", "/"), urls.Rule(urls.BLOCK, "test", "/x/")]
    for ordered_rules in (rules, rules[::-1]):
        assert (
            urls.apply_rules(pages(spark, ["https://a.test/x/"]), ordered_rules)
            .first()
            .verdict
            == ordered_rules[0].verdict
        )
