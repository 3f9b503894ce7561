"""Test the chosen-path similarity join against brute force. All texts outside the sample table are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from cohortmill.llm import candidates, jaccard, links, queries
from tests.llm.support import (
    DOCUMENT_TYPES,
    find_connected_components,
    documents,
    generate_text,
    table,
)
from tests.support.frames import assert_same_rows, create_dataframe


def reference_clusters(texts, threshold=0.8, width=5):
    tokenized = [(text or "").lower().split() for text in texts.values()]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]

    def is_similar(a, b):
        if not a or not b or min(len(a), len(b)) / max(len(a), len(b)) < threshold:
            return False
        return (overlap := len(a & b)) / (len(a) + len(b) - overlap) >= threshold

    return find_connected_components(
        list(texts), [[is_similar(a, b) for b in shingle_sets] for a in shingle_sets]
    )


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_sample_table_matches_brute_force(spark, sample_dir):
    expected = reference_clusters(
        {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}
    )
    assert sum(not kept for *_, kept in expected) > 50
    assert_same_rows(queries.find_similar_documents(spark, sample_dir), expected)


def test_clusters_chains_and_shared_passages_in_small_buckets_and_blocks(
    spark, no_broadcast
):
    cluster = [
        apply_random_edits(generate_text(1, 150), seed, 1 + seed % 3)
        for seed in range(120)
    ]
    chain = [
        " ".join(generate_text(2, 700).split()[start : start + 100])
        for start in range(0, 600, 10)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 60)} {generate_text(100 + seed, 60)}" for seed in range(100)
    ]
    texts = [
        *chain[::-1],
        *cluster,
        *cluster[:9] * 3,
        *shared_prefix_texts,
        *(f"{text} more" for text in shared_prefix_texts[:20]),
    ]
    joined_df = jaccard.similarity_join(
        documents(spark, texts), bucket_size=16, block_size=25
    )
    assert_same_rows(joined_df, reference_clusters(dict(enumerate(texts))))


def test_tight_cluster_links_are_counted_without_any_pairwise_comparisons(
    spark, monkeypatch
):
    row_counts, original_compare = [], links._compare
    monkeypatch.setattr(
        links,
        "_compare",
        lambda df, comparison: row_counts.append(df.count())
        or original_compare(df, comparison),
    )
    texts = [apply_random_edits(generate_text(1, 400), seed, 1) for seed in range(1500)]
    texts += [
        " ".join(
            [
                *generate_text(1, 400).split()[start : start + 20],
                generate_text(start, 9),
            ]
        )
        for start in range(2, 380, 8)
    ]
    joined_df = jaccard.similarity_join(documents(spark, texts), block_size=100)
    assert_same_rows(
        joined_df,
        [
            (n, 1499, 0, n == 0) if n < 1500 else (n, 0, n, True)
            for n in range(len(texts))
        ],
    )
    assert sum(row_counts) == 0


def filled(template, replacements):
    words = template.split()
    for position, value in replacements.items():
        words[position] = value
    return " ".join(words)


@pytest.fixture
def shipped(monkeypatch):
    """Record the input row count and payload bytes of each dense-cluster comparison."""
    sizes, original_compare = [], links._compare

    def compare_spy(df, comparison):
        if "core" in df.columns:
            sizes.append(tuple(df.agg(count("*"), F.sum("bytes")).first()))
        return original_compare(df, comparison)

    monkeypatch.setattr(links, "_compare", compare_spy)
    return sizes


def test_loose_cluster_delta_payload_scales_linearly_with_cluster_size(spark, shipped):
    texts = [apply_random_edits(generate_text(1, 200), seed, 3) for seed in range(800)]
    jaccard.similarity_join(documents(spark, texts[:200]), block_size=32)
    joined_df = jaccard.similarity_join(documents(spark, texts), block_size=32)
    assert_same_rows(joined_df, reference_clusters(dict(enumerate(texts))))
    (_, subset_bytes), (_, full_bytes) = shipped
    assert full_bytes <= 5 * subset_bytes and full_bytes < sum(map(len, texts))


def test_documents_filling_same_template_slots_are_grouped_for_comparison(
    spark, shipped
):
    template = generate_text(1, 200)
    # Documents with the same layout link directly, only through the last text, or not at all, respectively.
    layouts = [(20, 60), (10, 40, 70, 100, 130), (25, 55, 85, 115, 145, 175)]
    texts = [
        filled(template, dict.fromkeys(slots, f"value{n}"))
        for n in range(100)
        for slots in layouts
    ]
    texts.append(
        " ".join(
            word
            for position, word in enumerate(template.split())
            if position not in layouts[1]
        )
    )
    expected = reference_clusters(dict(enumerate(texts)), threshold=0.78)
    assert [row[1:3] for row in expected[3:6]] == [(99, 0), (1, 1), (0, 5)]
    assert_same_rows(
        jaccard.similarity_join(documents(spark, texts), threshold=0.78, block_size=32),
        expected,
    )
    assert shipped[0][0] <= 8


def test_rare_shared_additions_determine_links_within_cluster(spark, monkeypatch):
    monkeypatch.setattr(links, "_BLOCK_BYTES", 4000)
    template = generate_text(1, 120)
    rng = random.Random(0)
    texts = [
        filled(
            template, {slot: f"value{rng.randrange(3)}" for slot in range(9, 120, 20)}
        )
        for _ in range(200)
    ]
    texts += [
        f"{template} {generate_text(seed // 2, 40)} end{seed}" for seed in range(20, 40)
    ]
    texts += [f"{template} {generate_text(seed, seed)}" for seed in range(27, 33)] + [
        template
    ]
    joined_df = jaccard.similarity_join(documents(spark, texts), block_size=8)
    assert_same_rows(joined_df, reference_clusters(dict(enumerate(texts))))


def test_edge_case_rows(spark):
    long_text = generate_text(4, 200_000)
    eight_words = "a b c d e f g h"
    texts = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE\xa0",
        "one two",
        "?!",
        "?!",
        eight_words,
        f"{eight_words} i",
        f"{eight_words} x y",
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                long_text,
                apply_random_edits(long_text, 1, 100),
                f"{long_text[:9000]} {generate_text(5, 200_000)}",
            ],
            -3,
        )
    )
    df = create_dataframe(
        spark, DOCUMENT_TYPES, [*texts.items(), (1, "one"), (None, "one")]
    )
    name_collision_df = df.withColumns(
        dict.fromkeys(["id", "payload", "kept", "_word", "_spare"], lit("own"))
    )
    expected = reference_clusters(texts)
    assert (7, 1, 6, False) in expected, "A similarity of exactly 4/5 is a link."
    assert_same_rows(jaccard.similarity_join(name_collision_df), expected)
    retained_ids = [doc_id for doc_id, *_, kept in expected if kept]
    expected_df = name_collision_df.filter(
        col("doc_id").isin(retained_ids) | isnull("doc_id")
    )
    assert_same_rows(jaccard.deduplicate(name_collision_df), expected_df)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_inputs_produce_no_links(spark, texts):
    assert_same_rows(
        jaccard.similarity_join(documents(spark, texts)),
        [(n, 0, n, True) for n in range(len(texts))],
    )


def test_search_repeats_until_pairs_at_threshold_reach_target_recall(
    spark, monkeypatch
):
    search_calls = []
    original_search = candidates.search
    monkeypatch.setattr(
        candidates,
        "search",
        lambda *args: search_calls.append(1) or original_search(*args),
    )
    monkeypatch.setattr(jaccard, "_EXPECTED_DEPTH", 1)
    common_words = [f"common{n}" for n in range(12)]
    pairs = [
        [*common_words, *(f"own{pair_id}-{n}" for n in range(38))]
        for pair_id in range(400)
    ]
    texts = [" ".join(words[:size]) for words in pairs for size in (40, 50)]
    joined_df = jaccard.similarity_join(
        documents(spark, texts), width=1, recall=0.95, bucket_size=32
    )
    assert (
        joined_df.filter("NOT kept").count() >= 0.95 * len(pairs)
        and len(search_calls) > 1
    )


def test_rejects_unreachable_recall(spark):
    with pytest.raises(ValueError, match="cannot give recall"):
        jaccard.similarity_join(documents(spark, []), threshold=0.01)
