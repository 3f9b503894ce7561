"""Test the spill-tree forest against brute-force all-pairs comparison on synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cohortmill.llm import embeddings, queries
from tests.llm.support import find_connected_components, collect_sorted, table
from tests.support.frames import assert_same_rows


def make_embeddings_df(spark, vectors, ids=None, element_type=pa.float32()):
    columns = pa.array(ids or range(len(vectors)), pa.int64()), pa.array(
        list(vectors), pa.list_(element_type)
    )
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def rotate_vectors(matrix, cosine, rng):
    noise = rng.standard_normal(matrix.shape)
    orthogonal = units(noise - (noise * matrix).sum(axis=-1, keepdims=True) * matrix)
    return cosine * matrix + np.sqrt(1 - cosine**2) * orthogonal


def reference_clusters(matrix, ids=None):
    normalized = units(np.array(matrix, np.float64))
    return find_connected_components(
        ids or list(range(len(matrix))), normalized @ normalized.T >= 0.9
    )


def test_sample_table_matches_brute_force(spark, large_dir):
    rows = table(large_dir, "embeddings")
    expected = reference_clusters(
        [row["embedding"] for row in rows], [row["vec_id"] for row in rows]
    )
    assert_same_rows(queries.similar_embeddings(spark, large_dir), expected)


def test_finds_near_duplicates_injected_into_sample_table(spark, large_dir, tmp_path):
    base = units(np.array([row["embedding"] for row in table(large_dir, "embeddings")]))
    matrix = np.vstack(
        [base, rotate_vectors(base[:300], 0.95, np.random.default_rng(0)), base[:20]]
    ).astype("f4")
    make_embeddings_df(spark, matrix).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_same_rows(
        queries.similar_embeddings(spark, str(tmp_path)), reference_clusters(matrix)
    )


def test_deep_trees_find_pairs_just_above_threshold_and_none_just_below(spark):
    rng = np.random.default_rng(1)
    base = units(rng.standard_normal((2000, 48)))
    matrix = np.vstack(
        [
            base,
            rotate_vectors(base[:1000], 0.901, rng),
            rotate_vectors(base[1000:], 0.89999, rng),
        ]
    ).astype("f4")
    result_df = embeddings.near_duplicates(
        make_embeddings_df(spark, matrix), leaf_size=40
    )
    actual = [row["n_links"] for row in collect_sorted(result_df, "vec_id")]
    expected = np.array([n_links for _, n_links, *_ in reference_clusters(matrix)])
    assert (
        expected.sum() == 2000
        and (actual <= expected).all()
        and sum(actual) >= 0.98 * expected.sum()
    )


def test_defaults_find_pairs_just_above_threshold_in_loose_cluster(spark):
    rng = np.random.default_rng(4)
    n_pairs, cluster_cosine = 3000, 0.75
    base = units(rng.standard_normal((n_pairs, 63)))
    offsets = np.vstack(
        [
            base,
            rotate_vectors(base, (0.901 - cluster_cosine) / (1 - cluster_cosine), rng),
        ]
    )
    cluster = np.column_stack(
        [
            np.full(2 * n_pairs, np.sqrt(cluster_cosine)),
            np.sqrt(1 - cluster_cosine) * offsets,
        ]
    )
    matrix = np.vstack([cluster, rng.standard_normal((4 * n_pairs, 64))]).astype("f4")
    actual = np.array(
        [
            row["n_links"]
            for row in collect_sorted(
                embeddings.near_duplicates(make_embeddings_df(spark, matrix)), "vec_id"
            )
        ]
    )
    expected = np.array(
        [n_links for _, n_links, *_ in reference_clusters(matrix[: len(cluster)])]
    )
    assert (actual[: len(cluster)] <= expected).all() and not actual[
        len(cluster) :
    ].any()
    assert actual.sum() >= 0.995 * expected.sum()


def test_estimates_recall_of_small_forest_against_brute_force(spark):
    rng = np.random.default_rng(3)
    base = units(rng.standard_normal((500, 48)))
    df = make_embeddings_df(
        spark,
        [*np.vstack([base, rotate_vectors(base, 0.901, rng)]).tolist(), None, [1.0]],
    )
    result_df = embeddings.near_duplicates(df, recall=0.5, leaf_size=40)
    recall = result_df.filter("NOT kept").count() / len(base)
    assert 0.5 < recall < 0.95 and embeddings.estimate_recall(df, result_df) == recall
    assert embeddings.estimate_recall(df, result_df, max_probes=300) == pytest.approx(
        recall, abs=0.1
    )


def test_dense_cluster_with_border_points_and_chain_in_small_blocks(
    spark, no_broadcast
):
    rng = np.random.default_rng(2)
    centre, *chain = units(rng.standard_normal((2, 32)))
    for _ in range(80):
        chain.append(rotate_vectors(chain[-1], 0.97, rng))
    cluster = rotate_vectors(
        np.tile(centre, (300, 1)), rng.uniform(0.93, 1, (300, 1)), rng
    )
    matrix = np.vstack(
        [rng.standard_normal((400, 32)), chain, cluster * 7, cluster[:5], cluster[:5]]
    ).astype("f4")
    result_df = embeddings.near_duplicates(
        make_embeddings_df(spark, matrix), recall=0.9999, leaf_size=64, block_size=50
    )
    assert_same_rows(result_df, reference_clusters(matrix))


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid_vectors = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0],
        [1.0, 1.0],
        [-1.0, -1.0],
        [1.0, 1.0, 0.0],
    ]
    df = make_embeddings_df(
        spark,
        [*valid_vectors, *invalid_vectors, [1.0, 1.0], [1.0, 1.0]],
        [*range(-1, 17), 1, None],
        pa.float64(),
    )
    name_collision_df = df.withColumns(
        dict.fromkeys(["id", "payload", "n_links"], lit("own"))
    )
    expected = [
        (n, 3, -1, n == -1) if n < 3 else (n, 0, n, True) for n in range(-1, 17)
    ]
    assert_same_rows(embeddings.near_duplicates(name_collision_df), expected)


def test_empty_table(spark):
    assert embeddings.near_duplicates(make_embeddings_df(spark, [])).isEmpty()
