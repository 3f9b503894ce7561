"""Shared test helpers: synthetic corpora and brute-force reference implementations."""

import random

import numpy as np
import pyarrow.parquet as pq

from tests.support.frames import create_dataframe, records

DOCUMENT_TYPES = {"doc_id": "bigint", "text": "string"}


def documents(spark, texts):
    return create_dataframe(spark, DOCUMENT_TYPES, enumerate(texts))


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted(df, key="doc_id"):
    return sorted(records(df), key=lambda row: row[key])


def generate_text(
    seed, num_words, syllables=("ka", "lo", "mi", "ren", "tu", "ves", "zo", "pha")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def find_connected_components(ids, adjacency):
    """Return (ID, degree, lowest reachable ID, is lowest) for each node of a symmetric adjacency matrix."""
    adjacency = np.array(adjacency) & ~np.eye(len(ids), dtype=bool)
    labels, previous_labels = np.array(ids), None
    while not np.array_equal(labels, previous_labels):
        previous_labels, labels = labels, np.array(
            [labels[row].min(initial=label) for label, row in zip(labels, adjacency)]
        )
    return [
        (node_id, int(row.sum()), int(label), node_id == label)
        for node_id, row, label in zip(ids, adjacency, labels)
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
