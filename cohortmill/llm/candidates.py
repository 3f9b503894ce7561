"""Candidate generation for similarity search by recursively splitting items into smaller buckets.

Items have an ``id`` and a ``payload``. A ``Splitter`` defines how a bucket is split, and small buckets are
searched by brute force. Splitting is ineffective when most members of a bucket are similar, so those
similar to the bucket's *pivot* are extracted as one cluster and only the rest continue to the next iteration.

The output is *stars* rather than pairs: rows of ``id`` and ``leader``, where any two items with the same
leader are candidates. A thousand near-duplicates therefore produce a thousand rows instead of half a million.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    pmod,
    sort_array,
    xxhash64,
)

from cohortmill.llm.selection import prefilter_by_keys
from cohortmill.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    materialize_summary,
    iter_key_runs,
)
from cohortmill.operators.joins import lookup
from cohortmill.operators.rows import union_all
from cohortmill.schema import to_ddl
from cohortmill.sources.scratch import materialize


class Splitter(Protocol):
    """A strategy for splitting buckets so that similar items tend to share a child bucket."""

    bucket_size: int
    sample_size: int

    def plan(self, bucket: int, size: int, sample: pa.Array) -> bytes:
        """Build the serialized plan that ``split`` needs for a bucket from a sample of its payloads."""

    def split(self, members: DataFrame) -> DataFrame:
        """Emit one row per member and assigned child bucket, replacing ``bucket`` and dropping ``plan``."""

    def resemblances(self, payloads: pa.Array) -> np.ndarray:
        """Return a square boolean matrix marking the pairs that may be similar."""

    def distances(self, pivot: bytes, payloads: pa.Array) -> np.ndarray:
        """Return each payload's distance from ``pivot``, in a metric where similar items are at most 1 apart."""


@dataclass(frozen=True)
class Candidates:
    """The candidate ``stars``, with ``depths`` giving an upper bound on the split depth of each run.

    ``settled`` holds the final bucket assignments of the members, without their payloads.
    """

    stars: DataFrame
    depths: Counter[int]
    settled: DataFrame


def search(items: DataFrame, members: DataFrame, splitter: Splitter) -> Candidates:
    """Find similarity candidates among the materialized ``items``.

    ``members`` (``run``, ``bucket``, ``id``, ``payload``) gives the initial bucket assignments. No task loads
    a large bucket into memory: it is counted by partial aggregation, planned from a sample and split row by row.
    Any other columns of ``members`` are splitter-specific and are passed through.
    """
    leaf_members = []
    clustered_members = []
    stars = []
    depths = Counter()
    while True:
        bucket_sizes = members.groupBy("bucket").agg(
            count("*").alias("size"), F.min("id").alias("leader")
        )
        large_buckets = materialize_summary(
            bucket_sizes.filter(col("size") > splitter.bucket_size)
        )
        leaf_members.append(
            lookup(members.drop("payload"), large_buckets, ["bucket"], how="anti")
        )
        if large_buckets.isEmpty():
            break
        plans = materialize_summary(
            _plan_splits(
                lookup(members, large_buckets, ["bucket"], how="inner"), splitter
            )
        )
        split_runs, n_pivots = plans.agg(
            expr("collect_set(if(pivot IS NULL, run, NULL))"), count("pivot")
        ).first()
        depths.update(split_runs)
        split_plans = plans.filter("pivot IS NULL").select("bucket", "plan")
        children = splitter.split(lookup(members, split_plans, ["bucket"], how="inner"))
        if n_pivots:
            pivots = plans.filter("pivot IS NOT NULL").select(
                "bucket", "leader", "pivot"
            )
            distances = materialize(
                _add_pivot_distance(
                    lookup(members, pivots, ["bucket"], how="inner"), splitter
                )
            )
            # By the triangle inequality, any item similar to an extracted member is within distance 2 of the pivot.
            stars.append(distances.filter("distance <= 2").select("id", "leader"))
            clustered_members.append(
                distances.filter("distance <= 1").select(leaf_members[0].columns)
            )
            children = children.unionByName(
                distances.filter("distance > 1").drop("leader", "distance")
            )
        # Sort by id so that copies of a payload across buckets are adjacent and compress to about the size of one.
        members = materialize(children.sortWithinPartitions("id"))
    all_stars = union_all(
        [_brute_force_search(items, union_all(leaf_members), splitter), *stars]
    )
    return Candidates(all_stars, depths, union_all([*leaf_members, *clustered_members]))


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric boolean adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    for root in np.flatnonzero(unvisited).tolist():
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _plan_splits(members: DataFrame, splitter: Splitter) -> DataFrame:
    def plan_bucket(sample: pa.RecordBatch) -> Columns:
        run, bucket, leader, size = (
            sample[name][0].as_py() for name in ("run", "bucket", "leader", "size")
        )
        payloads = sample["payload"]
        plan = None
        pivot = None
        if (is_similar := splitter.resemblances(payloads)).mean() > 0.5:
            pivot = payloads[int(is_similar.sum(axis=1).argmax())].as_py()
        else:
            plan = splitter.plan(bucket, size, payloads)
        return {
            "run": [run],
            "bucket": [bucket],
            "leader": [leader],
            "plan": [plan],
            "pivot": [pivot],
        }

    is_sampled = pmod(xxhash64("bucket", "id"), col("size")) < splitter.sample_size
    sample = members.filter(is_sampled | (col("id") == col("leader")))
    return map_groups(
        sample,
        ["bucket"],
        "run int, bucket bigint, leader bigint, plan binary, pivot binary",
        plan_bucket,
    )


def _add_pivot_distance(members: DataFrame, splitter: Splitter) -> DataFrame:
    """Replace the ``pivot`` column with each member's ``distance`` from the pivot."""
    column_types = dict(members.drop("pivot").dtypes)

    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, rows in iter_key_runs(batches, ["bucket"]):
            passthrough = {name: rows[name] for name in column_types}
            yield {
                **passthrough,
                "distance": splitter.distances(
                    rows["pivot"][0].as_py(), rows["payload"]
                ),
            }

    schema = to_ddl(column_types | {"distance": "double"})
    return map_batches(
        members.sortWithinPartitions("bucket"), schema, add_distances
    ).sortWithinPartitions("id")


def _brute_force_search(
    items: DataFrame, members: DataFrame, splitter: Splitter
) -> DataFrame:
    """Return a star per connected component of similar items in each small bucket, skipping duplicate buckets."""

    def find_stars(bucket: pa.RecordBatch) -> Columns:
        ids = bucket["id"].to_numpy()
        is_similar = splitter.resemblances(bucket["payload"])
        has_neighbor = is_similar.sum(axis=1) > is_similar.diagonal()
        return {
            "id": ids[has_neighbor],
            "leader": ids[label_components(is_similar)[has_neighbor]],
        }

    buckets = (
        members.groupBy("bucket")
        .agg(sort_array(collect_set("id")).alias("ids"))
        .filter("size(ids) > 1")
    )
    distinct_buckets = buckets.groupBy("ids").agg(F.min("bucket").alias("bucket"))
    assignments = materialize(
        distinct_buckets.select("bucket", explode("ids").alias("id"))
    )
    joined = assignments.join(
        prefilter_by_keys(items.select("id", "payload"), assignments, "id").hint(
            "merge"
        ),
        "id",
    )
    return map_groups(joined, ["bucket"], "id bigint, leader bigint", find_stars)
