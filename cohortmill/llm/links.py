"""Verify candidates and compute exact link counts and clusters without materializing a row per pair.

A *group* is a connected component of the candidate graph. A small group is compared in a single task. A large
group is hash-partitioned into blocks, and each task compares the candidates of a block pair, so every pair of
items is counted exactly once. Members so close to their group's centre that any two of them must be linked form
its *core*. Links within the core are counted arithmetically, without pairwise comparison, so a tight group takes
linear time even if it holds a third of all rows.

A member is replicated once per block it is compared with. A large group therefore gets only enough blocks to keep
every task busy (Okcan and Riedewald, 2011), unless those blocks would exceed a task's memory.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import combinations_with_replacement, product
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, first, greatest, least, lit

from cohortmill.llm.tasks import Columns, map_groups, materialize_summary
from cohortmill.operators.components import connected_components, with_component_totals
from cohortmill.operators.joins import join_many_to_many, lookup
from cohortmill.session import get_shuffle_partitions
from cohortmill.sources.scratch import materialize

# Maximum bytes unpacked at once, maximum bytes per block of a large group, and per-row overhead beyond the payload.
_MAX_UNSPLIT_BYTES = 2 << 20
_BLOCK_BYTES = 8 << 20
_ROW_BYTES = 64

# Block pairs are hashed to tasks, so the load is only balanced if each task gets several.
_BLOCK_PAIRS_PER_TASK = 2

# The centre only affects how many comparisons are skipped, so a small sample is enough to estimate it.
_CENTRE_SAMPLE_SIZE = 16


class Comparison(Protocol):
    """An exact, thresholded similarity, computed in batches of ``block_size`` by ``block_size`` payloads."""

    block_size: int

    def links(self, payloads: pa.Array, others: pa.Array | None = None) -> np.ndarray:
        """Return a boolean matrix of the pairs that meet the threshold. It is square if ``others`` is omitted."""


class SimilarityMeasure(Comparison, Protocol):
    """A comparison with an optimised verification path for large groups."""

    def verify_crowds(self, star_edges: DataFrame, members: DataFrame) -> DataFrame:
        """Compute ``verify``'s result for large groups, using ``encode_relative_to_centres`` and ``verify_in_blocks``."""


@dataclass(frozen=True)
class Copies:
    """Exact duplicates. ``originals`` holds each fingerprint's lowest ``id``, ``payload`` and row count (``copies``)."""

    rows: DataFrame
    originals: DataFrame

    @classmethod
    def of(cls, rows: DataFrame) -> "Copies":
        """Materialize rows with a unique ``id``, a ``fingerprint`` and a ``payload``, and deduplicate by fingerprint.

        A null fingerprint matches nothing.
        """
        materialized = materialize(rows)
        aggs = (
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("payload").alias("payload"),
        )
        return cls(
            materialized,
            materialize(
                materialized.filter("fingerprint IS NOT NULL")
                .groupBy("fingerprint")
                .agg(*aggs)
            ),
        )

    def classes(self, verified: DataFrame) -> DataFrame:
        """Return each row's ``id``, ``n_links`` and ``class_id``, given the result of ``verify`` for ``originals``."""
        link_stats = self.originals.join(
            verified.hint("merge"), "id", "left"
        ).selectExpr(
            "fingerprint",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(leader, id) AS class_id",
        )
        joined = lookup(
            self.rows.select("id", "fingerprint"),
            materialize(link_stats.filter("n_links > 0")),
            ["fingerprint"],
        )
        return joined.selectExpr(
            "id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(class_id, id) AS class_id",
        )


def verify(
    star_edges: DataFrame, items: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Verify candidates and return ``id``, ``links`` and ``leader``, the lowest id reachable through the links.

    ``star_edges`` must be materialized. ``items`` has ``id``, ``payload``, the payload size in ``bytes``, and
    ``copies``, the weight of a link to that item.
    """
    groups = connected_components(star_edges.filter("id != leader")).toDF("id", "group")
    members = materialize(items.join(groups.hint("merge"), "id"))
    num_parts = ceil(
        greatest(count("*") / measure.block_size, F.sum("bytes") / _MAX_UNSPLIT_BYTES)
    ).alias("parts")
    large_groups = materialize_summary(
        members.groupBy("group")
        .agg(count("*").alias("size"), num_parts)
        .filter("parts > 1")
    )
    unsplit = lookup(members, large_groups, ["group"], how="anti").withColumns(
        {"block": lit(0), "other": lit(0)}
    )
    verified = _compare(unsplit, measure)
    if large_groups.isEmpty():
        return verified
    return verified.union(
        measure.verify_crowds(
            star_edges, lookup(members, large_groups, ["group"], how="inner")
        )
    )


def encode_relative_to_centres(
    members: DataFrame, schema: str, encode: Callable[[pa.Array, pa.Array], Columns]
) -> DataFrame:
    """Materialize each member's ``id``, ``group`` and ``copies``, plus the columns in ``schema``.

    ``encode`` computes those columns from a sample of the group's payloads and a batch of member payloads. Every
    call for a group receives the same non-empty sample, and so derives the same centre.
    """

    def encode_partition(rows: pa.RecordBatch) -> Columns:
        is_sample = rows["is_sample"].to_numpy(zero_copy_only=False)
        sample = rows["payload"].filter(is_sample)
        batch = rows.filter(~is_sample)
        return {
            **{name: batch[name] for name in ("id", "group", "copies")},
            **encode(sample, batch["payload"]),
        }

    in_sample = expr(
        f"id = group OR pmod(xxhash64(id, group), size) < least({_CENTRE_SAMPLE_SIZE}, size / parts) - 1"
    )
    partitioned = members.selectExpr(
        "id", "group", "copies", "payload", "pmod(xxhash64(id), parts) AS part"
    )
    sample = (
        members.filter(in_sample)
        .join(partitioned.select("group", "part").distinct(), "group")
        .select(partitioned.columns)
    )
    rows = sample.withColumn("is_sample", lit(True)).union(
        partitioned.withColumn("is_sample", lit(False))
    )
    return materialize(
        map_groups(
            rows,
            ["group", "part"],
            f"id bigint, group bigint, copies bigint, {schema}",
            encode_partition,
        )
    )


def verify_in_blocks(
    star_edges: DataFrame, members: DataFrame, comparison: Comparison
) -> DataFrame:
    """Compute ``verify``'s result blockwise, for materialized items that also have a ``group`` and a ``core`` flag."""
    target_blocks = math.sqrt(
        2 * _BLOCK_PAIRS_PER_TASK * get_shuffle_partitions(members.sparkSession)
    )
    parallel_blocks = least(count("*") / comparison.block_size, lit(target_blocks))
    num_blocks = ceil(
        greatest(parallel_blocks, F.sum(col("bytes") + _ROW_BYTES) / _BLOCK_BYTES)
    )
    aggs = (
        num_blocks.alias("blocks"),
        F.sum("copies").alias("total"),
        F.min("id").alias("first"),
    )
    group_stats = materialize_summary(members.groupBy("group", "core").agg(*aggs))
    with_stats = lookup(
        members.select("id", "group", "core", "copies"), group_stats, ["group", "core"]
    )
    assignments = with_stats.select(
        "id", "core", expr("pmod(xxhash64(id), blocks) * 2 + int(core) AS block")
    )

    # Replicate each member to every block that holds one of its candidates, skipping core-to-core pairs.
    candidates = materialize(lookup(star_edges, assignments, ["id"], how="inner"))
    candidate_blocks = candidates.selectExpr(
        "leader", "core AS other_core", "block AS other"
    ).distinct()
    probes = candidates.withColumn(
        "other_core", expr("explode(if(core, array(false), array(false, true)))")
    )
    replicas = (
        join_many_to_many(probes, candidate_blocks, ["leader", "other_core"])
        .select("id", "block", "other")
        .distinct()
    )
    verified = _compare(members.join(replicas.hint("merge"), "id"), comparison)

    core_links = with_stats.filter("core").selectExpr(
        "id", "total - copies AS links", "first AS leader"
    )
    partial_counts = materialize(verified.union(core_links))
    link_counts = partial_counts.groupBy("id").agg(F.sum("links").alias("links"))
    edges = partial_counts.filter("id != leader").select("id", "leader").distinct()
    return with_component_totals(link_counts, "id", edges, F.min("id").alias("leader"))


def _compare(visits: DataFrame, comparison: Comparison) -> DataFrame:
    """Compare the members of each ``(block, other)`` pair and return their ``id``, ``links`` and ``leader``."""

    def compare_tile(tile: pa.RecordBatch) -> Columns:
        ids, copies, block, other = (
            tile[name].to_numpy() for name in ("id", "copies", "block", "other")
        )
        links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        payloads = tile["payload"]
        for rows, columns in _iter_pair_batches(block, other, comparison.block_size):
            if rows is columns:
                linked = np.triu(comparison.links(payloads.take(rows)), 1)
            else:
                linked = comparison.links(payloads.take(rows), payloads.take(columns))
            links[rows] += np.einsum("ij,j->i", linked, copies[columns])
            links[columns] += np.einsum("ij,i->j", linked, copies[rows])
            row_idx, col_idx = np.nonzero(
                linked & (roots[rows, None] != roots[columns])
            )
            _merge_components(roots, rows[row_idx], columns[col_idx])
        return {
            "id": ids[links > 0],
            "links": links[links > 0],
            "leader": ids[roots[links > 0]],
        }

    tiles = visits.selectExpr(
        "id",
        "copies",
        "payload",
        "group",
        "block",
        "other",
        "least(block, other) low",
        "greatest(block, other) high",
    )
    return map_groups(
        tiles,
        ["group", "low", "high"],
        "id bigint, links bigint, leader bigint",
        compare_tile,
    )


def _iter_pair_batches(
    block: np.ndarray, other: np.ndarray, size: int
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Return pairs of index batches, each of at most ``size`` rows, that cover every row pair in a block pair once."""

    def split_batches(mask: np.ndarray) -> list[np.ndarray]:
        rows = np.flatnonzero(mask)
        return [rows[start : start + size] for start in range(0, len(rows), size)]

    if block[0] == other[0]:
        return combinations_with_replacement(split_batches(block == other), 2)
    return product(split_batches(block < other), split_batches(block > other))


def _merge_components(
    roots: np.ndarray, ends: np.ndarray, other_ends: np.ndarray
) -> None:
    """Merge edges in place into ``roots``, a union-find array mapping each row to the lowest row in its component."""
    while (unmerged := roots[ends] != roots[other_ends]).any():
        ends = roots[ends[unmerged]]
        other_ends = roots[other_ends[unmerged]]
        np.minimum.at(roots, np.maximum(ends, other_ends), np.minimum(ends, other_ends))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
