"""Build a prefix trie over conversation turns to find shared prefixes and measure prefix caching savings.

Conversations are sorted by their path of turns and range-partitioned into shards at sampled conversations, the
splitters. A node's members are contiguous in that order, so any node that spans shards is a prefix of a splitter.
The trie of the splitters, the skeleton, is broadcast. Each shard computes all other nodes locally and emits
partial counts for the skeleton nodes, which a single aggregation sums.

This handles skew: a first turn or whole conversation shared by a third of the rows is spread over a third of the
shards. The number of shuffles is small and independent of the trie's depth.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    ifnull,
    length,
    lit,
    lpad,
    ntile,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from cohortmill.llm.selection import prefilter_by_keys
from cohortmill.llm.tasks import Columns, map_batches, iter_key_runs
from cohortmill.operators.joins import lookup_distinct
from cohortmill.session import get_shuffle_partitions
from cohortmill.sources.scratch import materialize

# Bytes per encoded turn in a path: 16 bytes of the SHA-256 of its role and text, followed by a 4-byte size.
STEP_BYTES = 20

_SAMPLES_PER_SHARD = 32
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NUMERIC_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    *_COUNTS,
    "joint",
    "parent_joint",
)


@dataclass(frozen=True)
class Trie:
    """A prefix trie. Each node is a distinct turn prefix, keyed by its members' lowest ``conv_id`` and its ``depth``.

    ``nodes`` also has ``parent_conv_id`` (null for the root), the counts of members, children and leaves in the
    node's subtree, and ``saved_tokens``: the tokens in that subtree that need no recomputation if each node is
    computed only once.

    ``endings`` lists the conversations that end at each node, in ascending ``ends`` arrays. A node with very
    many such conversations has multiple rows.
    """

    nodes: DataFrame
    endings: DataFrame


class Skeleton:
    """A trie of sorted ``(path, conv_id)`` splitters. Shard ``n + 1`` starts at splitter ``n``.

    ``joints[n][depth]`` is the id of the skeleton node at that depth on the path of splitter ``n``.
    """

    def __init__(self, splitters: Sequence[tuple[bytes, int]]):
        self.splitters, self.joints = list(splitters), []
        prev_path = b""
        node_ids = np.zeros(1, np.int32)
        next_id = 1
        for path, _ in self.splitters:
            prefix_len = _count_common_prefix_turns(prev_path, path)
            num_new = len(path) // STEP_BYTES - prefix_len
            node_ids = np.concatenate(
                [
                    node_ids[: prefix_len + 1],
                    np.arange(next_id, next_id + num_new, dtype=np.int32),
                ]
            )
            self.joints.append(node_ids)
            prev_path, next_id = path, next_id + num_new


def paths(turns: DataFrame, token_count: Column | None = None) -> DataFrame:
    """Encode the ``role`` and ``text`` of each ``conv_id``'s rows as a ``path``, ordered by ``turn``, nulls first.

    ``token_count`` computes a turn's size from its role and text, and defaults to the text's UTF-8 byte length.

    A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Duplicate rows count as
    repeated turns. Ties in ``turn`` are broken by role, then text, in code point order. Other columns are ignored,
    and empty input gives empty output. Texts of any length are hashed map-side, and are shuffled only for
    conversations with a tie. Each conversation becomes one row, with ``STEP_BYTES`` bytes per turn.
    """
    valid_turns = turns.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("bigint"),
        "turn",
        *(ifnull(name, lit("")).alias(name) for name in ("role", "text")),
    )
    content_hash = sha2(concat_ws(":", octet_length("role"), "role", "text"), 256)
    size_hex = lpad(
        F.hex(octet_length("text") if token_count is None else token_count), 8, "0"
    )
    step = unhex(concat(substring(content_hash, 1, 32), size_hex)).alias("step")
    path = expr("unhex(array_join(transform(steps, own -> hex(own.step)), '')) AS path")

    def collect_steps(df: DataFrame, *sort_cols: str) -> DataFrame:
        return df.groupBy("conv_id").agg(
            sort_array(collect_list(struct(*sort_cols, step))).alias("steps")
        )

    has_tie = expr("size(array_distinct(steps.turn)) < size(steps) AS has_tie")
    initial_paths = materialize(
        collect_steps(valid_turns, "turn").select("conv_id", path, has_tie)
    )
    tied_ids = initial_paths.filter("has_tie").select("conv_id")
    if tied_ids.isEmpty():
        return initial_paths.drop("has_tie")
    resolved = collect_steps(
        prefilter_by_keys(valid_turns, tied_ids, "conv_id"), "turn", "role", "text"
    ).select("conv_id", path)
    return (
        initial_paths.filter("NOT has_tie")
        .drop("has_tie")
        .union(lookup_distinct(resolved, tied_ids, ["conv_id"], how="semi"))
    )


def build(
    conversations: DataFrame,
    shard_turns: int = 1_000_000,
    skeleton_turns: int = 4_000_000,
) -> Trie:
    """Build the trie from the output of ``paths``, which is scanned three times and should be materialized.

    Each task holds a shard of about ``shard_turns`` turns, and the broadcast skeleton has at most ``skeleton_turns``.
    Neither setting affects the result. A conversation with no turns or a null path belongs only to the root.
    Empty input produces no nodes, not even a root.
    """
    spark = conversations.sparkSession
    paths_df = conversations.select("conv_id", ifnull("path", lit(b"")).alias("path"))
    weight = expr(f"length(path) DIV {STEP_BYTES} + 1")
    total_weight = paths_df.agg(F.sum(weight)).first()[0] or 1
    num_shards = max(
        get_shuffle_partitions(spark), math.ceil(total_weight / shard_turns)
    )

    in_sample = (
        pmod(xxhash64("conv_id"), total_weight)
        < weight * num_shards * _SAMPLES_PER_SHARD
    )
    skeleton = Skeleton(
        _select_shard_boundaries(
            paths_df.filter(in_sample), num_shards, skeleton_turns // num_shards
        )
    )
    skeleton_bc = spark.sparkContext.broadcast(skeleton)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            keys = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())
            shard_ids = [bisect_right(skeleton_bc.value.splitters, key) for key in keys]
            yield {
                "shard": shard_ids,
                "path": batch["path"],
                "conv_id": batch["conv_id"],
            }

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (shard,), runs in groupby(iter_key_runs(batches, ["shard"]), itemgetter(0)):
            yield _build_shard_nodes(
                pa.concat_batches([rows for _, rows in runs]), shard, skeleton_bc.value
            )

    sharded_df = map_batches(
        paths_df, "shard int, path binary, conv_id bigint", assign_shards
    )
    sorted_df = sharded_df.repartitionById(
        len(skeleton.splitters) + 1, "shard"
    ).sortWithinPartitions(*sharded_df.columns)
    schema = (
        ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS)
        + ", ends array<bigint>"
    )
    return _merge_shards(materialize(map_batches(sorted_df, schema, build_shards)))


def compute_ending_digests(endings: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for each node in ``Trie.endings``: a checksum of its comma-separated decimal ids.

    SHA-256 does not support partial aggregation, so a node's arrays stream through a single task, one at a time.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_key, hasher, pending = None, None, []
        for batch in batches:
            for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key == current_key:
                    hasher.update(b"," + ids)
                else:
                    current_key, hasher = key, sha256(ids)
                    pending.append((*current_key, hasher))
            yield to_columns(pending[:-1])
            pending = pending[-1:]
        yield to_columns(pending)

    def to_columns(rows: list[tuple]) -> Columns:
        conv_ids, depths, hashers = zip(*rows) if rows else ((), (), ())
        return {
            "conv_id": conv_ids,
            "depth": depths,
            "ends_sha256": [hasher.hexdigest() for hasher in hashers],
        }

    sorted_df = endings.repartition("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth", get("ends", 0)
    )
    serialized = sorted_df.select(
        "conv_id", "depth", expr("binary(array_join(CAST(ends AS array<string>), ','))")
    )
    return map_batches(
        serialized.toDF("conv_id", "depth", "ids"),
        "conv_id long, depth long, ends_sha256 string",
        hash_batches,
    )


def _select_shard_boundaries(
    sample: DataFrame, num_shards: int, max_turns: int
) -> list[tuple[bytes, int]]:
    """Return the first conversation with at most ``max_turns`` turns in each sample quantile except the lowest."""
    ranked = sample.withColumn(
        "quantile", ntile(num_shards).over(Window.orderBy("path", "conv_id"))
    )
    eligible = ranked.filter(
        (col("quantile") > 1) & (length("path") <= max_turns * STEP_BYTES)
    )
    boundaries = (
        eligible.groupBy("quantile")
        .agg(F.min(struct("path", "conv_id")).alias("first"))
        .select("first.*")
    )
    return sorted((bytes(path), conv_id) for path, conv_id in boundaries.collect())


def _count_common_prefix_turns(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    differences = np.flatnonzero(
        np.frombuffer(left, np.uint8, size) != np.frombuffer(right, np.uint8, size)
    )
    return int(differences[0] if len(differences) else size) // STEP_BYTES


def _build_shard_nodes(rows: pa.RecordBatch, shard: int, skeleton: Skeleton) -> Columns:
    """Build the trie nodes of one sorted shard, in preorder. Skeleton nodes get this shard's partial counts.

    Anything that must be counted once per node is counted by the shard that holds the node's last member.
    """
    ids = rows["conv_id"].to_numpy()
    shard_paths = rows["path"].to_pylist()
    # Flatten the paths to one step per (conversation, depth), including the root.
    steps = np.frombuffer(
        b"".join(bytes(STEP_BYTES) + path for path in shard_paths), ">u4"
    ).reshape(-1, STEP_BYTES // 4)
    step_counts = np.fromiter(map(len, shard_paths), np.int64) // STEP_BYTES + 1
    last_step = np.cumsum(step_counts) - 1
    conv_idx = np.repeat(np.arange(len(ids)), step_counts)
    depth = np.arange(len(conv_idx)) - (last_step - step_counts + 1)[conv_idx]
    starts_node, node_ids = _assign_node_ids(steps, step_counts, conv_idx, depth)

    node_starts = np.flatnonzero(starts_node)
    node_idx = np.arange(len(node_starts))
    parent = node_ids[node_starts - 1]
    n_convs = np.bincount(node_ids)
    subtree_end = np.cumsum(starts_node)[last_step[conv_idx[node_starts] + n_convs - 1]]
    min_conv_ids = ids[conv_idx[node_starts]]
    np.minimum.at(min_conv_ids, node_ids, ids[conv_idx])

    skeleton_ids = np.full(len(node_starts), -1)
    ends_in_shard = np.ones(len(node_starts), bool)
    skeleton_ids[0] = 0
    if shard:
        skeleton_ids[: step_counts[0]] = skeleton.joints[shard - 1]
    if shard < len(skeleton.splitters):
        spanning = node_ids[-step_counts[-1] :][
            : _count_common_prefix_turns(shard_paths[-1], skeleton.splitters[shard][0])
            + 1
        ]
        skeleton_ids[spanning], ends_in_shard[spanning] = (
            skeleton.joints[shard][: len(spanning)],
            False,
        )

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[subtree_end] - prefix_sums[node_idx]

    return {
        "conv_id": min_conv_ids,
        "depth": depth[node_starts],
        "parent_conv_id": pa.array(min_conv_ids[parent], mask=node_idx == 0),
        "n_convs": n_convs,
        "n_children": np.bincount(
            parent[1:][ends_in_shard[1:]], minlength=len(node_starts)
        ),
        "n_leaves": sum_subtrees(ends_in_shard & (subtree_end == node_idx + 1)),
        "saved_tokens": sum_subtrees(
            (n_convs - ends_in_shard) * steps[node_starts, -1].astype(np.int64)
        ),
        "joint": pa.array(skeleton_ids, mask=skeleton_ids < 0),
        "parent_joint": pa.array(
            skeleton_ids[parent], mask=(skeleton_ids[parent] < 0) | (node_idx == 0)
        ),
        "ends": pa.ListArray.from_arrays(
            np.searchsorted(node_ids[last_step], np.arange(len(node_starts) + 1)), ids
        ),
    }


def _assign_node_ids(
    steps: np.ndarray, step_counts: np.ndarray, conv_idx: np.ndarray, depth: np.ndarray
):
    """Return a mask of the steps that start a new node, and each step's node id.

    A step starts a new node once its path has diverged from the previous conversation's path.
    """
    prev_step_counts = np.concatenate([[0], step_counts[:-1]])[conv_idx]
    step_idx = np.arange(len(conv_idx))
    differs = (depth >= prev_step_counts) | (
        steps != steps[step_idx - prev_step_counts]
    ).any(axis=1)
    starts_node = (
        np.maximum.accumulate(np.where(differs, step_idx, -1)) >= step_idx - depth
    )

    by_depth = np.argsort(depth, kind="stable")
    node_ids = np.empty(len(conv_idx), np.int64)
    node_ids[by_depth] = (np.cumsum(starts_node) - 1)[by_depth[starts_node[by_depth]]][
        np.cumsum(starts_node[by_depth]) - 1
    ]
    return starts_node, node_ids


def _merge_shards(shard_nodes: DataFrame) -> Trie:
    """Sum the partial counts of skeleton nodes. There are at most ``skeleton_turns``, so their ids are broadcast."""
    sums = (F.sum(name).alias(name) for name in _COUNTS)
    partial_counts = shard_nodes.filter("joint IS NOT NULL").groupBy(
        "joint", "parent_joint", "depth"
    )
    skeleton_nodes = materialize(
        partial_counts.agg(F.min("conv_id").alias("conv_id"), *sums)
    )

    def resolve_conv_ids(df: DataFrame, join_key: str, id_col: str) -> DataFrame:
        id_lookup = broadcast(
            skeleton_nodes.select(
                col("joint").alias(join_key), col("conv_id").alias("smallest")
            )
        )
        return df.join(id_lookup, join_key, "left").withColumn(
            id_col, coalesce("smallest", id_col)
        )

    nodes = (
        shard_nodes.filter("joint IS NULL")
        .drop("ends")
        .unionByName(skeleton_nodes, allowMissingColumns=True)
    )
    return Trie(
        resolve_conv_ids(nodes, "parent_joint", "parent_conv_id").select(
            "conv_id", "depth", "parent_conv_id", *_COUNTS
        ),
        resolve_conv_ids(
            shard_nodes.filter("size(ends) > 0"), "joint", "conv_id"
        ).select("conv_id", "depth", "ends"),
    )
