"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Each node projects its vectors onto a random direction and splits them at the median; vectors near the
median *spill* into both children (Liu, Moore, Gray and Yang, 2004; Dasgupta and Sinha, 2013). Vectors are
compared within the leaves of many trees, and verified links are merged into connected components.

The trees are never stored. A node's directions are seeded by its bucket id and its medians are estimated
from a sample of its own vectors, so splits stay balanced at any depth.

The denser a node, the more likely its split is to separate a similar pair. Each vector therefore tracks
its miss probability along its path, and vectors in dense clusters are searched in additional trees.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    log,
    sequence,
    xxhash64,
)
from xxhash import xxh3_128_digest

from cohortmill.llm import candidates, links
from cohortmill.llm.selection import hash_sample
from cohortmill.llm.tasks import (
    Columns,
    map_batches,
    iter_key_runs,
    stack_binary_values,
)
from cohortmill.operators.rows import union_all
from cohortmill.sources.scratch import materialize

# Maximum number of tree levels processed in one pass over the vectors.
_LEVELS = 5

# Rounding tolerance for the half-precision unit vectors used in the trees. Links are verified in double precision.
_LEAF_SLACK = 2e-3

# A node's density is estimated from the closest 10% of pairs in a sample of its vectors, so that a
# cluster is not averaged out by the vectors around it.
_CLOSE_PAIR_FRACTION = 0.1
_SPREAD_SAMPLE_SIZE = 96

# Approximate cosine similarity of those pairs in unclustered data. Only used to choose the initial tree count.
_UNCLUSTERED_COSINE = 0.25

_BRUTE_FORCE_ROWS = 1024
_NUMPY_TYPES = {"float": np.float32, "double": np.float64}


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    spill: float = 0.1,
    leaf_size: int = 512,
    sample_size: int = 1024,
    block_size: int = 1024,
) -> DataFrame:
    """Link ``vectors`` (integer ``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id``
    (the lowest id in its connected component) and ``kept`` (whether it has that id). No link is below the
    threshold. Trees are added for each vector until a neighbour exactly at the threshold would be found with
    probability about ``recall``, estimated from the density of the nodes on its paths. ``spill`` is the fraction
    of a node's vectors sent to both children. Medians are estimated from about ``sample_size`` vectors per node.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never linked, nor
    are two vectors of different lengths. Other columns are ignored, rows with a null id are dropped, and
    duplicate ids keep the embedding that sorts first. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 0 <= spill <= 0.5):
        raise ValueError(
            "The threshold and the recall lie between 0 and 1, and the spill between 0 and 0.5."
        )
    forest = _Forest(threshold, spill, leaf_size, sample_size)
    measure = _ExactCosine(threshold, _get_precision(vectors), block_size)
    exact_duplicates = links.Copies.of(measure.packed(vectors))
    unit_vectors_df = materialize(measure.directions(exact_duplicates.originals))
    candidates_df = materialize(forest.stars(unit_vectors_df, recall).distinct())

    items_df = exact_duplicates.originals.select(
        "id", "copies", "payload", F.length("payload").cast("bigint").alias("bytes")
    )
    components_df = exact_duplicates.classes(
        links.verify(candidates_df, items_df, measure)
    )
    return components_df.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id = class_id AS kept"
    )


def estimate_recall(
    vectors: DataFrame,
    result_df: DataFrame,
    threshold: float = 0.9,
    max_probes: int = 2000,
) -> float:
    """Estimate the fraction of true links found in ``result_df``, the output of ``near_duplicates``.

    At most ``max_probes`` vectors, sampled by hash, are compared with all others by brute force.
    Returns 1 if they have no true links.
    """
    measure = _ExactCosine(threshold, _get_precision(vectors), _BRUTE_FORCE_ROWS)
    valid_df = materialize(
        measure.packed(vectors).filter("payload IS NOT NULL").select("id", "payload")
    )
    probes_df = materialize(hash_sample(valid_df, "id", valid_df.count(), max_probes))
    broadcast_probes = vectors.sparkSession.sparkContext.broadcast(probes_df.toArrow())

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (length,), rows in iter_key_runs(batches, ["length"]):
            probes = broadcast_probes.value.filter(
                pc.binary_length(pc.field("payload")) == length
            )
            for start in range(0, len(rows) if len(probes) else 0, measure.block_size):
                block = rows.slice(start, measure.block_size)
                non_self_mask = (
                    probes["id"].to_numpy()[:, None] != block["id"].to_numpy()
                )
                yield {
                    "links": [
                        (
                            measure.links(probes["payload"], block["payload"])
                            & non_self_mask
                        ).sum()
                    ]
                }

    link_counts_df = map_batches(
        valid_df.withColumn("length", F.length("payload")), "links bigint", count_links
    )
    num_true_links = link_counts_df.agg(F.sum("links")).first()[0]
    probe_results_df = result_df.join(
        broadcast(probes_df.selectExpr("id AS vec_id")), "vec_id"
    )
    return (
        probe_results_df.agg(F.sum("n_links")).first()[0] / num_true_links
        if num_true_links
        else 1.0
    )


def _get_precision(vectors: DataFrame) -> str:
    return (
        "float"
        if vectors.schema["embedding"].dataType.elementType.typeName() == "float"
        else "double"
    )


@dataclass(frozen=True)
class _ExactCosine:
    """Exact cosine similarity. A payload is a serialized vector whose components have the SQL type ``precision``."""

    threshold: float
    precision: str
    block_size: int

    def packed(self, vectors: DataFrame) -> DataFrame:
        """Return each ``id`` with its serialized ``payload`` and ``fingerprint``, both null for an invalid vector."""

        def serialize_vector(vector: np.ndarray | None) -> bytes | None:
            is_valid = vector is not None and np.isfinite(vector).all() and vector.any()
            return (
                vector.astype(_NUMPY_TYPES[self.precision]).tobytes()
                if is_valid
                else None
            )

        def serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                payloads = list(
                    map(
                        serialize_vector,
                        batch["embedding"].to_numpy(zero_copy_only=False),
                    )
                )
                fingerprints = [
                    payload and xxh3_128_digest(payload) for payload in payloads
                ]
                yield {
                    "id": batch["id"],
                    "fingerprint": fingerprints,
                    "payload": payloads,
                }

        grouped_by_id = vectors.filter("vec_id IS NOT NULL").groupBy(
            col("vec_id").cast("bigint").alias("id")
        )
        deduplicated_df = grouped_by_id.agg(
            F.min("embedding").cast(f"array<{self.precision}>").alias("embedding")
        )
        return map_batches(
            deduplicated_df,
            "id bigint, fingerprint binary, payload binary",
            serialize_batches,
        )

    def directions(self, items_df: DataFrame) -> DataFrame:
        """Return each ``id`` with its ``payload`` normalized to a half-precision unit vector for the forest."""

        def normalize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for _, rows in iter_key_runs(batches, ["length"]):
                yield {
                    "id": rows["id"],
                    "payload": list(
                        map(bytes, self._units(rows["payload"]).astype(np.float16))
                    ),
                }

        with_length_df = items_df.select(
            "id", "payload", F.length("payload").alias("length")
        )
        return map_batches(
            with_length_df, "id bigint, payload binary", normalize_batches
        )

    def links(
        self, payloads: pa.Array, other_payloads: pa.Array | None = None
    ) -> np.ndarray:
        left = self._scaled(payloads)
        right = left if other_payloads is None else self._scaled(other_payloads)
        right_norms = np.linalg.norm(right, axis=1)
        rows = zip(np.linalg.norm(left, axis=1), left @ right.T)
        return np.array(
            [
                dot_products / (left_norm * right_norms) >= self.threshold
                for left_norm, dot_products in rows
            ]
        )

    def verify_crowds(
        self, candidates_df: DataFrame, members_df: DataFrame
    ) -> DataFrame:
        def encode_members(sample: pa.Array, payloads: pa.Array) -> Columns:
            return {
                "core": self._in_core(sample, payloads),
                "payload": payloads,
                "bytes": pc.binary_length(payloads),
            }

        encoded_df = links.encode_relative_to_centres(
            members_df, "core boolean, payload binary, bytes int", encode_members
        )
        return links.verify_in_blocks(candidates_df, encoded_df, self)

    def _in_core(self, sample: pa.Array, payloads: pa.Array) -> np.ndarray:
        """Flag vectors within half the threshold angle of the sample's centroid. Any two of them meet the threshold."""
        centroid = self._units(sample).sum(axis=0)
        min_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-9
        return self._units(payloads) @ centroid > min_cosine * np.linalg.norm(centroid)

    def _units(self, payloads: pa.Array) -> np.ndarray:
        matrix = self._scaled(payloads)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def _scaled(self, payloads: pa.Array) -> np.ndarray:
        """Decode to doubles and scale each row by a power of two, which preserves cosines and keeps squares in range."""
        matrix = stack_binary_values(payloads, _NUMPY_TYPES[self.precision]).astype(
            np.float64
        )
        return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class _Forest:
    """Candidate generation with spill trees. A payload is a half-precision unit vector.

    The ``together`` column is the probability that a neighbour at the threshold is in the same bucket as the row.
    """

    threshold: float
    spill: float
    bucket_size: int
    sample_size: int

    def stars(self, unit_vectors_df: DataFrame, recall: float) -> DataFrame:
        """Generate candidates from the materialized ``unit_vectors_df``, adding trees until each vector reaches ``recall``.

        A pair meets the recall target once either vector does, so later trees only include vectors still below it.
        """
        pending_df = unit_vectors_df.withColumn("missed", lit(1.0))
        num_vectors = unit_vectors_df.count()
        candidate_dfs = []
        trees_built = 0
        num_trees = self._first_trees(num_vectors, recall)
        initial_row_count = num_vectors * num_trees
        while True:
            run = explode(
                sequence(lit(trees_built + 1), lit(trees_built + num_trees))
            ).alias("run")
            roots_df = pending_df.select(
                "id", "payload", run, lit(1).cast("float").alias("together")
            )
            result = candidates.search(
                pending_df,
                roots_df.withColumn("bucket", xxhash64("run", F.length("payload"))),
                self,
            )
            candidate_dfs.append(result.stars)
            trees_built += num_trees

            miss_rates_df = result.settled.groupBy("id").agg(
                (1 - avg("together")).alias("risk")
            )
            miss_prob = F.pow("risk", num_trees) * col("missed")
            scored_df = pending_df.join(miss_rates_df.hint("merge"), "id").withColumn(
                "missed", miss_prob
            )
            pending_df = materialize(scored_df.filter(col("missed") > 1 - recall))
            trees_needed = ceil(log((1 - recall) / col("missed")) / log("risk"))
            num_vectors, avg_needed, max_needed = pending_df.agg(
                count("*"), ceil(avg(trees_needed)), F.max(trees_needed)
            ).first()
            if not num_vectors:
                return union_all(candidate_dfs)
            # If few vectors remain, build extra trees to save search rounds. If many do, avoid sizing for the worst case.
            num_trees = (
                max(
                    avg_needed, min(2 * max_needed, initial_row_count // num_vectors), 1
                )
                if self._depth(num_vectors)
                else 1
            )
            pending_df = pending_df.drop("risk")

    def plan(self, bucket: int, size: int, sample: pa.Array) -> bytes:
        """Serialize the spill bounds and separation probability of each node in the bucket's subtree, in level order."""
        nodes = np.zeros((2 ** min(self._depth(size), _LEVELS) - 1, 3), np.float32)
        unit_vectors = stack_binary_values(sample, np.float16).astype(np.float32)
        indices_by_node = [np.random.default_rng(0).permutation(len(sample))]
        for node, projections in enumerate(
            self._projections(bucket, sample, len(nodes))
        ):
            if len(indices := indices_by_node[node]):
                nodes[node, :2] = np.quantile(
                    projections[indices], [0.5 - self.spill / 2, 0.5 + self.spill / 2]
                )
            nodes[node, 2] = self._parted(
                _estimate_close_cosine(unit_vectors[indices[:_SPREAD_SAMPLE_SIZE]])
            )
            indices_by_node += _split_rows(indices, projections, nodes[node])
        return nodes.tobytes()

    def split(self, members_df: DataFrame) -> DataFrame:
        def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for (bucket,), rows in iter_key_runs(batches, ["bucket"]):
                nodes = np.frombuffer(rows["plan"][0].as_py(), np.float32).reshape(
                    -1, 3
                )
                indices_by_node = [np.arange(len(rows))]
                path_probs = [np.float32(1)]
                for node, projections in enumerate(
                    self._projections(bucket, rows["payload"], len(nodes))
                ):
                    indices_by_node += _split_rows(
                        indices_by_node[node], projections, nodes[node]
                    )
                    path_probs += [
                        path_probs[node] - path_probs[node] * nodes[node, 2]
                    ] * 2
                for leaf, (indices, path_prob) in enumerate(
                    zip(indices_by_node[len(nodes) :], path_probs[len(nodes) :])
                ):
                    columns = {
                        name: rows[name].take(indices)
                        for name in ("run", "bucket", "id", "payload")
                    }
                    collision_probs = rows["together"].to_numpy()[indices] * path_prob
                    yield {
                        **columns,
                        "together": collision_probs,
                        "leaf": np.full(len(indices), leaf, np.int32),
                    }

        schema = "run int, bucket bigint, id bigint, payload binary, together float, leaf int"
        leaves_df = map_batches(
            members_df.sortWithinPartitions("bucket"), schema, assign_leaves
        )
        return leaves_df.withColumn("bucket", xxhash64("bucket", "leaf")).drop("leaf")

    def resemblances(self, payloads: pa.Array) -> np.ndarray:
        unit_vectors = stack_binary_values(payloads, np.float16).astype(np.float32)
        return unit_vectors @ unit_vectors.T >= self.threshold - _LEAF_SLACK

    def distances(self, pivot: bytes, payloads: pa.Array) -> np.ndarray:
        offsets = stack_binary_values(payloads, np.float16).astype(
            np.float64
        ) - np.frombuffer(pivot, np.float16)
        return np.linalg.norm(offsets, axis=1) / math.sqrt(
            2 - 2 * (self.threshold - 2 * _LEAF_SLACK)
        )

    def _first_trees(self, num_vectors: int, recall: float) -> int:
        """Return the number of trees needed to reach ``recall`` on unclustered data."""
        miss_prob = 1 - (1 - self._parted(_UNCLUSTERED_COSINE)) ** self._depth(
            num_vectors
        )
        return (
            math.ceil(math.log(1 - recall) / math.log(miss_prob))
            if miss_prob > 0
            else 1
        )

    def _parted(self, node_cosine: float) -> float:
        """Return the probability that a split separates a pair at the threshold, given the node's cosine similarity.

        The cosine of the pair's angle, measured from the node's centroid, is the correlation of its two normally
        distributed projections. They are treated as independent if ``node_cosine`` exceeds the threshold.
        """
        threshold_distance = max(1 - self.threshold, 5e-5)
        angle = math.acos(
            1 - threshold_distance / max(1 - node_cosine, threshold_distance)
        )
        spill_bound = NormalDist().inv_cdf(0.5 + self.spill / 2)
        midpoints = angle * (np.arange(64) + 0.5) / 64
        return (
            angle
            / math.pi
            * float(np.exp(-(spill_bound**2) / (1 - np.cos(midpoints))).mean())
        )

    def _depth(self, num_vectors: int) -> int:
        """Return the tree depth needed to split ``num_vectors`` into leaves, with headroom for uneven splits."""
        if num_vectors <= self.bucket_size:
            return 0
        return math.ceil(
            math.log(1.3 * num_vectors / self.bucket_size, 2 / (1 + self.spill))
        )

    def _projections(
        self, bucket: int, payloads: pa.Array, num_nodes: int
    ) -> np.ndarray:
        unit_vectors = stack_binary_values(payloads, np.float16)
        return (
            np.random.default_rng(bucket % 2**64).standard_normal(
                (num_nodes, unit_vectors.shape[1])
            )
            @ unit_vectors.T
        )


def _estimate_close_cosine(unit_vectors: np.ndarray) -> float:
    """Return the cosine reached by the closest ``_CLOSE_PAIR_FRACTION`` of pairs, or 1 (worst case) if there are none."""
    cosines = (unit_vectors @ unit_vectors.T)[
        np.tri(len(unit_vectors), k=-1, dtype=bool)
    ]
    return (
        float(np.quantile(cosines, 1 - _CLOSE_PAIR_FRACTION)) if len(cosines) else 1.0
    )


def _split_rows(
    indices: np.ndarray, projections: np.ndarray, spill_bounds: np.ndarray
) -> list[np.ndarray]:
    return [
        indices[projections[indices] <= spill_bounds[1]],
        indices[projections[indices] > spill_bounds[0]],
    ]
