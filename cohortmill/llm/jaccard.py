"""Jaccard similarity self-join on word shingles using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
Each set is embedded as a fixed-length MinHash signature. A bucket samples 1 / threshold signature
positions, and sets with the same value at a sampled position form a child bucket. Small buckets are
searched by brute force. The probability that a run keeps a similar pair in the same bucket depends on
its depth, and runs are repeated until the target recall is reached. Every candidate link is then
verified against the full shingle sets.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from cohortmill.llm import candidates, links
from cohortmill.llm.selection import prefilter_by_keys, anti_join_keys
from cohortmill.llm.set_crowds import (
    DeltaJaccard,
    count_overlaps,
    get_set_sizes,
    compute_jaccard_similarities,
)
from cohortmill.llm.tasks import Columns, stack_binary_values, with_text_columns
from cohortmill.llm.words import build_shingle_sets
from cohortmill.operators.rows import union_all
from cohortmill.sources.scratch import materialize

_SIGNATURE_LENGTH = 64
_PERMUTATIONS = np.random.PCG64(0).random_raw(_SIGNATURE_LENGTH) | np.uint64(1)

# The initial run count assumes this depth. More runs are added if the actual depth is greater.
_EXPECTED_DEPTH = 4


def similarity_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.999,
    bucket_size: int = 512,
    block_size: int = 1024,
) -> DataFrame:
    """Link ``docs`` (integer ``doc_id``, ``text``) whose shingle sets have Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``, ``n_links`` (number of directly linked documents), ``class_id``
    (the lowest id in its connected component) and ``kept`` (whether it has that id). There are no false positives.
    A pair exactly at the threshold is found with probability ``recall``, which increases for more similar pairs.

    A shingle is ``width`` lowercased words, and a shorter text is a single shingle. Null and blank texts
    are never linked. Other columns are ignored, rows with a null id are dropped, and duplicate ids keep
    the text with the lowest hash. Texts are compared in full regardless of length, and empty input
    returns no rows.
    """
    splitter = _ChosenPathSplitter(threshold, recall, bucket_size)
    measure = _ExactJaccard(threshold, width, block_size)
    texts_df = docs.select(
        col("doc_id").cast("bigint").alias("id"),
        "text",
        xxhash64("text").alias("version"),
    )
    texts_df = texts_df.filter("id IS NOT NULL")
    signatures_df = with_text_columns(
        texts_df, "text", "fingerprint binary, payload binary", measure.embed
    )
    dedup_exprs = (
        min_by(name, "version").alias(name) for name in ("fingerprint", "payload")
    )
    exact_duplicates = links.Copies.of(signatures_df.groupBy("id").agg(*dedup_exprs))

    candidates_df = materialize(
        splitter.candidates(exact_duplicates.originals).distinct()
    )
    candidate_texts_df = (
        prefilter_by_keys(texts_df, candidates_df, "id")
        .groupBy("id")
        .agg(min_by("text", "version").alias("payload"))
    )
    items_df = candidate_texts_df.join(
        exact_duplicates.originals.select("id", "copies").hint("merge"), "id"
    )
    verified_links = links.verify(
        candidates_df,
        items_df.withColumn("bytes", octet_length("payload").cast("bigint")),
        measure,
    )
    return exact_duplicates.classes(verified_links).selectExpr(
        "id AS doc_id", "n_links", "class_id", "id = class_id AS kept"
    )


def deduplicate(docs: DataFrame, **join_options: float) -> DataFrame:
    """Drop the near-duplicates found by ``similarity_join``, preserving all columns. Rows with a null id are kept."""
    duplicate_ids_df = materialize(
        similarity_join(docs, **join_options).filter("NOT kept").select("doc_id")
    )
    return anti_join_keys(
        docs,
        duplicate_ids_df.select(col("doc_id").cast(docs.schema["doc_id"].dataType)),
        "doc_id",
    )


@dataclass(frozen=True)
class _ChosenPathSplitter:
    """Recursive Chosen Path bucketing. A payload is a MinHash signature of ``_SIGNATURE_LENGTH`` 32-bit values."""

    threshold: float
    recall: float
    bucket_size: int
    sample_size: int = 24

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.least_shared):
            raise ValueError(
                f"{_SIGNATURE_LENGTH} tokens cannot give recall {self.recall} at threshold {self.threshold}."
            )

    @cached_property
    def least_shared(self) -> int:
        """Minimum matching signature values for a candidate. This filter uses up to 10% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._chances_of_sharing()), (1 - self.recall) / 10
            )
        )

    def candidates(self, signatures_df: DataFrame) -> DataFrame:
        """Generate candidates from enough runs to reach the target recall. Runs in the same batch share shuffles."""
        candidate_dfs, depths = [], []
        while num_runs := self.runs_wanted(depths):
            runs = range(len(depths), len(depths) + num_runs)
            roots_df = signatures_df.select(
                explode(lit(list(runs))).alias("run"), "id", "payload"
            )
            result = candidates.search(
                signatures_df,
                self.split(roots_df.withColumn("bucket", xxhash64("run"))),
                self,
            )
            candidate_dfs.append(result.stars)
            depths += [1 + result.depths[run] for run in runs]
        return union_all(candidate_dfs)

    def runs_wanted(self, depths: list[int]) -> int:
        """Return how many more runs are needed to reach the target recall, given the depths of completed runs."""
        planned_depths = list(depths)
        while self.reached_recall(planned_depths) < self.recall:
            planned_depths.append(max([_EXPECTED_DEPTH, *depths]))
        return len(planned_depths) - len(depths)

    def reached_recall(self, depths: Iterable[int]) -> float:
        """Return the probability that runs of the given depths find a pair exactly at the threshold."""
        extra_draw_prob, num_draws = math.modf(1 / self.threshold)
        match_rates = np.arange(_SIGNATURE_LENGTH + 1) / _SIGNATURE_LENGTH
        miss_probs = np.ones(_SIGNATURE_LENGTH + 1)
        for depth, num_runs in Counter(depths).items():
            collision_probs = np.ones(_SIGNATURE_LENGTH + 1)
            for _ in range(depth):
                collision_probs = 1 - (
                    1 - match_rates * collision_probs
                ) ** num_draws * (1 - extra_draw_prob * match_rates * collision_probs)
            miss_probs *= (1 - collision_probs) ** num_runs
        return float(
            (self._chances_of_sharing() * (1 - miss_probs))[self.least_shared :].sum()
        )

    def plan(self, bucket: int, size: int, sample: pa.Array) -> bytes:
        """Return an empty plan, since the sampled positions depend only on the bucket id."""
        return b""

    def split(self, members_df: DataFrame) -> DataFrame:
        uniform_hash = pmod(xxhash64("bucket"), 1 << 20) / (1 << 20)
        draws = sequence(lit(1), floor(uniform_hash + 1 / self.threshold))
        exploded_df = members_df.withColumn("draw", explode(draws))
        position = pmod(xxhash64("bucket", "draw"), _SIGNATURE_LENGTH).cast("int")
        child_bucket = xxhash64(
            "bucket", "draw", substring("payload", position * 4 + 1, 4)
        )
        return exploded_df.select("run", child_bucket.alias("bucket"), "id", "payload")

    def resemblances(self, payloads: pa.Array) -> np.ndarray:
        columns = np.ascontiguousarray(stack_binary_values(payloads, np.uint32).T)
        return (columns[:, :, None] == columns[:, None, :]).sum(
            axis=0, dtype=np.uint8
        ) >= self.least_shared

    def distances(self, pivot: bytes, payloads: pa.Array) -> np.ndarray:
        hamming_distances = (
            stack_binary_values(payloads, np.uint32) != np.frombuffer(pivot, np.uint32)
        ).sum(axis=1)
        return hamming_distances / max(_SIGNATURE_LENGTH - self.least_shared, 1)

    def _chances_of_sharing(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching signature values for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(_SIGNATURE_LENGTH, k) * p**k * q ** (_SIGNATURE_LENGTH - k)
                for k in range(_SIGNATURE_LENGTH + 1)
            ]
        )


@dataclass(frozen=True)
class _ExactJaccard:
    """Exact Jaccard similarity on the full shingle sets of texts."""

    threshold: float
    width: int
    block_size: int

    def embed(self, texts: pa.Array) -> Columns:
        """Compute each text's shingle-set ``fingerprint`` and MinHash ``payload``. Both are null if it has no words."""
        shingle_sets = build_shingle_sets(texts, self.width)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        all_shingles = np.concatenate(shingle_sets)
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(all_shingles * factor, offsets)
                for factor in _PERMUTATIONS
            ]
        )
        signatures = iter(min_hashes.astype(np.uint32))
        return {
            "fingerprint": [
                xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            "payload": [next(signatures).tobytes() if size else None for size in sizes],
        }

    def links(
        self, payloads: pa.Array, other_payloads: pa.Array | None = None
    ) -> np.ndarray:
        sets = self._sets(payloads)
        other_sets = None if other_payloads is None else self._sets(other_payloads)
        overlaps = count_overlaps(sets, other_sets)
        return (
            compute_jaccard_similarities(
                overlaps, get_set_sizes(sets), get_set_sizes(other_sets or sets)
            )
            >= self.threshold
        )

    def verify_crowds(
        self, candidates_df: DataFrame, members_df: DataFrame
    ) -> DataFrame:
        return DeltaJaccard(self.threshold, self.block_size).verify(
            candidates_df, members_df, self._sets
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        return build_shingle_sets(texts, self.width)
