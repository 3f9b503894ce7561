"""Exact Jaccard matching within large groups of similar sets, such as pages generated from one template.

Each member is delta-encoded against its group's centre C as the values it lacks and the values it adds. Then

    |A ∩ B| = |C| - |lacks(A)| - |lacks(B)| + |differences(A) ∩ differences(B)|

so only a few numbers are shuffled instead of the text. An addition unique to one member affects only the set's
size and is dropped. Members with identical encodings (the same ``twin`` digest) have the same links, so only one
representative is compared. Pages that fill the same template slots with unique values thus collapse to one row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    ifnull,
    sha2,
    size,
    struct,
    to_json,
    unhex,
)

from cohortmill.llm import links
from cohortmill.llm.tasks import Columns
from cohortmill.operators.joins import lookup
from cohortmill.sources.scratch import materialize

# Sets of 64-bit hashes, each stored as an array of distinct values.
Sets = Sequence[np.ndarray]

_CENTRED_SCHEMA = (
    "core boolean, size int, centre int, lacks array<bigint>, adds array<bigint>"
)
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class DeltaJaccard:
    """Jaccard similarity over delta-encoded sets.

    A payload holds a set's ``size``, ``differences`` and ``stake`` (half the centre's size minus the number of centre
    values it lacks). The intersection size of two sets is the sum of their stakes plus their shared difference count.
    """

    threshold: float
    block_size: int

    def verify(
        self, stars: DataFrame, members: DataFrame, to_sets: Callable[[pa.Array], Sets]
    ) -> DataFrame:
        """Implement ``links.Measure.verify_crowds`` for payloads that ``to_sets`` converts to non-empty sets."""
        deltas = links.encode_relative_to_centres(
            members,
            _CENTRED_SCHEMA,
            lambda *arrays: self.centred(*map(to_sets, arrays)),
        )
        encoded = materialize(self._described(deltas))
        aggregates = F.min("id").alias("id"), F.sum("copies").alias("copies")
        deduplicated = materialize(
            encoded.groupBy("twin", "group", "core", "payload", "bytes").agg(
                *aggregates
            )
        )
        representatives = deduplicated.selectExpr(
            "twin", "id AS first", "copies AS total"
        )
        id_mapping = materialize(
            lookup(
                encoded.select("id", "copies", "twin", "links_twins"),
                representatives,
                ["twin"],
            )
        )

        merged_stars = (
            stars.join(id_mapping, "id").selectExpr("first AS id", "leader").distinct()
        )
        verified = links.verify_in_blocks(
            merged_stars, deduplicated, self
        ).withColumnRenamed("id", "first")
        link_count = "coalesce(links, 0) + if(links_twins, total - copies, 0) AS links"
        expanded = lookup(id_mapping, verified, ["first"]).selectExpr(
            "id", link_count, "coalesce(leader, first) AS leader"
        )
        return expanded.filter("links > 0")

    def centred(self, sample: Sets, sets: Sets) -> Columns:
        """Delta-encode each set against the sample's majority values, storing missing values as indices into them.

        A link needs an overlap of t / (1 + t) times the summed sizes, so a set is core if its stake exceeds its share.
        """
        values, counts = np.unique(np.concatenate(sample), return_counts=True)
        centre = values[counts * 2 > len(sample)]
        removals = [
            np.flatnonzero(~np.isin(centre, hashes, assume_unique=True, kind="sort"))
            for hashes in sets
        ]
        additions = [
            hashes[~np.isin(hashes, centre, assume_unique=True, kind="sort")].view(
                np.int64
            )
            for hashes in sets
        ]
        sizes = get_set_sizes(sets)
        base_overlaps = len(centre) / 2 - get_set_sizes(removals)
        is_core = base_overlaps > self.threshold / (1 + self.threshold) * sizes * (
            1 + 1e-12
        )
        return {
            "core": is_core,
            "size": sizes,
            "centre": [len(centre)] * len(sets),
            "lacks": removals,
            "adds": additions,
        }

    def links(self, payloads: pa.Array, others: pa.Array | None = None) -> np.ndarray:
        sizes, base_overlaps, deltas = _fields(payloads)
        other_sizes, other_base_overlaps, other_deltas = (
            (sizes, base_overlaps, None) if others is None else _fields(others)
        )
        overlaps = (
            base_overlaps[:, None]
            + other_base_overlaps
            + count_overlaps(deltas, other_deltas)
        )
        return (
            compute_jaccard_similarities(overlaps, sizes, other_sizes) >= self.threshold
        )

    def _described(self, deltas: DataFrame) -> DataFrame:
        """Build each member's ``payload``, its deduplication key ``twin``, and ``links_twins`` (whether duplicates link).

        Members with too many unique additions to reach the threshold cannot have links and are dropped.
        """
        additions = deltas.select("group", "id", explode("adds").alias("value"))
        value_counts = additions.groupBy("group", "value").agg(
            F.min("id").alias("id"), count("*").alias("owners")
        )
        unique_additions = (
            value_counts.filter("owners = 1")
            .groupBy("id")
            .agg(collect_list("value").alias("own"))
        )
        sets = deltas.join(unique_additions.hint("merge"), "id", "left").withColumn(
            "own", ifnull("own", array())
        )

        base_overlap = (col("centre") / 2 - size("lacks")).alias("stake")
        differences = concat("lacks", array_except("adds", "own")).alias("differences")
        max_overlap = col("size") - size("own")
        candidates = sets.filter(max_overlap / col("size") >= self.threshold)
        return candidates.withColumn(
            "payload", struct("size", base_overlap, differences)
        ).select(
            *("id", "group", "copies", "core", "payload"),
            expr("8L * size(payload.differences) AS bytes"),
            unhex(sha2(to_json(struct("group", "payload")), 256)).alias("twin"),
            (max_overlap / (2 * col("size") - max_overlap) >= self.threshold).alias(
                "links_twins"
            ),
        )


def get_set_sizes(sets: Sets) -> np.ndarray:
    """Return the size of each set."""
    return np.fromiter(map(len, sets), np.int32, len(sets))


def compute_jaccard_similarities(
    overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise Jaccard similarities from a matrix of intersection sizes and the set sizes."""
    return overlaps / (sizes[:, None] + other_sizes - overlaps)


def count_overlaps(sets: Sets, others: Sets | None = None) -> np.ndarray:
    """Return the pairwise intersection sizes of ``sets`` and ``others``, which defaults to ``sets``.

    The counts are products of binary incidence matrices over the values that occur in more than one set.
    """
    all_sets, others_offset = (
        (list(sets), 0) if others is None else ([*sets, *others], len(sets))
    )
    values = np.concatenate(all_sets)
    order = np.argsort(values)
    set_ids = np.repeat(
        np.arange(len(all_sets), dtype=np.int32), get_set_sizes(all_sets)
    )[order]
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = np.diff(values[order]) == 0
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    overlaps = np.zeros((len(sets), len(all_sets) - others_offset), np.int32)
    num_columns = columns.max(initial=-1) + 1
    for offset in range(0, num_columns, _MATRIX_COLUMNS):
        start, end = np.searchsorted(columns, [offset, offset + _MATRIX_COLUMNS])
        incidence = np.zeros(
            (len(all_sets), min(_MATRIX_COLUMNS, num_columns - offset)), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - offset] = 1
        np.add(
            overlaps,
            incidence[: len(sets)] @ incidence[others_offset:].T,
            out=overlaps,
            casting="unsafe",
        )
    if others is None:
        np.fill_diagonal(overlaps, get_set_sizes(sets))
    return overlaps


def _fields(payloads: pa.StructArray) -> list[np.ndarray]:
    return [
        payloads.field(name).to_numpy(zero_copy_only=False)
        for name in ("size", "stake", "differences")
    ]
