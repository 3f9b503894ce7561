"""Test sets delta-encoded relative to a cluster centre against Python's built-in sets."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmill.llm import set_crowds


def families(min_set_size):
    return st.lists(
        st.frozensets(st.integers(100, 112), min_size=min_set_size),
        min_size=1,
        max_size=8,
    )


def to_sorted_arrays(sets):
    return [np.array(sorted(elements), np.uint64) for elements in sets]


@settings(deadline=None, database=None)
@given(families(0), families(0))
def test_overlap_counts_match_intersection_sizes(sets, other_sets):
    assert set_crowds.count_overlaps(to_sorted_arrays(sets)).tolist() == [
        [len(a & b) for b in sets] for a in sets
    ]
    assert set_crowds.count_overlaps(
        to_sorted_arrays(sets), to_sorted_arrays(other_sets)
    ).tolist() == [[len(a & b) for b in other_sets] for a in sets]


@settings(deadline=None, database=None)
@given(families(1), families(1), st.sampled_from([0.3, 0.5, 0.8, 1.0]))
def test_any_centre_yields_exact_links_and_fully_connected_core(
    sample, sets, threshold
):
    comparison = set_crowds.DeltaJaccard(threshold, block_size=8)
    deltas = comparison.centred(to_sorted_arrays(sample), to_sorted_arrays(sets))
    payloads = pa.array(
        {
            "size": size,
            "stake": centre_size / 2 - len(missing),
            "differences": np.concatenate([missing, added]),
        }
        for _, size, centre_size, missing, added in zip(*deltas.values())
    )
    expected = np.array(
        [[len(a & b) / len(a | b) >= threshold for b in sets] for a in sets]
    )
    assert (comparison.links(payloads) == expected).all()
    assert (comparison.links(payloads, payloads[-1:]) == expected[:, -1:]).all()
    assert expected[np.ix_(deltas["core"], deltas["core"])].all()
