import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from indexfeed.llm import overlaps as overlaps_module
from indexfeed.llm.overlaps import label_components, overlaps

blocks = st.lists(st.sets(st.integers(-20, 20)), min_size=1, max_size=30)


def assert_exact_overlaps(left_sets, right_sets):
    columns = (
        pa.chunked_array([[list(values) for values in block]], pa.list_(pa.int64()))
        for block in (left_sets, right_sets)
    )
    assert overlaps(*columns).tolist() == [
        [len(left & right) for right in right_sets] for left in left_sets
    ]


@settings(deadline=None, database=None)
@given(blocks, blocks)
def test_overlaps_match_set_intersection_sizes(left_sets, right_sets):
    assert_exact_overlaps(left_sets, right_sets)


def test_overlaps_accumulate_across_batches_of_short_and_long_posting_lists(
    monkeypatch,
):
    monkeypatch.setattr(overlaps_module, "_PAIRS_AT_ONCE", 50)
    monkeypatch.setattr(overlaps_module, "_LISTS_AT_ONCE", 7)
    rng = random.Random(2)
    sets = [
        {*rng.sample(range(30), 15), *rng.sample(range(100, 3_000), 40)}
        for _ in range(230)
    ]
    assert_exact_overlaps(sets[:100], sets[100:])


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24))))
def test_labels_each_node_with_min_id_of_its_connected_component(edges):
    expected = list(range(25))
    for edge in edges:
        low, high = sorted(expected[node] for node in edge)
        expected = [low if label == high else label for label in expected]
    assert (
        label_components(25, *np.array(edges, np.int64).reshape(-1, 2).T).tolist()
        == expected
    )
