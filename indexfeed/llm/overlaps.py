"""Exact pairwise intersection sizes between two blocks of sets, and connected components, computed within one task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from indexfeed.llm.arrays import (
    iter_batch_slices,
    lengths_to_row_indices,
    ranges,
    mark_run_starts,
)

# Approximate number of multiplications a matrix product performs in the time it takes to scan one pair of postings.
_MATMUL_SPEEDUP = 256
_PAIRS_AT_ONCE = 1 << 20
_LISTS_AT_ONCE = 2_048


@dataclass(frozen=True)
class _Lists:
    """An inverted index over a block of sets. Each value's posting list is a slice of the set IDs in ``holders``."""

    sets: int
    holders: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, sets: pa.ChunkedArray) -> "_Lists":
        values = pc.list_flatten(sets).to_numpy()
        order = np.argsort(values)
        starts = np.flatnonzero(mark_run_starts(values[order]))
        set_ids = lengths_to_row_indices(pc.list_value_length(sets).to_numpy())[order]
        return cls(
            len(sets),
            set_ids,
            values[order[starts]],
            starts,
            np.diff(starts, append=len(values)),
        )

    def __getitem__(self, indices: np.ndarray) -> "_Lists":
        return _Lists(
            self.sets,
            self.holders,
            self.values[indices],
            self.starts[indices],
            self.lengths[indices],
        )

    def entries(self) -> np.ndarray:
        return self.holders[ranges(self.starts, self.lengths)]

    def indicators(self) -> np.ndarray:
        matrix = np.zeros((len(self.values), self.sets), np.float32)
        matrix[lengths_to_row_indices(self.lengths), self.entries()] = 1
        return matrix


def overlaps(left_sets: pa.ChunkedArray, right_sets: pa.ChunkedArray) -> np.ndarray:
    """Return the pairwise intersection sizes of ``left_sets`` and ``right_sets``. Sets must not contain duplicates.

    Short posting lists are scanned. Lists that cover much of both blocks are multiplied as indicator matrices, so
    neither unrelated sets nor pages sharing a template require a set comparison for every pair.
    """
    rows = _Lists.of(left_sets)
    columns = _Lists.of(right_sets)
    _, row_matches, column_matches = np.intersect1d(
        rows.values, columns.values, assume_unique=True, return_indices=True
    )
    rows = rows[row_matches]
    columns = columns[column_matches]
    overlap_counts = np.zeros((rows.sets, columns.sets), np.int64)
    pair_counts = rows.lengths * columns.lengths
    is_long = pair_counts * _MATMUL_SPEEDUP > overlap_counts.size
    short_indices = np.flatnonzero(~is_long)
    long_indices = np.flatnonzero(is_long)
    for batch in iter_batch_slices(pair_counts[short_indices], _PAIRS_AT_ONCE):
        overlap_counts += _count_overlaps_by_scan(
            rows[short_indices[batch]], columns[short_indices[batch]]
        )
    for start in range(0, len(long_indices), _LISTS_AT_ONCE):
        batch = long_indices[start : start + _LISTS_AT_ONCE]
        overlap_counts += (
            rows[batch].indicators().T @ columns[batch].indicators()
        ).astype(np.int64)
    return overlap_counts


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component.

    Node IDs start at 0, and ``src`` and ``dst`` hold the endpoints of each undirected edge.
    """
    labels = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_labels := labels[labels]) != labels).any():
            labels = next_labels
        src, dst = labels[src], labels[dst]
    return labels


def _count_overlaps_by_scan(rows: _Lists, columns: _Lists) -> np.ndarray:
    matching_lists = columns[lengths_to_row_indices(rows.lengths)]
    flat_indices = (
        np.repeat(rows.entries() * columns.sets, matching_lists.lengths)
        + matching_lists.entries()
    )
    return np.bincount(flat_indices, minlength=rows.sets * columns.sets).reshape(
        rows.sets, columns.sets
    )
