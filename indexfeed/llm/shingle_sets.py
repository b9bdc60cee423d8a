"""Build the word shingle set of each distinct text, sorted by exact document frequency, rarest first.

Texts are hash-partitioned into chunks, which look up document frequencies in a :class:`indexfeed.llm.tally.Tally`.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexfeed.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    row_sums,
    mark_run_starts,
)
from indexfeed.llm.frames import estimate_group_count, settle
from indexfeed.llm.tally import REQUEST_SCHEMA, Tally
from indexfeed.llm.texts import (
    WHITESPACE_DELIMITED,
    iter_text_slices,
    hash_shingles,
    split_words,
    text_key,
    encode_utf8,
)
from indexfeed.storage import release

CHUNK_BYTES = 8 << 20


def build_shingle_sets(
    docs: DataFrame, total_bytes: int, words: int, threshold: Fraction
) -> DataFrame:
    """Materialize one row per distinct text with its ``key``, a ``set_id`` and the ``size`` of its shingle set.

    Shingles unique to one text cannot be in any intersection, so ``shared`` lists only the others,
    rarest first. The list is empty if there are too few of them to reach ``threshold``. ``list_entries`` is
    the total length of the posting lists for the set's prefix.
    """
    tally = Tally.between(
        estimate_group_count(docs.sparkSession, total_bytes, CHUNK_BYTES)
    )

    def assign_chunks() -> DataFrame:
        keyed = docs.select(text_key().alias("key"), encode_utf8().alias("text"))
        deduplicated = keyed.mapInArrow(_deduplicate_partition, keyed.schema)
        return deduplicated.withColumn("chunk", F.pmod(F.xxhash64("key"), tally.chunks))

    def request_frequencies(chunk: pa.Table) -> pa.Table:
        return tally.ask(chunk["chunk"][0].as_py(), _build_chunk_sets(chunk, words)[1])

    def sort_shingles(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        keys, hashes, sizes = _build_chunk_sets(chunk, words)
        return _order_by_rarity(
            keys, hashes, sizes, tally.totals(hashes, responses), threshold
        )

    responses = tally.answer(
        assign_chunks()
        .groupBy("chunk")
        .applyInArrow(request_frequencies, REQUEST_SCHEMA)
    )
    cogrouped = assign_chunks().groupBy("chunk").cogroup(responses.groupBy("sender"))
    shingle_sets = cogrouped.applyInArrow(
        sort_shingles, "key binary, size long, shared array<long>, list_entries long"
    )
    shingle_sets = settle(
        shingle_sets.withColumn("set_id", F.monotonically_increasing_id())
    )
    release(responses)
    return shingle_sets


def _deduplicate_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within a partition so that a heavily duplicated text does not skew its chunk."""
    seen: set[bytes] = set()
    for batch in rows:
        if len(seen) > 1_000_000:
            seen.clear()
        yield batch.filter(_mark_unseen_keys(batch["key"], seen))


def _mark_unseen_keys(keys: pa.Array, seen: set[bytes]) -> np.ndarray:
    is_new = np.zeros(len(keys), bool)
    for i, key in enumerate(keys.to_pylist()):
        is_new[i] = key not in seen
        seen.add(key)
    return is_new


def _build_chunk_sets(
    chunk: pa.Table, words: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the keys, distinct shingle hashes and set sizes of the distinct texts in a chunk."""
    chunk = chunk.filter(_mark_unseen_keys(chunk["key"], set()))
    texts = chunk["text"].combine_chunks()
    hashes, sizes = [], []
    for row_slice in iter_text_slices(texts):
        slice_hashes, counts = hash_shingles(
            split_words(texts[row_slice], WHITESPACE_DELIMITED), words
        )
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist(), strict=False):
            slice_hashes[start:end].sort()
        is_first = mark_run_starts(slice_hashes, lengths_to_row_indices(counts))
        hashes.append(slice_hashes[is_first])
        sizes.append(row_sums(is_first, offsets))
    return chunk["key"].combine_chunks(), np.concatenate(hashes), np.concatenate(sizes)


def _order_by_rarity(
    keys: pa.Array,
    hashes: np.ndarray,
    sizes: np.ndarray,
    doc_freqs: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    shared_counts = row_sums(doc_freqs > 1, lengths_to_offsets(sizes))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    shared_counts[shared_counts < min_overlap] = 0
    shared_idx = np.flatnonzero((doc_freqs > 1) & np.repeat(shared_counts > 0, sizes))
    shared_idx = shared_idx[
        np.lexsort(
            (
                hashes[shared_idx],
                doc_freqs[shared_idx],
                lengths_to_row_indices(shared_counts),
            )
        )
    ]
    prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0) * (
        shared_counts > 0
    )
    posting_counts = row_sums(
        doc_freqs[shared_idx][
            ranges(lengths_to_offsets(shared_counts)[:-1], prefix_lengths)
        ],
        lengths_to_offsets(prefix_lengths),
    )
    shared_shingles = list_array(shared_counts, hashes[shared_idx].view(np.int64))
    return pa.table(
        {
            "key": keys,
            "size": sizes,
            "shared": shared_shingles,
            "list_entries": posting_counts,
        }
    )
