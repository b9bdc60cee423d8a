"""Exact substring deduplication: remove long repeated byte strings from a corpus using suffix index matches.

The *context* of a matched anchor is the byte range covered by all substrings with that anchor. Anchors of
equal substrings start with the same bytes, so only contexts that share this key need to be compared.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexfeed.llm.arrays import (
    ODD,
    list_array,
    merge_spans,
    mix64,
    lengths_to_row_indices,
    ranges,
    mark_run_starts,
    struct_array,
)
from indexfeed.llm.frames import (
    left_join_lookup,
    estimate_group_count,
    settle,
    unique_column_name,
    with_struct_fields,
)
from indexfeed.llm.suffix_index import SuffixIndex, find_anchors, owner
from indexfeed.llm.texts import (
    flatten_bytes,
    sliding_uint64_windows,
    iter_text_slices,
    text_key,
    encode_utf8,
)
from indexfeed.operators.joins import lookup_join
from indexfeed.storage import materialize, scratch_scope

# Number of contexts a task compares at once. Hot keys with more contexts are split into slices.
CONTEXTS_PER_SLICE = 12_000

# Each row covers ``windows`` consecutive substrings, beginning at offset ``first`` in the text.
_CONTEXT_SCHEMA = "text_key binary, first long, windows long, key long, context binary, repeated boolean"
_COMPARISON_SCHEMA = (
    "text_key binary, first long, windows long, key long, digest long, repeated boolean"
)
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame, index: SuffixIndex, slice_contexts: int = CONTEXTS_PER_SLICE
) -> DataFrame:
    """Add the ``removed`` byte spans and remaining ``kept`` bytes to each document. All documents must be in ``index``.

    A byte is removed if it lies in a substring of ``index.min_length`` bytes that also occurs elsewhere, including in
    the same document. Substrings are matched on the original input and never span documents, so every copy of a
    passage is removed, as is the entire text of a duplicate row if it is long enough. Null text is treated as empty.
    Rows with a null or duplicate ``doc_id`` are processed normally. ``kept`` is binary because a span boundary can
    split a multi-byte character. A task needs memory for about 30 times the size of a very long text. Empty input
    gives empty output, and existing columns with the output names are overwritten.
    """

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[row_slice], spans[row_slice])
                for row_slice in iter_text_slices(texts)
            ]
        )

    spans_col = unique_column_name(docs, "spans")
    repeated_spans = find_repeated_spans(docs, index, slice_contexts).withColumnRenamed(
        "spans", spans_col
    )
    result = F.arrow_udf(
        remove_batch_spans, f"removed {_SPANS_SCHEMA}, kept binary"
    ).asNondeterministic()(encode_utf8(), spans_col)
    return with_struct_fields(
        left_join_lookup(docs, text_key(), repeated_spans), result, ["removed", "kept"]
    ).drop(spans_col)


def find_repeated_spans(
    docs: DataFrame, index: SuffixIndex, slice_contexts: int = CONTEXTS_PER_SLICE
) -> DataFrame:
    """Return the ``key`` and duplicated byte ``spans`` of each text that has repeats. Spans may overlap."""
    with scratch_scope() as scope:
        positions = (
            index.matches()
            .groupBy("owner")
            .agg(F.collect_set("position").alias("positions"))
        )
        matched = lookup_join(
            docs.select(owner().alias("owner"), encode_utf8().alias("text")),
            positions,
            ["owner"],
        )
        matched = matched.select("text", "positions", text_key().alias("text_key"))
        contexts = settle(
            matched.mapInArrow(
                partial(_extract_contexts, min_length=index.min_length), _CONTEXT_SCHEMA
            )
        )
        comparisons = settle(
            _compare_by_key(
                contexts.filter("context IS NOT NULL"), index.min_length, slice_contexts
            )
        )

        slice_digests = comparisons.filter("digest IS NOT NULL")
        duplicate_digests = (
            slice_digests.groupBy("key", "digest")
            .count()
            .filter("count > 1")
            .drop("count")
        )
        cross_slice_repeats = lookup_join(
            slice_digests.filter("NOT repeated"),
            duplicate_digests,
            ["key", "digest"],
            "left_semi",
        )
        run_cols = ["text_key", "first", "windows"]
        runs = comparisons.filter("repeated AND digest IS NULL").select(run_cols)
        runs = runs.union(contexts.filter("repeated").select(run_cols)).union(
            cross_slice_repeats.select(run_cols)
        )
        end = F.col("first") + F.col("windows") + (index.min_length - 1)
        span = F.struct(F.col("first").alias("start"), end.alias("end"))
        return scope.keep(
            runs.groupBy(F.col("text_key").alias("key")).agg(
                F.collect_set(span).alias("spans")
            )
        )


def _extract_contexts(
    rows: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the contexts of matched anchors, deduplicated within each slice of texts.

    A duplicated context is marked ``repeated`` as a whole. Its later occurrences are emitted as merged
    runs without their bytes, so duplicate and periodic texts add little shuffle volume.
    """
    for batch in rows:
        for row_slice in iter_text_slices(batch["text"]):
            data, offsets = flatten_bytes(batch["text"][row_slice])
            anchors = find_anchors(data, offsets, min_length)
            positions = batch["positions"][row_slice]
            match_offsets = (
                offsets[pc.list_parent_indices(positions).to_numpy()]
                + positions.flatten().to_numpy()
            )
            anchor_idx = np.flatnonzero(
                np.isin(
                    anchors.key, anchors.key[np.isin(anchors.position, match_offsets)]
                )
            )
            context_starts = anchors.first[anchor_idx]
            window_counts = anchors.windows[anchor_idx]
            distinct_contexts: dict[bytes, int] = {}
            bounds = zip(
                context_starts.tolist(),
                (context_starts + window_counts + min_length - 1).tolist(),
                strict=True,
            )
            first_idx = np.array(
                [
                    distinct_contexts.setdefault(data[start:end], i)
                    for i, (start, end) in enumerate(bounds)
                ],
                np.int64,
            )
            is_first = first_idx == np.arange(len(first_idx))
            starts, ends = merge_spans(
                context_starts[~is_first], (context_starts + window_counts)[~is_first]
            )
            num_merged_runs = len(starts)
            starts = np.append(context_starts[is_first], starts)
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"][row_slice].take(text_idx),
                    "first": starts - offsets[text_idx],
                    "windows": np.append(
                        window_counts[is_first], ends - starts[len(distinct_contexts) :]
                    ),
                    "key": np.append(
                        anchors.key[anchor_idx][is_first].view(np.int64),
                        np.zeros(num_merged_runs, np.int64),
                    ),
                    "context": pa.array(
                        [*distinct_contexts, *[None] * num_merged_runs], pa.binary()
                    ),
                    "repeated": np.append(
                        np.bincount(first_idx, minlength=len(first_idx))[is_first] > 1,
                        np.ones(num_merged_runs, bool),
                    ),
                }
            )


def _compare_by_key(
    contexts: DataFrame, min_length: int, slice_contexts: int
) -> DataFrame:
    """Group contexts by key and compare them, salting hot keys into slices to limit skew."""
    slice_counts = contexts.groupBy("key").agg(
        F.ceil(F.count("*") / slice_contexts).alias("slices")
    )
    hot_keys = materialize(slice_counts.filter("slices > 1"))
    num_groups = estimate_group_count(
        contexts.sparkSession, contexts.count(), slice_contexts // 2
    )
    salt = F.coalesce(F.pmod(F.xxhash64("text_key", "first"), "slices"), F.lit(0))
    salted = contexts.join(hot_keys, "key", "left").withColumn(
        "group", F.pmod(F.xxhash64("key") % num_groups + salt, num_groups)
    )

    def compare_group(group: pa.Table) -> pa.Table:
        return _compare_contexts(group.combine_chunks().to_batches()[0], min_length)

    return salted.groupBy("group").applyInArrow(compare_group, _COMPARISON_SCHEMA)


def _compare_contexts(contexts: pa.RecordBatch, min_length: int) -> pa.Table:
    """Return the runs of substrings that occur more than once under the same key.

    For keys split into slices, also emit each distinct substring's ``digest`` to detect duplicates across slices.
    """
    window_counts = contexts["windows"].to_numpy()
    keys = contexts["key"].to_numpy()
    digests = np.concatenate(
        [
            _hash_substrings(contexts["context"][row_slice], min_length)
            for row_slice in iter_text_slices(contexts["context"], 1 << 18)
        ]
    )
    context_idx = lengths_to_row_indices(window_counts).astype(np.int32)
    sort_order = np.argsort(digests)
    is_first = mark_run_starts(digests[sort_order], keys[context_idx[sort_order]])
    is_repeated = np.empty(len(sort_order), bool)
    is_repeated[sort_order] = ~(is_first & np.append(is_first[1:], True))

    offsets = ranges(contexts["first"].to_numpy(), window_counts)
    run_starts = np.flatnonzero(mark_run_starts(context_idx, is_repeated))
    run_lengths = np.diff(run_starts, append=len(context_idx))[is_repeated[run_starts]]
    run_starts = run_starts[is_repeated[run_starts]]
    is_sliced = contexts["slices"].is_valid().to_numpy(zero_copy_only=False)
    digest_idx = sort_order[is_first & is_sliced[context_idx[sort_order]]]
    output_idx = np.append(run_starts, digest_idx)
    return pa.table(
        {
            "text_key": contexts["text_key"].take(context_idx[output_idx]),
            "first": offsets[output_idx],
            "windows": np.append(run_lengths, np.ones(len(digest_idx), np.int64)),
            "key": keys[context_idx[output_idx]],
            "digest": pa.array(
                digests[output_idx].view(np.int64),
                mask=np.arange(len(output_idx)) < len(run_starts),
            ),
            "repeated": is_repeated[output_idx],
        }
    )


def _hash_substrings(contexts: pa.Array, length: int) -> np.ndarray:
    """Hash every ``length``-byte substring of each context by repeatedly doubling the window width."""
    data, offsets = flatten_bytes(contexts)
    digests = mix64(sliding_uint64_windows(data))
    width = 8
    while width < length:
        step = min(width, length - width)
        digests = mix64(digests[:-step] * ODD + digests[step:])
        width += step
    return digests[ranges(offsets[:-1], np.diff(offsets) - length + 1)]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    # Pad by one position between texts so that spans from adjacent texts are not merged.
    padded_offsets = offsets[:-1] + np.arange(len(texts))
    base_offsets = padded_offsets[pc.list_parent_indices(spans).to_numpy()]
    starts, ends = merge_spans(
        *(
            base_offsets + spans.flatten().field(name).to_numpy()
            for name in ("start", "end")
        )
    )
    text_idx = np.searchsorted(padded_offsets, starts, "right") - 1
    keep_mask = np.ones(len(data), bool)
    keep_mask[ranges(starts - text_idx, ends - starts)] = False
    cumulative_removed = np.append(
        0, np.cumsum(np.bincount(text_idx, ends - starts, len(texts)))
    ).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer((offsets - cumulative_removed).astype(np.int32)),
        pa.py_buffer(np.frombuffer(data, np.uint8)[keep_mask]),
    ]
    removed_spans = struct_array(
        start=starts - padded_offsets[text_idx], end=ends - padded_offsets[text_idx]
    )
    return struct_array(
        removed=list_array(np.bincount(text_idx, minlength=len(texts)), removed_spans),
        kept=pa.Array.from_buffers(pa.binary(), len(texts), buffers),
    )
