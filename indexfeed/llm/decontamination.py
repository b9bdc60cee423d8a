"""Detect benchmark contamination in a corpus using a prefix-filtered shingle join.

Each window of a benchmark item is a set of word shingles with their offsets, ordered by ascending corpus
frequency. Any document span that matches the window must contain a shingle from its *prefix*, the few
rarest shingles, so only those are joined with the documents. Each match determines a candidate span,
which is checked against the document bounds and then verified word by word.

The benchmark stays distributed, so it can be any size. The corpus is scanned once for shingle frequencies and once
for matches, and a Bloom filter prunes nearly all irrelevant shingles before both shuffles. Only hashes and matches
are materialized, never the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexfeed.llm.arrays import (
    iter_batch_slices,
    list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    struct_array,
)
from indexfeed.llm.bloom import MAX_BYTES, BloomFilter
from indexfeed.llm.frames import left_join_lookup
from indexfeed.llm.texts import (
    ALPHANUMERIC,
    Words,
    hash_ngrams,
    apply_text_udf,
    iter_text_slices,
    split_words,
    text_key,
    encode_utf8,
)
from indexfeed.operators.joins import lookup_join
from indexfeed.storage import materialize, scratch_scope

SHINGLE_WORDS = 3

_PREFIX_SCHEMA = "shingle long, offset int, window long, words array<long>, changes int, item_id string"
# ``context`` holds the words around a shingle that a window could cover; ``before`` is how many precede the shingle.
_MATCH_SCHEMA = (
    "key binary, shingle long, position int, before int, context array<long>"
)
# Maximum number of window or context words a task expands in memory at once.
_WORDS_PER_BATCH = 1 << 20


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_changes: int = 0,
    filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (sorted matched word positions) and ``items`` (sorted matching item ids).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Words are runs of
    letters, digits and non-ASCII characters, with A-Z lowercased. A document word is a hit if it falls
    inside an occurrence of a window. Up to ``max_changes`` words of an occurrence may differ, capped so that
    one shingle always stays intact. ``filter_bytes`` limits the Bloom filter size and does not affect results.

    Null text in either table has no words. Item ids are cast to strings, with null treated as the empty
    string, and deduplicated. Each document row is evaluated independently, and a task needs memory for about
    30 times the size of a very long text. An empty benchmark produces no hits, an empty corpus stays empty, and
    existing columns with the output names are overwritten.
    """
    with scratch_scope() as scope:
        occurrences, window_items = _find_window_occurrences(
            docs, benchmark, window, max_changes, filter_bytes
        )
        span_positions = F.transform(
            F.collect_set(F.struct("start", "last")),
            lambda span: F.sequence(span.start, span.last),
        )
        hit_positions = occurrences.groupBy("key").agg(
            F.sort_array(F.array_distinct(F.flatten(span_positions))).alias("hit_words")
        )
        items_by_key = lookup_join(
            occurrences.select("key", "window").distinct(), window_items, ["window"]
        ).groupBy("key")
        hits = scope.keep(
            hit_positions.join(
                items_by_key.agg(F.sort_array(F.collect_set("item_id")).alias("items")),
                "key",
            )
        )
    n_words = apply_text_udf(
        lambda texts: pa.array(split_words(texts, ALPHANUMERIC).counts), "long"
    )
    annotated = left_join_lookup(docs.withColumn("n_words", n_words), text_key(), hits)
    return annotated.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_words", "items")}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_changes: int = 0
) -> DataFrame:
    """Return the rows with no benchmark match, with their columns unchanged.

    A Bloom filter of contaminated text keys lets nearly all clean rows skip the shuffle. Only the rest are anti-joined.
    """
    with scratch_scope() as scope:
        contaminated_keys = scope.keep(
            _find_window_occurrences(docs, benchmark, window, max_changes, MAX_BYTES)[0]
            .select("key")
            .distinct()
        )
    bloom_filter = BloomFilter.of(contaminated_keys.select(F.xxhash64("key")))

    def might_be_contaminated(hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.bincount(bloom_filter.passing(hashes.to_numpy()), minlength=len(hashes))
            > 0
        )

    rows = docs.select(F.struct("*").alias("row"), text_key().alias("key"))
    is_candidate = F.arrow_udf(might_be_contaminated, "boolean").asNondeterministic()(
        F.xxhash64("key")
    )
    return (
        rows.filter(~is_candidate)
        .unionByName(
            rows.filter(is_candidate).join(contaminated_keys, "key", "left_anti")
        )
        .select("row.*")
    )


def _find_window_occurrences(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    max_changes: int,
    filter_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the occurrences (text ``key``, ``window``, ``start`` and ``last`` word) and a window-to-item mapping."""
    texts = docs.select(text_key().alias("key"), encode_utf8().alias("text"))
    hashed = apply_text_udf(
        partial(_hash_benchmark_items, window=window),
        "words array<long>, shingles array<long>",
    ).alias("hashed")
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), hashed
    )
    items = materialize(
        items.select("item_id", "hashed.*", F.xxhash64("hashed.words").alias("item"))
    )
    shingle_size = F.least(F.size("words"), F.lit(min(window, SHINGLE_WORDS)))
    sizes = [
        row[0] for row in items.select(shingle_size).distinct().collect() if row[0]
    ]

    shingles = items.dropDuplicates(["item"]).select(
        "item", F.posexplode("shingles").alias("place", "shingle")
    )
    count_fn = partial(
        _count_shingles,
        wanted=BloomFilter.of(items.select(F.explode("shingles")), filter_bytes),
        sizes=sizes,
    )
    counts_by_shingle = (
        texts.select("text")
        .mapInArrow(count_fn, "shingle long, uses long")
        .groupBy("shingle")
    )
    counts_by_item = lookup_join(
        shingles, counts_by_shingle.agg(F.sum("uses").alias("uses")), ["shingle"]
    ).groupBy("item")
    items_with_counts = lookup_join(
        items,
        counts_by_item.agg(F.collect_list(F.struct("place", "uses")).alias("used")),
        ["item"],
        "left",
    )
    prefixes = materialize(
        items_with_counts.mapInArrow(
            partial(_build_prefixes, window=window, max_changes=max_changes),
            _PREFIX_SCHEMA,
        )
    )

    prefix_filter = BloomFilter.of(prefixes.select("shingle"), filter_bytes)
    matches = texts.mapInArrow(
        partial(_matches, wanted=prefix_filter, sizes=sizes, window=window),
        _MATCH_SCHEMA,
    )
    candidates = lookup_join(matches, prefixes.drop("item_id").distinct(), ["shingle"])
    context_offset = F.col("before") - F.col("offset")
    length = F.size("words")
    span = F.slice("context", context_offset + 1, length)
    is_match = span == F.col("words")
    if max_changes:
        is_match = F.size(
            F.array_remove(F.zip_with(span, "words", lambda a, b: a == b), True)
        ) <= F.col("changes")
    occurrences = candidates.filter(
        F.when(
            (context_offset >= 0) & (context_offset + length <= F.size("context")),
            is_match,
        )
    )
    start = F.col("position") - F.col("offset")
    occurrences = occurrences.select(
        "key", "window", start.alias("start"), (start + length - 1).alias("last")
    )
    return materialize(occurrences), prefixes.select("window", "item_id").distinct()


def _hash_benchmark_items(texts: pa.Array, window: int) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC)
    sizes = np.minimum(words.counts, min(window, SHINGLE_WORDS))
    shingle_counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
    shingles = _hash_ngrams_at(
        words.hashes,
        ranges(words.offsets[:-1], shingle_counts),
        np.repeat(sizes, shingle_counts),
    )
    word_hashes = words.hashes.view(np.int64)
    return struct_array(
        words=list_array(words.counts, word_hashes),
        shingles=list_array(shingle_counts, shingles),
    )


def _filter_shingles(
    words: Words, wanted: BloomFilter, sizes: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and hashes of the shingles that pass the Bloom filter, for each shingle size."""
    for size in sizes:
        shingles = hash_ngrams(words.hashes, size).view(np.int64)
        positions = wanted.passing(shingles)
        yield positions, shingles[positions]


def _count_shingles(
    rows: Iterator[pa.RecordBatch], wanted: BloomFilter, sizes: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for text_slice in iter_text_slices(batch["text"]):
            for _, shingles in _filter_shingles(
                split_words(batch["text"][text_slice], ALPHANUMERIC), wanted, sizes
            ):
                yield pa.record_batch(
                    list(np.unique(shingles, return_counts=True)), ["shingle", "uses"]
                )


def _build_prefixes(
    rows: Iterator[pa.RecordBatch], window: int, max_changes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rarest shingles of each window as its prefix.

    A changed word affects at most :data:`SHINGLE_WORDS` shingles, so a prefix needs ``SHINGLE_WORDS * changes + 1``.
    """
    for batch in rows:
        for batch_slice in iter_batch_slices(
            _list_lengths(batch["words"]), _WORDS_PER_BATCH // window
        ):
            items = batch[batch_slice]
            word_counts = _list_lengths(items["words"])
            shingle_offsets = lengths_to_offsets(_list_lengths(items["shingles"]))
            words, shingles = (
                items[name].flatten().to_numpy() for name in ("words", "shingles")
            )
            frequencies = np.zeros(len(shingles), np.int64)
            corpus_counts = items["used"].flatten()
            item_offsets = np.repeat(shingle_offsets[:-1], _list_lengths(items["used"]))
            frequencies[item_offsets + corpus_counts.field("place").to_numpy()] = (
                corpus_counts.field("uses").to_numpy()
            )

            windows_per_item = np.where(
                word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
            )
            item_indices = lengths_to_row_indices(windows_per_item)
            starts = ranges(lengths_to_offsets(word_counts)[:-1], windows_per_item)
            lengths = np.minimum(word_counts, window)[item_indices]
            shingles_per_window = lengths - np.minimum(lengths, SHINGLE_WORDS) + 1
            allowed_changes = np.minimum(
                max_changes, (shingles_per_window - 1) // SHINGLE_WORDS
            )
            window_indices = lengths_to_row_indices(shingles_per_window)
            offsets = ranges(0, shingles_per_window)
            shingle_indices = (
                ranges(shingle_offsets[:-1], windows_per_item)[window_indices] + offsets
            )
            prefix_indices = np.lexsort((frequencies[shingle_indices], window_indices))[
                offsets <= SHINGLE_WORDS * allowed_changes[window_indices]
            ]
            prefix_windows = window_indices[prefix_indices]
            yield pa.record_batch(
                {
                    "shingle": shingles[shingle_indices[prefix_indices]],
                    "offset": offsets[prefix_indices].astype(np.int32),
                    "window": _hash_ngrams_at(words.view(np.uint64), starts, lengths)[
                        prefix_windows
                    ],
                    "words": list_array(
                        lengths[prefix_windows],
                        words[ranges(starts[prefix_windows], lengths[prefix_windows])],
                    ),
                    "changes": allowed_changes[prefix_windows].astype(np.int32),
                    "item_id": items["item_id"].take(item_indices[prefix_windows]),
                }
            )


def _matches(
    rows: Iterator[pa.RecordBatch], wanted: BloomFilter, sizes: list[int], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for text_slice in iter_text_slices(batch["text"]):
            words = split_words(batch["text"][text_slice], ALPHANUMERIC)
            for positions, shingles in _filter_shingles(words, wanted, sizes):
                text_indices = np.searchsorted(words.offsets, positions, "right") - 1
                starts = np.maximum(positions - window + 1, words.offsets[text_indices])
                lengths = (
                    np.minimum(positions + window, words.offsets[text_indices + 1])
                    - starts
                )
                for batch_slice in iter_batch_slices(lengths, _WORDS_PER_BATCH):
                    context = words.hashes[
                        ranges(starts[batch_slice], lengths[batch_slice])
                    ].view(np.int64)
                    yield pa.record_batch(
                        {
                            "key": batch["key"][text_slice].take(
                                text_indices[batch_slice]
                            ),
                            "shingle": shingles[batch_slice],
                            "position": (
                                positions[batch_slice]
                                - words.offsets[text_indices[batch_slice]]
                            ).astype(np.int32),
                            "before": (
                                positions[batch_slice] - starts[batch_slice]
                            ).astype(np.int32),
                            "context": list_array(lengths[batch_slice], context),
                        }
                    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _hash_ngrams_at(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for size in np.unique(sizes).tolist():
        ngram_hashes[sizes == size] = hash_ngrams(hashes, size)[starts[sizes == size]]
    return ngram_hashes.view(np.int64)
