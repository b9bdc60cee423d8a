"""Find long repeated byte strings in a corpus using incrementally built suffix arrays.

Each batch gets a sparse suffix array containing only the suffixes that start at *anchors*. Anchors are
content-defined, so two equal strings of ``min_length`` bytes have an anchor at the same offset. The array is
merge-scanned against the existing levels: a long match can only occur where adjacent suffixes share a prefix.
The array then becomes a new level, and levels of equal rank are compacted, so ``n`` batches are stored in about
``log2(n)`` levels.

All levels are hash-partitioned into *ranges* by the low bits of the suffix hash and sorted within each range. Only the
new batch is shuffled. Each task reads its range of every level directly from storage and merges the sorted runs.
The number of ranges doubles as the index grows, so one range of an older level may cover several current ranges.

:mod:`indexfeed.llm.repeats` extends the matches to their exact byte boundaries.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexfeed.llm.arrays import ODD, mark_run_starts
from indexfeed.llm.frames import free_shuffle_files, estimate_group_count
from indexfeed.llm.texts import (
    flatten_bytes,
    hash_spans,
    sliding_uint64_windows,
    iter_text_slices,
    encode_utf8,
)
from indexfeed.storage import Folder, staged, generate_unique_name

# Length in bytes of the suffix prefix that is stored and used as the sort key.
SUFFIX_DEPTH = 48

# Approximate upper bound on the entries merged by one task, across all levels.
RANGE_ENTRIES = 250_000

_SUFFIX_SCHEMA = "suffix binary, owner long, position long, repeats boolean"
_MATCH_SCHEMA = "owner long, position long"
# Each step outputs two kinds of rows: suffix array entries, and matches, whose suffix is null.
_OUTPUT_SCHEMA = "kind string, suffix binary, owner long, position long"
_SORT_COLUMNS = ("suffix", "owner", "position")
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Anchors:
    """Anchor positions in a byte buffer. Anchor ``i`` covers ``windows[i]`` windows, starting at ``first[i]``."""

    text: np.ndarray
    position: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    key: np.ndarray


class _Level(NamedTuple):
    """A level of ``2 ** rank`` batches stored in the folder ``name``, with one entry per distinct suffix."""

    rank: int
    name: str
    ranges: int
    entries: int


class SuffixIndex:
    """Suffix array levels and matches persisted in one folder. Reopening it resumes after the last committed batch.

    Each batch commits by writing a new manifest, so an interrupted batch leaves the index unchanged and can be
    retried. Compacted levels remain on disk but are dropped from the manifest. Only one writer at a time is
    supported, and the folder must be accessible to Arrow on the executors.
    """

    def __init__(self, spark: SparkSession, path: str, min_length: int = 400) -> None:
        if min_length < SUFFIX_DEPTH:
            raise ValueError(f"min_length must be at least {SUFFIX_DEPTH}")
        self.spark = spark
        self.min_length = min_length
        self._folder = Folder(spark, path)
        self._levels: list[_Level] = []
        self._matches: list[str] = []
        if commit_markers := [
            name for name in self._folder.names() if name.endswith(".done")
        ]:
            state = json.loads(
                self._folder.read_names(max(commit_markers).removesuffix(".done"))[0]
            )
            if state["min_length"] != min_length:
                raise ValueError(
                    f"{path} was built for matches of {state['min_length']} bytes"
                )
            self._levels = [_Level(*level) for level in state["levels"]]
            self._matches = state["matches"]

    @property
    def ranks(self) -> list[int]:
        """The rank of each level, oldest first. A level of rank ``r`` holds ``2 ** r`` batches."""
        return [level.rank for level in self._levels]

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record its matches, both within the batch and against earlier batches."""
        texts = docs.select(owner().alias("owner"), encode_utf8().alias("text"))
        levels = list(self._levels)
        rank = 0
        batch_name = f"batch-{generate_unique_name()}"
        while levels and levels[-1].rank == rank:
            levels.pop()
            rank += 1
        with staged(
            texts.mapInArrow(
                partial(_extract_suffixes, min_length=self.min_length), _SUFFIX_SCHEMA
            )
        ) as suffixes:
            num_entries = suffixes.count() + sum(
                level.entries for level in self._levels
            )
            min_ranges = (
                1
                << (
                    estimate_group_count(self.spark, num_entries, RANGE_ENTRIES) - 1
                ).bit_length()
            )
            ranges = max([min_ranges, *(level.ranges for level in self._levels)])
            merge = partial(
                _merge_range,
                folder=self._folder.arrow_uri,
                levels=self._levels,
                ranges=ranges,
                rank=rank,
            )

            def merge_range(key: tuple, new_rows: pa.Table) -> pa.Table:
                return merge(key[0].as_py(), new_rows)

            # A range with no new suffixes may still have levels to compact.
            all_ranges = self.spark.range(ranges).select(F.col("id").alias("hash"))
            new_rows = _sort_suffixes(suffixes).mapInArrow(_scan_batch, _OUTPUT_SCHEMA)
            new_rows = new_rows.withColumn(
                "hash",
                F.expr(
                    "if(kind = 'entry', xxhash64(suffix), xxhash64(owner, position))"
                ),
            )
            routed = new_rows.unionByName(all_ranges, allowMissingColumns=True)
            routed = routed.withColumn(
                "range", F.col("hash").bitwiseAND(ranges - 1)
            ).repartition(2 * ranges, "range")
            merged = routed.groupBy("range").applyInArrow(
                merge_range, f"{_OUTPUT_SCHEMA}, hash long, range long"
            )
            writer = merged.sortWithinPartitions(
                "kind", "range", "suffix"
            ).write.option("compression", "zstd")
            writer.partitionBy("kind", "range").parquet((self._folder / batch_name).uri)
        levels.append(
            _Level(rank, batch_name, ranges, self._read([batch_name], "entry").count())
        )
        matches = [*self._matches, batch_name]

        manifest = f"manifest-{len(matches):08d}"
        state = {"min_length": self.min_length, "levels": levels, "matches": matches}
        self._folder.write_names(manifest, [json.dumps(state)])
        self._folder.mark(f"{manifest}.done")
        self._levels, self._matches = levels, matches
        free_shuffle_files(self.spark)

    def matches(self) -> DataFrame:
        """Return the ``owner`` and ``position`` of candidate suffixes for long matches, with no false negatives."""
        return self._read(self._matches, "match")

    def _read(self, batch_names: Sequence[str], kind: str) -> DataFrame:
        folders = [self._folder / f"{name}/kind={kind}" for name in batch_names]
        if paths := [folder.uri for folder in folders if folder.exists()]:
            return (
                self.spark.read.schema(_MATCH_SCHEMA)
                .option("recursiveFileLookup", True)
                .parquet(*paths)
            )
        return self.spark.createDataFrame([], _MATCH_SCHEMA)


def owner() -> Column:
    """Return the numeric id that a document's suffixes are stored under. Collisions only add extra candidates."""
    return F.coalesce(F.col("doc_id").try_cast("long"), F.xxhash64("text"))


def find_anchors(data: bytes, offsets: np.ndarray, min_length: int) -> Anchors:
    """Select an anchor (minimizer) for every window of ``min_length`` bytes within a text.

    The anchor is the position with the lowest eight-byte hash among those with at least :data:`SUFFIX_DEPTH` bytes
    remaining in the window. Ties go to the leftmost position. Adjacent windows usually share an anchor.
    """
    num_candidates = min_length - SUFFIX_DEPTH + 1
    minimizers = (sliding_uint64_windows(data) * ODD) & ~_POSITION_MASK | np.arange(
        len(data), dtype=np.uint64
    )
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    starts = np.flatnonzero(mark_run_starts(minimizers))
    positions = (minimizers[starts] & _POSITION_MASK).view(np.int64)
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(minimizers))[: len(starts)],
        offsets[text_indices + 1] - min_length + 1,
    )
    starts = np.maximum(starts, offsets[text_indices])
    is_valid = ends > starts
    positions = positions[is_valid]
    keys = hash_spans(data, positions, np.full(len(positions), SUFFIX_DEPTH))
    return Anchors(
        text_indices[is_valid],
        positions,
        starts[is_valid],
        (ends - starts)[is_valid],
        keys,
    )


def _extract_suffixes(
    rows: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's anchor suffixes, deduplicated by prefix. ``repeats`` flags those that had duplicates."""
    for batch in rows:
        for text_slice in iter_text_slices(batch["text"]):
            data, offsets = flatten_bytes(batch["text"][text_slice])
            anchors = find_anchors(data, offsets, min_length)
            order = np.lexsort((anchors.key, anchors.text))
            run_starts = np.flatnonzero(
                mark_run_starts(anchors.text[order], anchors.key[order])
            )
            text_indices, positions = (
                anchors.text[order[run_starts]],
                anchors.position[order[run_starts]],
            )
            yield pa.record_batch(
                {
                    "suffix": pa.array(
                        [
                            data[start : start + SUFFIX_DEPTH]
                            for start in positions.tolist()
                        ],
                        pa.binary(),
                    ),
                    "owner": batch["owner"][text_slice].take(text_indices),
                    "position": positions - offsets[text_indices],
                    "repeats": np.diff(run_starts, append=len(order)) > 1,
                }
            )


def _sort_suffixes(suffixes: DataFrame) -> DataFrame:
    """Sort suffixes globally. The sort key includes the owner to avoid skew when many documents share a suffix."""
    return suffixes.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )


def _scan_batch(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the matches within a sorted batch, plus one entry per run of equal suffixes.

    A run that spans two tasks produces two entries, which are later shuffled to the same range.
    """
    for batch in rows:
        suffix = batch["suffix"]
        is_run_start = np.append(
            True, pc.not_equal(suffix[1:], suffix[:-1]).to_numpy(zero_copy_only=False)
        )
        is_unique = (
            is_run_start
            & np.append(is_run_start[1:], True)
            & ~batch["repeats"].to_numpy(zero_copy_only=False)
        )
        is_new_location = (
            mark_run_starts(batch["owner"].to_numpy(), batch["position"].to_numpy())
            | is_run_start
        )
        table = pa.Table.from_batches([batch.drop_columns("repeats")])
        yield from _build_output_table(
            table.filter(is_run_start), table.filter(is_new_location & ~is_unique)
        ).to_batches()


def _merge_range(
    number: int,
    routed: pa.Table,
    folder: str,
    levels: Sequence[_Level],
    ranges: int,
    rank: int,
) -> pa.Table:
    """Merge-scan one range of the batch against the corresponding range of every level.

    Returns the matches (runs of equal suffixes that include a row from the batch) and the entries of the batch and
    the last ``rank`` levels, compacted into one array.
    """
    columns = ["suffix", "owner", "position", "hash"]
    new_entries, batch_matches = (
        routed.filter(pc.field("kind") == kind).select(columns)
        for kind in ("entry", "match")
    )
    fs, root = FileSystem.from_uri(folder)
    runs, ages = [new_entries.sort_by("suffix")], [0]
    for age, level in enumerate(reversed(levels), start=1):
        selector = FileSelector(
            f"{root}/{level.name}/kind=entry/range={number % level.ranges}",
            allow_not_found=True,
        )
        for file in fs.get_file_info(selector):
            if file.extension == "parquet":
                run = (
                    pq.ParquetFile(file.path, filesystem=fs)
                    .read(columns, use_threads=False)
                    .cast(new_entries.schema)
                )
                runs.append(run.filter(run["hash"].to_numpy() % ranges == number))
                ages.append(age)

    entries = pa.concat_tables(runs)
    suffixes = np.frombuffer(
        flatten_bytes(entries["suffix"].combine_chunks())[0], f"S{SUFFIX_DEPTH}"
    )
    # For byte strings, the stable sort is a merge sort that detects presorted runs and only merges them.
    order = np.argsort(suffixes, kind="stable")
    age, run = (
        np.repeat(ages, [len(run) for run in runs])[order],
        np.cumsum(mark_run_starts(suffixes[order])) - 1,
    )
    is_match = (np.bincount(run) > 1) & (np.bincount(run, age == 0) > 0)
    compaction_indices = np.flatnonzero(age <= rank)
    level = entries.take(
        order[compaction_indices[mark_run_starts(run[compaction_indices])]]
    )
    merged = _build_output_table(
        level, pa.concat_tables([batch_matches, entries.take(order[is_match[run]])])
    )
    return merged.append_column("range", pa.repeat(number, len(merged)))


def _build_output_table(entries: pa.Table, matches: pa.Table) -> pa.Table:
    matches = matches.set_column(0, "suffix", pa.nulls(len(matches), pa.binary()))
    tables = {"entry": entries, "match": matches}
    return pa.concat_tables(
        rows.add_column(0, "kind", pa.repeat(kind, len(rows)))
        for kind, rows in tables.items()
    )
