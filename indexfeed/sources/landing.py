"""Read a folder of plain files as a DataFrame of deliveries, or write such a DataFrame out as files.

Spark's built-in file sources keep the listing on the driver and skip empty and hidden files, but an empty correction
file must delete its rows. Folders are therefore listed and read in tasks, so Arrow needs access from the executors.
"""

import math
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexfeed.storage import Folder, materialize

_ENTRY_ARROW_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("length", pa.int64()), ("modified_ms", pa.int64())]
)
_ENTRY_DDL = "file_name string, length bigint, modified_ms bigint"
_LISTING_BATCH_SIZE = 10_000

# Target bytes per task. Each task reads a few files concurrently and buffers only part of its input at a time.
TASK_BYTES = 128 << 20
MAX_BUFFER_BYTES = 8 << 20
_PARALLEL_READS = 4
_MAX_TASKS = 20_000
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPEN_COST_BYTES = 64 << 10


def list_landing(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Return the ``file_name``, ``length`` and ``landed_at`` of each file in a folder that matches ``glob``.

    Matching is case-sensitive, non-recursive and includes empty and hidden files. The listing is eagerly materialized
    in scratch space, so every downstream action sees the same files. No files are opened.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"there is no landing folder at {path}")
    entries_df = _list_entries(spark, folder.arrow_uri, glob)
    return materialize(
        entries_df.select(
            "file_name", "length", F.timestamp_millis("modified_ms").alias("landed_at")
        )
    )


def scan_landing(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Return one delivery row for each file found by :func:`list_landing`.

    ``landed_at`` is the file's modification time and ``file_id`` is a hash of its name and that
    time, so rescanning an unchanged file produces the same delivery.

    Files are opened only if ``content`` is used, after all filters on other columns, and the task count scales with
    the listed size. A file that arrives after the listing is picked up by the next scan. A file replaced after the
    listing returns its new content and counts as a new delivery on the next scan. A missing file raises an error.
    """
    listing_df = list_landing(spark, path, glob)
    cost_bytes = (
        listing_df.agg(F.sum(F.col("length") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    # By default the listing is read with one task per core, regardless of the size of the listed files.
    if (
        num_tasks := min(math.ceil(cost_bytes / TASK_BYTES), _MAX_TASKS)
    ) > spark.sparkContext.defaultParallelism:
        listing_df = listing_df.repartition(num_tasks, "file_name")
    return listing_df.select(
        F.xxhash64("file_name", "landed_at").alias("file_id"),
        F.lit(None).cast("string").alias("folder"),
        "file_name",
        "landed_at",
        _read_content(Folder(spark, path).arrow_uri).alias("content"),
    )


def as_deliveries(
    spark: SparkSession, landing: str | DataFrame, glob: str = "*"
) -> DataFrame:
    """Scan ``landing`` if it is a folder path, or return it unchanged if it is already a DataFrame of deliveries."""
    return (
        landing
        if isinstance(landing, DataFrame)
        else scan_landing(spark, landing, glob)
    )


def write_files(files_df: DataFrame, path: str) -> int:
    """Write each row's ``content`` to ``file_name`` in a new folder and return the number of files written.

    File names must be unique. Task retries are idempotent because they overwrite files with the same bytes.
    """
    folder = Folder(files_df.sparkSession, path)
    if folder.exists():
        raise FileExistsError(
            f"{path} exists already; files are only written into a new folder"
        )
    invalid_row = files_df.filter(
        F.col("file_name").contains("/") | F.col("file_name").isin("", ".", "..")
    ).first()
    if invalid_row:
        raise ValueError(
            f"{invalid_row.file_name!r} is not the name of a file within a folder"
        )
    folder.create()
    folder_uri = folder.arrow_uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for name, content in zip(*batch.to_pydict().values(), strict=True):
                with file_system.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    stream.write(content)
            yield batch.select(["file_name"])

    return (
        files_df.select("file_name", "content")
        .mapInArrow(write_batches, "file_name string")
        .count()
    )


def _list_entries(spark: SparkSession, folder_uri: str, glob: str) -> DataFrame:
    """List the matching files with their sizes and modification times.

    A single task lists the names, since one folder cannot be listed in parallel. Object stores include the metadata.
    Mounted folders need a stat call per file, which dominates the cost, so names are streamed to parallel tasks.
    """

    def to_entries(file_infos: list[FileInfo]) -> Iterator[dict]:
        for info in file_infos:
            if info.is_file:
                yield {
                    "file_name": info.base_name,
                    "length": info.size,
                    "modified_ms": info.mtime_ns // 10**6,
                }

    def list_files(
        trigger_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        for _ in trigger_batches:
            if file_system.type_name == "local":
                # Skip the hidden checksum files that Hadoop writes next to local files and omits from its own listings.
                entries = (
                    {"file_name": item.name}
                    for item in os.scandir(root)
                    if not fnmatchcase(item.name, ".*.crc")
                )
            else:
                entries = to_entries(file_system.get_file_info(FileSelector(root)))
            matching = (
                entry for entry in entries if fnmatchcase(entry["file_name"], glob)
            )
            while chunk := list(islice(matching, _LISTING_BATCH_SIZE)):
                yield pa.RecordBatch.from_pylist(chunk, _ENTRY_ARROW_SCHEMA)

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        for batch in batches:
            if batch["length"].null_count:
                file_infos = file_system.get_file_info(
                    [f"{root}/{name}" for name in batch["file_name"].to_pylist()]
                )
                batch = pa.RecordBatch.from_pylist(
                    list(to_entries(file_infos)), _ENTRY_ARROW_SCHEMA
                )
            yield batch

    names_df = spark.range(1, numPartitions=1).mapInArrow(list_files, _ENTRY_DDL)
    return names_df.repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    ).mapInArrow(fetch_metadata, _ENTRY_DDL)


def _read_content(folder_uri: str) -> Column:
    """Return a binary column with the content of each listed file."""

    def read_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        file_system, root = FileSystem.from_uri(folder_uri)

        def read_file(name: str) -> bytes:
            with file_system.open_input_file(f"{root}/{name}") as stream:
                return stream.read()

        with ThreadPoolExecutor(_PARALLEL_READS) as pool:
            for names, lengths in batches:
                pending_names, pending_bytes = [], 0
                for name, length in zip(
                    names.to_pylist(), lengths.to_pylist(), strict=True
                ):
                    if pending_names and pending_bytes + length > MAX_BUFFER_BYTES:
                        yield pa.array(
                            list(pool.map(read_file, pending_names)), pa.binary()
                        )
                        pending_names, pending_bytes = [], 0
                    pending_names.append(name)
                    pending_bytes += length
                yield pa.array(list(pool.map(read_file, pending_names)), pa.binary())

    return F.arrow_udf(read_batches, "binary")("file_name", "length")
