"""Write, inspect and scan tables with a large number of small partitions.

Without its native library, Hadoop spawns a ``chmod`` process for every folder, file and checksum file it creates in
a mounted folder, which takes far longer than writing a few rows. Here Spark still shuffles and sorts the rows, but
each task writes its output through Arrow, using the same partitioned Parquet layout.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexfeed.sessions import small_files_in_few_tasks
from indexfeed.storage import Folder, generate_unique_name

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Characters that Spark escapes as ``%XX`` in partition folder names.
_ESCAPE_CHAR_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
# Paths that Spark's readers skip because of a file or folder name.
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.|_[^/=]*(/|$))|\._COPYING_(/|$)")
_GLOB_CHAR_PATTERN = re.compile(r"[\\{}\[\]*?]")

# Up to this row count, dictionary encoding, compression and statistics only make a file larger and slower to write.
_SMALL_FILE_ROWS = 20
_UNCOMPRESSED_OPTIONS = {
    "compression": "none",
    "use_dictionary": False,
    "write_statistics": False,
}

_FOOTER_TASKS_PER_CORE = 4
_PARALLEL_SCANS = 16

_Result = TypeVar("_Result")


def write_partitions(
    df: DataFrame, folder: Folder, partition_by: Sequence[str], codec: str
) -> None:
    """Write ``df`` to a new folder. It must already be repartitioned by value and sorted by ``partition_by``.

    Each file is written to a hidden temporary path and then renamed. File names are deterministic, so task retries do
    not duplicate rows. ``_SUCCESS`` is written last.
    """
    folder_uri = folder.arrow_uri
    data_cols = [name for name in df.columns if name not in partition_by]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        task_id = TaskContext.get().partitionId()
        attempt_id = generate_unique_name()
        for file_index, (partition, group) in enumerate(
            groupby(_split_batches_by_partition(batches, partition_by), itemgetter(0))
        ):
            partition_dir = f"{root}/{partition}"
            file_name = f"part-{task_id:05d}-{file_index:06d}.parquet"
            temp_path = f"{partition_dir}/.{file_name}.{attempt_id}"
            partition_batches = map(itemgetter(1), group)
            first_batch, *lookahead = islice(partition_batches, 2)
            write_options = (
                {"compression": codec}
                if lookahead or len(first_batch) > _SMALL_FILE_ROWS
                else _UNCOMPRESSED_OPTIONS
            )
            file_system.create_dir(partition_dir)
            with (
                file_system.open_output_stream(
                    temp_path, compression=None, buffer_size=1 << 16
                ) as stream,
                pq.ParquetWriter(
                    stream, first_batch.schema, store_schema=False, **write_options
                ) as writer,
            ):
                for batch in chain([first_batch], lookahead, partition_batches):
                    writer.write_batch(batch)
            file_system.move(temp_path, f"{partition_dir}/{file_name}")
        yield pa.record_batch({"task": pa.array([task_id], pa.int32())})

    partition_cols = [F.col(name).cast("string").alias(name) for name in partition_by]
    df.select(*partition_cols, *data_cols).mapInArrow(
        write_batches, "task int"
    ).collect()
    folder.mark("_SUCCESS")


def find_one_file_per_schema(
    spark: SparkSession, folder: Folder, column: str
) -> list[str]:
    """Return the glob-escaped path of the first file for each distinct schema in a table partitioned by ``column``.

    Merging these files' schemas is equivalent to a full schema merge, for which Spark lists every file on the driver
    and each task holds all its footers in memory. Here tasks list the partitions and read footers one at a time.
    """
    folder_uri = folder.arrow_uri
    partition_dirs = [
        name for name in folder.subfolders() if name.startswith(f"{column}=")
    ]

    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        path_by_schema: dict[str, str] = {}
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            for entry in file_system.get_file_info(
                FileSelector(f"{root}/{name}", recursive=True)
            ):
                if entry.is_file and not _HIDDEN_PATH_PATTERN.search(
                    path := entry.path.removeprefix(root)
                ):
                    schema = _read_footer_schema(file_system, entry.path)
                    path_by_schema[schema] = min(path, path_by_schema.get(schema, path))
        if path_by_schema:
            yield pa.record_batch(
                {"schema": list(path_by_schema), "path": list(path_by_schema.values())}
            )

    num_tasks = max(
        1,
        min(
            len(partition_dirs),
            _FOOTER_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        ),
    )
    partitions_df = spark.createDataFrame(
        pa.table({"name": pa.array(partition_dirs, pa.string())})
    ).repartition(num_tasks)
    schemas_df = (
        partitions_df.mapInArrow(read_schemas, "schema string, path string")
        .groupBy("schema")
        .agg(F.min("path"))
    )
    return sorted(
        _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", folder.uri + path)
        for _, path in schemas_df.collect()
    )


def scan_in_parts(
    df: DataFrame, partition_by: Sequence[str], action: Callable[[DataFrame], _Result]
) -> list[_Result]:
    """Hash a table's partitions into disjoint buckets and return the result of ``action`` for each bucket.

    A table with a single partition column is scanned as one bucket.

    To open a file, a task copies its scan's Hadoop configuration under a lock, so small files cause lock contention
    within an executor. Scanning buckets concurrently, with one task per core in total, gives each scan its own lock.
    It also parallelizes the partition lookups in the catalog.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_buckets = min(num_cores, _PARALLEL_SCANS)

    def scan_bucket(bucket: int) -> _Result:
        return action(
            df.filter(F.pmod(F.hash(*partition_by), num_buckets) == bucket).coalesce(
                num_cores // num_buckets
            )
        )

    with small_files_in_few_tasks(spark):
        if len(partition_by) == 1:
            return [action(df)]
        with ThreadPoolExecutor(num_buckets) as pool:
            futures = [
                pool.submit(
                    copy_context().run,
                    inheritable_thread_target(spark)(scan_bucket),
                    bucket,
                )
                for bucket in range(num_buckets)
            ]
            return [future.result() for future in futures]


def _read_footer_schema(file_system: FileSystem, path: str) -> str:
    """Return the footer's schema and metadata. For an unreadable file, return its unique path so Spark handles it."""
    try:
        with file_system.open_input_file(path) as stream:
            footer = pq.read_metadata(stream)
    except (OSError, pa.ArrowInvalid):
        return path
    # Drop the first line, which is just the Python object's repr.
    return str(footer.schema).partition("\n")[2] + repr(footer.metadata)


def _split_batches_by_partition(
    batches: Iterator[pa.RecordBatch], partition_by: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at partition boundaries and yield ``(partition_path, slice)``, dropping the partition columns."""
    for batch in batches:
        data_batch = batch.drop_columns(list(partition_by))
        offset = 0
        for values, group in groupby(
            zip(*(batch[name].fill_null("").to_pylist() for name in partition_by))
        ):
            num_rows = sum(1 for _ in group)
            yield "/".join(
                map(_format_partition_folder, partition_by, values)
            ), data_batch.slice(offset, num_rows)
            offset += num_rows


def _format_partition_folder(column: str, value: str) -> str:
    escaped = _ESCAPE_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
    return f"{column}={escaped or NULL_PARTITION}"
