"""A partitioned Parquet table whose updates can be retried after an interruption.

Data is written by Spark tasks as standard Hive-style partitions that any engine can read. An update deletes only
partitions created by the same run. Partitions from earlier runs are moved to the hidden :data:`RETIRED_FOLDER`, where
readers ignore them and only the table's owner deletes them. Concurrent writers are not supported.
"""

import math
import secrets
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import KW_ONLY, dataclass, replace
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from indexfeed.operators import parcels, sizing
from indexfeed.operators.joins import null_safe_semi_join, null_safe_anti_join
from indexfeed.operators.sizing import estimate_task_count
from indexfeed.sessions import get_session_with_read_partitions
from indexfeed.sources.small_files import NULL_PARTITION, write_partitions
from indexfeed.storage import Folder, materialize, scratch_scope, generate_unique_name

_PARALLEL_SWAPS = 8
_FILE_LISTING_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

RETIRED_FOLDER = "_retired"

TARGET_FILE_BYTES = 128 << 20
_CODEC = "zstd"
# Compaction keeps blocks of this many consecutive rows with the same sort key in one file.
_ROWS_TOGETHER = 10_000
# A writer task only sorts, so it can handle the rows of this many regular tasks.
_TASKS_PER_WRITER = 4
# Maximum number of replaced keys to broadcast when upserting into a large table.
_KEY_COUNT_THRESHOLD = 200_000
# Hadoop's per-file overhead is negligible up to this many nested partitions.
_FOLDER_COUNT_THRESHOLD = 500


class IncompleteWriteError(RuntimeError):
    """Raised when the last job to write a table did not finish and must be rerun."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that commits only the rows of ``df``.

    Hadoop commits everything in the job attempt's working folder, including output left by a killed
    application. A random attempt ID prevents this write from committing those orphaned files.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    )


@dataclass(frozen=True)
class PartitionedTable:
    """The location and file layout of a partitioned table.

    A partition's name is the string value of the first partition column. Only these names, one per
    folder, are collected to the driver.

    Attributes:
        never_null: Non-nullable string columns. Partition paths cannot distinguish null from an empty string, and
            Spark reads both as null. Partition columns listed here are read back as empty strings instead.
        run_days: Number of consecutive days that a task writes together in a date-partitioned table. Values that
            repeat across days are then adjacent in the shuffle and compress well.
        expected: Expected row counts of a large write, per partition or date bucket; see :meth:`expecting`.
        many_folders: Whether a write will create a large number of nested partitions; see :meth:`expecting`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()
    _: KW_ONLY
    never_null: Collection[str] = ()
    run_days: int = 1
    expected: Mapping[int, int] | None = None
    many_folders: bool = False

    @property
    def partition_name(self) -> Column:
        """The name of the partition that a row belongs to."""
        value = F.col(self.partition_by[0]).cast("string")
        return F.when(value != "", value).otherwise(NULL_PARTITION)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, listing only ``partitions`` if given. The result is empty if nothing has been written."""
        if self._unfinished():
            raise IncompleteWriteError(
                f"an update of {self.path} was interrupted; run its job again"
            )
        return self._stored(partitions).select(
            [self._as_written(name) for name in self.schema.names]
        )

    def partitions(self) -> dict[str, str]:
        """Return a mapping from each existing partition's name to its folder URI."""
        folder = self._folder
        return {
            name: f"{folder.uri}/{entry}"
            for name, entry in self._partitions_in(folder).items()
        }

    def has_partitions(self) -> bool:
        folder = self._folder
        return (
            folder.exists()
            and folder.first_name(f"{self.partition_by[0]}=*") is not None
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names in ``df``."""
        values_df = df.select(self.partition_by[0]).distinct()
        return {row[0] for row in values_df.select(self.partition_name).collect()}

    def within(self, partitions: Collection[str]) -> Column:
        """Return a predicate that selects the given partitions and enables partition pruning."""
        return self.partition_name.isin(*sorted(partitions))

    def expecting(self, df: DataFrame) -> "PartitionedTable":
        """Return a copy of this table tuned for writing data like ``df``. Only the partition columns are read.

        Large writes are shuffled as packed batches to tasks sized by row count. Writes of many nested partitions to a
        new mounted folder use :mod:`indexfeed.sources.small_files`. A bad estimate does not affect correctness.
        """
        if len(self.partition_by) > 1:
            num_folders = df.agg(
                F.approx_count_distinct(F.xxhash64(*self.partition_by))
            ).first()[0]
            return replace(self, many_folders=num_folders > _FOLDER_COUNT_THRESHOLD)
        row_counts = dict(df.groupBy(self._lot).count().collect())
        return replace(
            self,
            expected=(
                row_counts if sum(row_counts.values()) > sizing.TASK_ROWS else None
            ),
        )

    def require_complete(self) -> None:
        """Raise :class:`IncompleteWriteError` unless the table was fully written and has no interrupted updates."""
        if not self._folder.has("_SUCCESS") or self._unfinished():
            raise IncompleteWriteError(
                f"there is no completely written table at {self.path}"
            )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not read from this table."""
        self.refuse_other_data()
        if (
            self.many_folders
            and (folder := self._folder).uri.startswith("file:")
            and not folder.exists()
        ):
            with folder.filling():
                write_partitions(self._laid_out(df), folder, self.partition_by, _CODEC)
            return
        writer = (
            self._laid_out(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        self._save(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, which must not read from this table."""
        self._refuse_flat_table()
        self._save(
            self._laid_out(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )

    def append(self, df: DataFrame, *, gathered: bool = False) -> None:
        """Append rows. Set ``gathered`` to skip the shuffle when each partition is already clustered in a few tasks."""
        self._refuse_flat_table()
        sorted_df = (
            df.select(self.schema.names).sortWithinPartitions(*self._order)
            if gathered
            else self._laid_out(df)
        )
        self._save(create_append_writer(sorted_df))

    def rewrite(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Replace the contents of ``partitions`` with ``df``, which may read from this table.

        Rows belonging to other partitions are appended. Spark replaces a partition with a delete followed by a rename,
        so a failure in between would lose the only copy of the data. Instead, rows are staged in their final layout
        and then renamed into the table, a step that :meth:`recover` can complete after an interruption.
        """
        if partitions:
            self._commit(self._laid_out(df).write, partitions)

    def recover(self) -> bool:
        """Complete any interrupted rewrites and return whether there were any. Every writing job calls this first."""
        pending_updates = self._unfinished()
        for update_dir in pending_updates:
            self._apply(update_dir)
            update_dir.mark("done")
            update_dir.retire(self._folder / RETIRED_FOLDER)
        return bool(pending_updates)

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        keys_df: DataFrame | None = None,
        *,
        any_partition: bool = False,
    ) -> None:
        """Insert rows, replacing all existing rows with the same key. The operation is idempotent.

        Only partitions containing a replaced key are rewritten; the others are appended to. In a large table, retained
        rows are not shuffled, so new rows go to separate files in rewritten partitions too.

        Args:
            keys_df: The keys to replace, including the partition column. Defaults to the keys of ``df``.
                Keys with no rows in ``df`` are deleted.
            any_partition: Match keys across the whole table instead of only their own partitions.
        """
        self._folder.create()
        self.recover()
        keys_df = df if keys_df is None else keys_df
        affected_partitions = self.partitions_of(keys_df)
        if not affected_partitions:
            return
        existing_df = self.read(None if any_partition else affected_partitions)
        with scratch_scope():
            stale_partitions, num_tasks = set(), None
            if self.has_partitions():
                matched_df = null_safe_semi_join(existing_df, keys_df, key_cols)
                if num_tasks := estimate_task_count(existing_df):
                    # Most keys are new. Broadcasting the few that already exist avoids shuffling the retained rows.
                    existing_keys_df = existing_df.select(
                        *dict.fromkeys([self.partition_by[0], *key_cols])
                    ).distinct()
                    keys_df = matched_df = materialize(
                        null_safe_semi_join(existing_keys_df, keys_df, key_cols).hint(
                            "rebalance"
                        )
                    )
                stale_partitions = self.partitions_of(matched_df)
            if (
                stale_partitions
                and num_tasks
                and keys_df.count() <= _KEY_COUNT_THRESHOLD
            ):
                self._replace_few(df, key_cols, keys_df, stale_partitions, num_tasks)
            elif stale_partitions:
                retained_df = null_safe_anti_join(
                    existing_df.filter(self.within(stale_partitions)), keys_df, key_cols
                )
                self.rewrite(
                    retained_df.unionByName(df.select(self.schema.names)),
                    stale_partitions,
                )
            else:
                self.append(df)

    def file_counts(self) -> DataFrame:
        """Return the number of data ``files`` and total ``bytes`` per partition, without opening any files."""
        schema = StructType(
            [
                *StructType.fromDDL(_FILE_LISTING_DDL),
                *(self.schema[name] for name in self.partition_by),
            ]
        )
        if self.has_partitions():
            listing_df = (
                self.spark.read.format("binaryFile").schema(schema).load(self.path)
            )
        else:
            listing_df = create_empty_df(self.spark, schema)
        partition_cols = [self._as_written(name) for name in self.partition_by]
        return listing_df.groupBy(partition_cols).agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> set[str]:
        """Compact partitions that have too many files and return their names. The data is unchanged.

        A partition's file limit is its size divided by ``target_bytes``, rounded up. Partitions over the limit are
        rewritten to at most that many files, with one task per file. Other partitions are left untouched.

        The small files are deleted rather than retired. If an earlier run created any of them, this requires Spark's
        dynamic partition overwrite, at the cost of writing the compacted rows a second time.
        """
        if target_bytes < 1 or len(self.partition_by) > 1:
            raise ValueError(
                "compaction needs a positive file size and a table with one partition column"
            )
        self.recover()
        max_files = F.ceil(F.col("bytes") / target_bytes)
        fragmented_df = self.file_counts().filter(F.col("files") > max_files)
        file_limits = dict(
            fragmented_df.select(self.partition_name, max_files).collect()
        )
        if not file_limits:
            return set()
        folder = self._folder
        all_from_this_run = all(
            (folder / entry).is_own
            for name, entry in self._partitions_in(folder).items()
            if name in file_limits
        )
        self._commit(
            self._in_files(file_limits), file_limits, by_overwrite=not all_from_this_run
        )
        return set(file_limits)

    def refuse_other_data(self, allowed_names: Collection[str] = ()) -> None:
        """Raise if the folder holds unrelated data, so a mistyped path cannot wipe it. Ignore ``allowed_names``."""
        visible = {
            name
            for name in self._folder.names()
            if not name.startswith(("_", ".", "part-"))
        } - set(allowed_names)
        if visible and not any(
            name.partition("=")[0] in self.schema.names
            for name in visible
            if "=" in name
        ):
            raise ValueError(
                f"{self.path} holds other data, such as {min(visible)}; it is left as it is"
            )

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _updates(self) -> Folder:
        return self._folder / "_updates"

    @property
    def _order(self) -> list[str]:
        return list(dict.fromkeys([*self.partition_by, *self.sort_by]))

    @property
    def _run(self) -> Column:
        return F.floor(F.unix_date(self.partition_by[0]) / self.run_days)

    @property
    def _lot(self) -> Column:
        """The hash of a row's write group: its date bucket or its partition."""
        return F.hash(self._run if self.run_days > 1 else self.partition_name)

    def _as_written(self, name: str) -> Column:
        column = F.col(name)
        if name in self.partition_by and name in self.never_null:
            return F.when(column.isNull(), "").otherwise(column).alias(name)
        return column

    def _partitions_in(self, folder: Folder) -> dict[str, str]:
        prefix = f"{self.partition_by[0]}="
        return {
            unquote(entry.removeprefix(prefix)): entry
            for entry in folder.subfolders()
            if entry.startswith(prefix)
        }

    def _stored(self, partitions: Collection[str] | None) -> DataFrame:
        if partitions is None:
            paths = [self.path] if self._folder.exists() else []
            reader = self.spark.read
        else:
            paths = [
                folder
                for name, folder in self.partitions().items()
                if name in partitions
            ]
            reader = self.spark.read.option("basePath", self.path)
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return reader.schema(self.schema).parquet(*paths)

    def _refuse_flat_table(self) -> None:
        """Raise if the table is unpartitioned, since adding a partition folder would make Spark ignore its files."""
        if self._folder.exists() and self._folder.first_name("*.parquet"):
            raise ValueError(
                f"{self.path} is not partitioned by {self.partition_by[0]} and cannot be changed in part"
            )

    def _unfinished(self) -> list[Folder]:
        update_dirs = [self._updates / name for name in self._updates.subfolders()]
        return [
            update_dir
            for update_dir in update_dirs
            if update_dir.has("ready") and not update_dir.has("done")
        ]

    def _replace_few(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        keys_df: DataFrame,
        partitions: Collection[str],
        num_tasks: int,
    ) -> None:
        """Upsert with a broadcast anti join. Retained rows are already clustered by partition and need no shuffle."""
        split_table = replace(
            self, spark=get_session_with_read_partitions(self.spark, num_tasks // 2)
        )
        retained_df = null_safe_anti_join(
            split_table.read(partitions), F.broadcast(keys_df), key_cols
        )
        merged_df = retained_df.union(self._laid_out(df)).sortWithinPartitions(
            *self._order
        )
        self._commit(merged_df.write, partitions)

    def _in_files(
        self, file_limits: dict[str, int], *, as_stored: bool = False
    ) -> DataFrameWriter:
        """Return a writer that caps each given partition at its file limit, using one task per file.

        ``as_stored`` preserves the current assignment of rows to files. Compacted files are sorted, so a hot key forms
        a few long runs that rehashing could send to the same file.
        """
        *task_offsets, num_tasks = accumulate(file_limits.values(), initial=0)
        allocation = pa.table(
            {
                "_name": list(file_limits),
                "_files": list(file_limits.values()),
                "_first": task_offsets,
            }
        )
        existing_df = self.read(file_limits)
        task_id = F.col("_first") + F.pmod("_draw", "_files")
        df = existing_df.withColumns(
            {"_name": self.partition_name, "_file": F.col("_metadata.file_path")}
        )
        if as_stored:
            file_number = (
                F.row_number()
                .over(Window.partitionBy("_name").orderBy("_file"))
                .alias("_draw")
            )
            df = df.join(
                F.broadcast(
                    df.select("_name", "_file").distinct().select("_file", file_number)
                ),
                "_file",
            )
        else:
            row_block = F.floor(F.col("_metadata.row_index") / _ROWS_TOGETHER)
            df = df.withColumn("_draw", F.xxhash64("_file", row_block, *self.sort_by))
        df = df.join(F.broadcast(self.spark.createDataFrame(allocation)), "_name")
        shuffled_df = parcels.repartition_by_task(
            df,
            self.schema.names,
            task_id,
            num_tasks,
            large=bool(estimate_task_count(existing_df)),
        )
        return shuffled_df.sortWithinPartitions(*self._order).write.option(
            "maxRecordsPerFile", 0
        )

    def _commit(
        self,
        writer: DataFrameWriter,
        partitions: Collection[str],
        by_overwrite: bool = False,
    ) -> None:
        self._refuse_flat_table()
        with self._updates.temporary_subfolder() as update_dir:
            writer.partitionBy(*self.partition_by).parquet(
                (update_dir / "rows").uri, compression=_CODEC
            )
            update_dir.write_names(
                "replaced", self.partitions().keys() & set(partitions)
            )
            if by_overwrite:
                update_dir.mark("by_overwrite")
            update_dir.mark("ready")
            self._apply(update_dir)
            update_dir.mark("done")

    def _apply(self, update_dir: Folder) -> None:
        """Move staged partitions into the table. The cost scales with the number of top-level partitions, not rows.

        Object stores rename one file at a time. A marker for each cleared partition stops a retry from retiring new
        files that an earlier attempt already moved, and each attempt retires files to a separate folder.
        """
        table_dir = self._folder
        staging_dir = update_dir / "rows"
        markers_dir = update_dir / "cleared"
        replaced, staged = set(update_dir.read_names("replaced")), self._partitions_in(
            staging_dir
        )
        if staged and update_dir.has("by_overwrite"):
            compacted_table = replace(self, path=staging_dir.uri)
            file_limits = dict(
                compacted_table.file_counts()
                .select(self.partition_name, "files")
                .collect()
            )
            writer = compacted_table._in_files(file_limits, as_stored=True)
            self._save(
                writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            )
            replaced, staged = replaced - staged.keys(), {}
        entries = self._partitions_in(table_dir) | staged
        retired_dir = table_dir / RETIRED_FOLDER / generate_unique_name()

        def swap_partition(name: str) -> None:
            entry = entries[name]
            if name in replaced and not markers_dir.has(entry):
                (table_dir / entry).retire(retired_dir)
                (markers_dir / entry).create()
            if name in staged:
                (staging_dir / entry).move_to(table_dir / entry)

        with ThreadPoolExecutor(_PARALLEL_SWAPS) as pool:
            list(pool.map(swap_partition, entries.keys() & (replaced | staged.keys())))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Cluster and sort rows by partition for writing, splitting large partitions across tasks.

        Nested partitions are numerous and small, so their cost depends on file count, while a rebalance sizes tasks
        by bytes. They are range-partitioned into a fixed number of tasks instead.
        """
        df = df.select(self.schema.names)
        sort_cols = self._order
        if len(self.partition_by) > 1:
            shuffled_df = df.repartitionByRange(
                int(self.spark.conf.get("spark.sql.shuffle.partitions")), *sort_cols
            )
        elif self.expected:
            shuffled_df = self._in_parcels(df)
        elif self.run_days > 1:
            shuffled_df = (
                df.withColumn("_run", self._run).hint("rebalance", "_run").drop("_run")
            )
        else:
            shuffled_df = df.hint("rebalance", *self.partition_by)
        return shuffled_df.sortWithinPartitions(*sort_cols)

    def _in_parcels(self, df: DataFrame) -> DataFrame:
        """Allocate tasks to each write group by expected row count and route packed batches by source partition ID."""
        rows_per_writer = _TASKS_PER_WRITER * sizing.TASK_ROWS
        task_counts = [
            math.ceil(count / rows_per_writer) for count in self.expected.values()
        ]
        *task_offsets, num_tasks = accumulate(task_counts, initial=0)
        allocation = pa.table(
            {
                parcels.PACK_KEY_COLUMN: list(self.expected),
                "_parts": task_counts,
                "_first": task_offsets,
            }
        )
        packed_df = parcels.pack_rows(df, df.columns, self._lot).withColumn(
            "_origin", F.spark_partition_id()
        )
        packed_df = packed_df.join(
            F.broadcast(self.spark.createDataFrame(allocation)),
            parcels.PACK_KEY_COLUMN,
            "left",
        )
        task_id = F.coalesce(
            F.col("_first") + F.col("_origin") % F.col("_parts"),
            F.pmod(parcels.PACK_KEY_COLUMN, F.lit(num_tasks)),
        )
        return parcels.unpack_rows(
            packed_df.repartitionById(num_tasks, task_id.cast("int")), df.schema
        )

    def _save(self, writer: DataFrameWriter) -> None:
        with self._folder.filling():
            writer.partitionBy(*self.partition_by).parquet(
                self.path, compression=_CODEC
            )
