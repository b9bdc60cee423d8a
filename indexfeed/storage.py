"""Directory utilities for the cluster's shared file system, and scratch space for intermediate tables."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from copy import copy
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Paths created by this process. Nothing outside them is ever deleted.
_owned_paths: set[str] = set()


class Folder:
    """A path on any Hadoop-compatible file system. Used for metadata operations only."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._spark = spark
        self._jvm = sc._jvm
        self._path_class = sc._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return self._at(self._path_class(f"{self.uri}/{name}"))

    @property
    def arrow_uri(self) -> str:
        """The Arrow-compatible URI: percent-encoded, with ``s3a`` and ``s3n`` normalized to ``s3``."""
        return re.sub(r"^s3[an]:", "s3:", self._path.toUri().toASCIIString())

    @property
    def is_own(self) -> bool:
        """Whether this process created the folder or one of its ancestors."""
        return not _owned_paths.isdisjoint(
            accumulate(self.uri.split("/"), "{}/{}".format)
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def reserve(self) -> "Folder":
        """Register the path as owned by this process. It must not exist yet."""
        if self.exists():
            raise FileExistsError(f"{self.uri} exists already")
        _owned_paths.add(self.uri)
        return self

    @contextmanager
    def filling(self) -> Iterator[None]:
        """Wrap a write to this folder and register any new subfolders as owned by this process."""
        if self.is_own:
            yield
            return
        existing = set(self.subfolders())
        yield
        _owned_paths.update(
            [(self / name).uri for name in set(self.subfolders()) - existing]
        )

    def subfolders(self) -> list[str]:
        """Return the sorted names of immediate subfolders, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            s.getPath().getName()
            for s in self._fs.listStatus(self._path)
            if s.isDirectory()
        )

    def names(self) -> list[str]:
        """Return the names of child files and folders, or an empty list if the folder is missing."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def first_name(self, pattern: str = "*") -> str | None:
        """Return the name of any child matching the glob pattern, using a constant number of JVM calls."""
        matches = self._fs.listStatus(
            self._path, self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        return matches[0].getPath().getName() if len(matches) else None

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching child name in sort order, using a constant number of JVM calls."""
        sorted_matches = self._fs.globStatus((self / pattern)._path)
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def data_files(self) -> Iterator["Folder"]:
        """Recursively yield non-hidden, non-empty files. Each costs several JVM calls, so consume only a few."""
        for status in self._fs.listStatus(self._path):
            entry = self._at(status.getPath())
            if entry.uri.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from entry.data_files()
            elif status.getLen():
                yield entry

    def parquet_rows(self) -> int:
        """Return the row count from this Parquet file's footer."""
        parquet = self._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(self._path, self._fs.getConf())
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``. If the target folder exists, move only the entries it is missing."""
        if not target.exists():
            if not self._fs.rename(self._path, target._path):
                raise OSError(f"could not rename {self.uri} to {target.uri}")
            if self.is_own and not target.is_own:
                _owned_paths.add(target.uri)
        elif self._fs.getFileStatus(self._path).isDirectory():
            for name in self.names():
                (self / name).move_to(target / name)

    def remove(self) -> None:
        """Delete the folder recursively. Raise ``PermissionError`` if this process does not own it."""
        if not self.is_own:
            raise PermissionError(
                f"{self.uri} was not made by this run; it is left as it is"
            )
        self._fs.delete(self._path, True)
        _owned_paths.discard(self.uri)

    def retire(self, backup_dir: "Folder") -> None:
        """Delete this path if this process owns it; otherwise move it to ``backup_dir``, where it is retained."""
        if self.is_own:
            self.remove()
        elif self.exists():
            backup_dir.create()
            self.move_to(backup_dir / self._path.getName())
        if self.exists():
            raise OSError(f"could not free {self.uri}")

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._fs.create((self / name)._path, True).close()

    def has(self, name: str) -> bool:
        return (self / name).exists()

    def write_names(self, name: str, values: Iterable[str]) -> None:
        """Write a short list of strings to a JSON file in sorted order."""
        (self / name)._write_json(sorted(values))

    def read_names(self, name: str) -> list[str]:
        """Read a list written by :meth:`write_names`."""
        return (self / name)._read_json()

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_prefix = f"{self.uri.rstrip('/')}/"
        other_prefix = f"{other.uri.rstrip('/')}/"
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    @contextmanager
    def temporary_subfolder(self) -> Iterator["Folder"]:
        """Yield a new subfolder that is deleted on success and retained for recovery on failure."""
        temp_dir = (self / generate_unique_name()).reserve()
        temp_dir.create()
        yield temp_dir
        temp_dir.remove()

    def _at(self, path: JavaObject) -> "Folder":
        """Return a ``Folder`` for another path on the same file system."""
        other = copy(self)
        other._path, other.uri = path, path.toString()
        return other

    def _write_json(self, value: list | dict) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def _read_json(self) -> list | dict:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


@dataclass(frozen=True)
class Journal:
    """A small, atomically updated state log. Each version is a numbered file, and the highest is current."""

    folder: Folder

    def latest(self) -> dict | None:
        name = self._latest_name()
        return (self.folder / name)._read_json() if name else None

    def append(self, state: dict) -> None:
        """Commit a new version by writing a hidden file and renaming it, so a crash leaves no partial state."""
        version = int((self._latest_name() or "0").removesuffix(".json")) + 1
        temp_file = self.folder / f"_{generate_unique_name()}"
        temp_file._write_json(state)
        temp_file.move_to(self.folder / f"{version:010d}.json")

    def _latest_name(self) -> str | None:
        return self.folder.last_name("[0-9]*.json") if self.folder.exists() else None


def generate_unique_name() -> str:
    """Return a name that is unique across runs, for use in paths and SQL identifiers."""
    return uuid.uuid4().hex


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if the paths overlap, since overwriting the target would destroy source data."""
    if Folder(spark, source).overlaps(Folder(spark, target)):
        raise ValueError(f"the output {target} must not overlap the input {source}")


class ScratchScope:
    """Tracks the scratch folders created within a :func:`scratch_scope` block."""

    def __init__(self, outer: "ScratchScope | None") -> None:
        self._outer = outer
        self._made: list[Folder] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` so it outlives this scope, transferring ownership to the enclosing scope, if any."""
        materialized = df if df in _materialized_folders else materialize(df)
        if (folder := _materialized_folders[materialized]) in self._made:
            self._made.remove(folder)
            if self._outer:
                self._outer._made.append(folder)
        return materialized


_scope: ContextVar[ScratchScope | None] = ContextVar("scratch_scope", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete, on exit, the scratch data that the library wrote within the block.

    Lazy DataFrames may still depend on that data, so write or collect them inside the block, or pass them to
    :meth:`ScratchScope.keep`.
    """
    scope = ScratchScope(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for folder in scope._made:
            if folder.is_own:
                folder.remove()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path in shared scratch space."""
    return _new_scratch_folder(spark).uri


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space as Parquet and read it back.

    The result survives executor loss and has its lineage truncated. Unlike a checkpoint, it also gives
    the planner accurate size statistics and supports column pruning. It is valid until :func:`release`
    is called or the enclosing :func:`scratch_scope` exits.
    """
    folder = _new_scratch_folder(df.sparkSession)
    materialized = _write_and_reload(df, folder.uri, df.sparkSession)
    _materialized_folders[materialized] = folder
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if (folder := _materialized_folders.pop(df, None)) and folder.is_own:
            folder.remove()


def replace_materialized(old: DataFrame, new: DataFrame) -> DataFrame:
    """Materialize ``new`` and release ``old``, so a loop retains only its latest iteration on disk."""
    materialized = materialize(new)
    release(old)
    return materialized


@contextmanager
def staged(df: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the staged data when the block exits successfully.

    ``spark`` is the session used to read the data back. It defaults to the DataFrame's session.
    """
    spark = spark or df.sparkSession
    with Folder(spark, _get_scratch_root(spark)).temporary_subfolder() as folder:
        yield _write_and_reload(df, f"{folder.uri}/rows", spark)


def _write_and_reload(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _new_scratch_folder(spark: SparkSession) -> Folder:
    folder = Folder(
        spark, f"{_get_scratch_root(spark)}/{generate_unique_name()}"
    ).reserve()
    if scope := _scope.get():
        scope._made.append(folder)
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    """This library's place in the folder that ``spark.checkpoint.dir`` names for all executors.

    Only a session that runs in one process falls back to a temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not base_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        base_dir = _get_local_scratch_root()
    return f"{base_dir.rstrip('/')}/indexfeed"


@cache
def _get_local_scratch_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='indexfeed-')}"
