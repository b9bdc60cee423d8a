"""Cloned sessions and temporary config overrides that avoid lasting side effects on the caller's session."""

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 32 << 10

_session_cache: WeakKeyDictionary[SparkSession, tuple[dict[str, str], SparkSession]] = (
    WeakKeyDictionary()
)


def get_observation_session(spark: SparkSession) -> SparkSession:
    """Return a cached clone of ``spark`` with its current settings, for observing metrics during a write.

    In Spark 4.1 a session that has used an ``Observation`` is no longer serialisable, so any model with a
    training summary fitted in that session fails at prediction time.
    """
    settings = spark.conf.getAll
    if spark not in _session_cache or _session_cache[spark][0] != settings:
        _session_cache[spark] = settings, _clone_session(spark)
    return _session_cache[spark][1]


def get_session_with_read_partitions(
    spark: SparkSession, min_partitions: int
) -> SparkSession:
    """Return a clone of ``spark`` that targets at least ``min_partitions`` partitions when reading files."""
    cloned_session = _clone_session(spark)
    cloned_session.conf.set(
        "spark.sql.files.minPartitionNum",
        max(min_partitions, spark.sparkContext.defaultParallelism),
    )
    return cloned_session


@contextmanager
def small_files_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily pack folder listings and small-file reads into fewer tasks. Explicit settings take precedence.

    By default Spark starts one listing task per folder, up to 10,000, and reads at most 32 files per task because
    of its 4 MB file open cost. The caller's session is used instead of a clone because a session caches the file
    listings of tables read by name, which lets its later queries skip the listing.
    """
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    overrides = {
        _LISTING_PARALLELISM_KEY: listing_tasks,
        _OPEN_COST_KEY: _OPEN_COST_BYTES,
    }
    unset_keys = [key for key in overrides if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, overrides[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session, which is the only way to also inherit settings that cannot be set at runtime."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
