"""Run each streaming job over all available data in a dataset folder and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from indexfeed.schemas import LINE_FIELDS, SNAPSHOT_KEYS
from indexfeed.sources.dataset import Dataset
from indexfeed.sources.raw import open_raw_table
from indexfeed.storage import new_scratch_path
from indexfeed.streaming import holdings, loading, monitoring


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    """Return new scratch paths for a stream's output table and checkpoint."""
    return new_scratch_path(spark), new_scratch_path(spark)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they land, keeping the latest delivery for each file name."""
    path, checkpoint = _new_stream_paths(spark)
    deliveries = Dataset(spark, data_dir).landing_stream()
    loading.start_ingest(
        deliveries, new_scratch_path(spark), path, checkpoint
    ).awaitTermination()
    return (
        open_raw_table(spark, path)
        .read()
        .select("file_id", "file_name", *SNAPSHOT_KEYS, *LINE_FIELDS)
    )


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw lines across all loads."""
    path, checkpoint = _new_stream_paths(spark)
    loading.start_distinct_lines(
        Dataset(spark, data_dir).raw_stream(), path, checkpoint
    ).awaitTermination()
    return loading.distinct_lines_table(spark, path).read()


def stream_series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all-time quantity statistics for each holding."""
    path, checkpoint = _new_stream_paths(spark)
    holdings.start_series_stats(
        Dataset(spark, data_dir).raw_stream(), path, checkpoint
    ).awaitTermination()
    return holdings.series_stats_table(spark, path).read().drop("bucket")


def stream_current_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each holding's latest position and whether its index still holds it."""
    path, checkpoint = _new_stream_paths(spark)
    holdings.start_current_positions(
        Dataset(spark, data_dir).raw_stream(), path, checkpoint
    ).awaitTermination()
    return holdings.current_positions_table(spark, path).read().drop("bucket")


def stream_weight_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each position's weight change, recomputing it when late or revised data arrives."""
    path, checkpoint = _new_stream_paths(spark)
    holdings.start_weight_changes(
        Dataset(spark, data_dir).raw_stream(), path, checkpoint
    ).awaitTermination()
    return holdings.weight_changes_table(spark, path).read().drop("loaded_at")


def stream_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor hourly counts of loaded, late and unusable rows."""
    path, checkpoint = _new_stream_paths(spark)
    monitoring.start_load_volume(
        Dataset(spark, data_dir).raw_stream(), path, checkpoint
    ).awaitTermination()
    return monitoring.load_volume_table(spark, path).read().drop("month")


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track outages in which an index delivered no data for longer than the inactivity threshold."""
    path, checkpoint = _new_stream_paths(spark)
    monitoring.start_silences(
        Dataset(spark, data_dir).raw_stream(), path, checkpoint
    ).awaitTermination()
    return monitoring.silences_table(spark, path).read().drop("bucket")
