"""Select which landed files to ingest.

A delivery is one arrival of a file: a row with ``file_id``, ``folder``, ``file_name``, ``landed_at``
and ``content``. Deliveries are deduplicated by file name, keeping the latest ``landed_at`` and breaking
ties by the largest ``file_id``. Files in subfolders are always ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexfeed.feed import DEFAULT_FEED, FeedSpec
from indexfeed.functions import file_date_token, file_index_code
from indexfeed.operators.ordered import get_top_n_per_group


def arrival_order() -> Column:
    """Return the sort key for deliveries of the same file name; the largest is the latest."""
    return F.struct("landed_at", "file_id")


def get_latest_deliveries(files: DataFrame) -> DataFrame:
    """Return the latest delivery of each file name in the landing folder, excluding subfolders."""
    newest_first = [F.desc("landed_at"), F.desc("file_id")]
    top_level_files = files.filter(F.col("folder").isNull())
    return get_top_n_per_group(
        top_level_files, ["file_name"], newest_first, 1, "_recency"
    ).drop("_recency")


def get_latest_delivery_keys(files: DataFrame) -> DataFrame:
    """Return ``file_name``, ``landed_at`` and ``file_id`` of :func:`get_latest_deliveries` without reading content."""
    top_level_files = files.filter(F.col("folder").isNull())
    return (
        top_level_files.groupBy("file_name")
        .agg(F.max(arrival_order()).alias("latest"))
        .select("file_name", "latest.*")
    )


def filter_feed_files(files: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Keep files whose name ends with the feed's suffix (case-sensitive)."""
    return files.filter(F.col("file_name").endswith(spec.suffix))


def split_by_file_date(
    files: DataFrame, pattern: str = DEFAULT_FEED.name_pattern
) -> tuple[DataFrame, DataFrame]:
    """Split files into those with a dated name, adding ``index_code`` and ``snapshot_date``, and the rest."""
    date_token = file_date_token("file_name", pattern)
    dated_files = files.filter(date_token.isNotNull()).withColumns(
        {
            "index_code": file_index_code("file_name", pattern),
            "snapshot_date": date_token,
        }
    )
    return dated_files, files.filter(date_token.isNull())


def get_accepted_files(files: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Return the latest delivery of each dated feed file, to be parsed into raw rows."""
    accepted_files, _ = split_by_file_date(
        get_latest_deliveries(filter_feed_files(files, spec)), spec.name_pattern
    )
    return accepted_files


def filter_newer_deliveries(
    files: DataFrame, known_deliveries: DataFrame, *, or_same: bool = False
) -> DataFrame:
    """Keep deliveries newer than all ``known_deliveries`` of the same file name; ``or_same`` also keeps ties."""
    latest_known = known_deliveries.groupBy("file_name").agg(
        F.max(arrival_order()).alias("_known")
    )
    is_newer = (
        arrival_order() >= F.col("_known")
        if or_same
        else arrival_order() > F.col("_known")
    )
    joined = files.join(latest_known, "file_name", "left")
    return joined.filter(F.col("_known").isNull() | is_newer).select(files.columns)
