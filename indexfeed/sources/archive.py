"""Archive table holding the raw bytes of the latest delivery of each file name.

The table is partitioned by the date token in the file name, so a day's files land in one or two partitions
and a correction rewrites only that day. File names without a token share one partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexfeed.feed import DEFAULT_FEED, FeedSpec
from indexfeed.functions import file_date_token
from indexfeed.operators.deliveries import (
    filter_newer_deliveries,
    get_latest_delivery_keys,
)
from indexfeed.schemas import ARCHIVE_SCHEMA
from indexfeed.sources.partitioned import PartitionedTable
from indexfeed.storage import Folder, staged


def open_archive_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, ARCHIVE_SCHEMA, ["date_token"], sort_by=["file_name"]
    )


def archive_files(files: DataFrame, path: str, spec: FeedSpec = DEFAULT_FEED) -> None:
    """Upsert the latest delivery of each file name, unless the archived version is at least as recent.

    Pending files are determined from the archive's own file names and timestamps, so a fully or partially
    lost archive is backfilled. Only the content of pending files is copied.
    """
    table = open_archive_table(files.sparkSession, path)
    table.recover()
    Folder(files.sparkSession, path).create()
    date_token = file_date_token("file_name", spec.name_pattern)
    latest_deliveries = get_latest_delivery_keys(files).withColumn(
        "date_token", date_token
    )
    if table.partitions():
        latest_deliveries = filter_newer_deliveries(
            latest_deliveries, table.read(table.partitions_of(latest_deliveries))
        )
    with staged(latest_deliveries) as pending:
        earliest_micros = pending.agg(F.min(F.unix_micros("landed_at"))).first()[0]
        if earliest_micros is None:
            return
        # The timestamp filter is pushed down to the scan to skip files from earlier runs, which may remain
        # in the landing folder indefinitely. It usually leaves only the pending files, so no join is needed.
        recent_files = files.filter(
            F.col("folder").isNull()
            & (F.col("landed_at") >= F.timestamp_micros(F.lit(earliest_micros)))
        )
        delivery_keys = ["file_name", "landed_at", "file_id"]
        if (
            not recent_files.select(delivery_keys)
            .exceptAll(pending.select(delivery_keys))
            .isEmpty()
        ):
            # Unlike a join, this filter is applied before the files in a listed folder are opened.
            recent_files = recent_files.filter(
                F.struct(*delivery_keys).isin(pending.select(delivery_keys))
            )
        metadata_cols = {
            "length": F.octet_length("content").cast("bigint"),
            "sha256": F.sha2("content", 256),
        }
        table.upsert(
            recent_files.withColumns({**metadata_cols, "date_token": date_token}),
            ["file_name"],
            pending,
        )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all archived files. A missing path raises ``FileNotFoundError`` instead of being treated as empty."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"there is no archive at {path}")
    return open_archive_table(spark, path).read()
