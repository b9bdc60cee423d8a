"""Ingest job: archive landed files and load them into the raw table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexfeed.feed import DEFAULT_FEED, FeedSpec
from indexfeed.functions import file_date_token
from indexfeed.operators.delimited import find_malformed_lines, build_raw_rows
from indexfeed.operators.deliveries import (
    filter_feed_files,
    filter_newer_deliveries,
    split_by_file_date,
    get_latest_delivery_keys,
)
from indexfeed.sources.archive import archive_files, open_archive_table, read_archive
from indexfeed.sources.landing import as_deliveries, write_files
from indexfeed.sources.raw import (
    append_ledger,
    open_malformed_lines_table,
    open_raw_table,
    read_ledger,
)
from indexfeed.storage import (
    Folder,
    require_disjoint_paths,
    staged,
    generate_unique_name,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Summary of one ingest run.

    Attributes:
        run_id: Identifies this run's entries in the raw table's ledger.
        converted_count: Number of files converted by this run.
        rejected: The ``file_name`` of every landed file that has no date in its name.
    """

    run_id: str
    converted_count: int
    rejected: DataFrame


def archive_landing(
    spark: SparkSession,
    landing: str | DataFrame,
    archive_path: str,
    spec: FeedSpec = DEFAULT_FEED,
) -> None:
    """Archive an exact copy of every file in the landing folder, regardless of name or content."""
    archive_files(as_deliveries(spark, landing), archive_path, spec)


def ingest(
    spark: SparkSession,
    landing: str | DataFrame,
    archive_path: str,
    raw_path: str,
    spec: FeedSpec = DEFAULT_FEED,
    *,
    quarantine_path: str | None = None,
    reconvert: bool = False,
    imported_history: bool = False,
) -> IngestReport:
    """Archive the feed's landed files and upsert their lines into the raw table by file name.

    A delivery is recorded in the ledger only after its rows are written, so an interrupted run is
    safe to retry: it skips recorded deliveries and overwrites the rows of partially loaded files.
    Every run archives any files missing from the archive, even if already converted, and converts
    from the archived copy. Files without a date in their name are archived and reported without
    blocking the others.

    Args:
        landing: The landing folder path, or a DataFrame of deliveries.
        quarantine_path: Where to write lines that have too few or too many fields.
        reconvert: Also reprocess deliveries already in the ledger, e.g. after changing ``spec``.
        imported_history: Set if the raw table has rows that this job did not write. A file's existing
            rows are then looked up in every date partition, not just the one in its name.
    """
    raw_table = open_raw_table(spark, raw_path)
    raw_table.recover()
    files = filter_feed_files(as_deliveries(spark, landing, f"*{spec.suffix}"), spec)
    latest_keys = get_latest_delivery_keys(files)
    run_id = generate_unique_name()
    # Stage pending deliveries before archiving, so a file that lands mid-run is never recorded without being archived.
    with staged(
        filter_newer_deliveries(
            latest_keys, read_ledger(spark, raw_path), or_same=reconvert
        )
    ) as pending:
        archive_files(files, archive_path, spec)
        dated, _ = split_by_file_date(pending, spec.name_pattern)
        pending_count = pending.count()
        converted_count = dated.count()
        Folder(spark, raw_path).create()
        if converted_count:
            archive = open_archive_table(spark, archive_path)
            archived = archive.read(
                archive.partitions_of(
                    dated.withColumnRenamed("snapshot_date", "date_token")
                )
            )
            accepted, _ = split_by_file_date(
                archived.join(dated, "file_name", "left_semi"), spec.name_pattern
            )
            raw_table.upsert(
                build_raw_rows(accepted, spec),
                ["file_name"],
                dated,
                any_partition=imported_history,
            )
            if quarantine_path:
                open_malformed_lines_table(spark, quarantine_path).upsert(
                    find_malformed_lines(accepted, spec), ["file_name"], dated
                )
        if pending_count:
            _record_in_ledger(pending, raw_path, run_id, spec)

    log.info("converted %d files into %s", converted_count, raw_path)
    if pending_count > converted_count:
        log.warning(
            "rejected %d new files without a date in their name",
            pending_count - converted_count,
        )
    _, rejected = split_by_file_date(latest_keys, spec.name_pattern)
    return IngestReport(run_id, converted_count, rejected.select("file_name"))


def rebuild_raw(
    spark: SparkSession, archive_path: str, raw_path: str, spec: FeedSpec = DEFAULT_FEED
) -> None:
    """Rebuild the raw table and its ledger from the archived files, overwriting both."""
    require_disjoint_paths(spark, archive_path, raw_path)
    files = filter_feed_files(read_archive(spark, archive_path), spec)
    accepted, _ = split_by_file_date(files, spec.name_pattern)
    open_raw_table(spark, raw_path).overwrite(build_raw_rows(accepted, spec))
    _record_in_ledger(files, raw_path, generate_unique_name(), spec)


def restore_files(spark: SparkSession, archive_path: str, folder: str) -> int:
    """Restore the archived files byte for byte into a new folder and return the file count."""
    return write_files(read_archive(spark, archive_path), folder)


def read_rejected_files(spark: SparkSession, raw_path: str) -> DataFrame:
    """Return each distinct ``file_name`` ever recorded as rejected in the raw table's ledger."""
    return (
        read_ledger(spark, raw_path)
        .filter(~F.col("converted"))
        .select("file_name")
        .distinct()
    )


def _record_in_ledger(
    files: DataFrame, raw_path: str, run_id: str, spec: FeedSpec
) -> None:
    is_converted = file_date_token("file_name", spec.name_pattern).isNotNull()
    append_ledger(
        files.withColumns({"converted": is_converted, "run_id": F.lit(run_id)}),
        raw_path,
    )
