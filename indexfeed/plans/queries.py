"""Run each batch job on a dataset folder and read back its output.

The dataset is never modified: every call writes to a new folder in shared scratch space, and
publishes under a new table name unless one is provided.
"""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexfeed.feed import COMMON_NULL_TOKENS, DEFAULT_FEED
from indexfeed.functions import parse_grouped_int
from indexfeed.operators.deliveries import arrival_order
from indexfeed.operators.holdings import observations, parse_raw_rows
from indexfeed.operators.joins import lookup_join, null_safe_join
from indexfeed.operators.statistics import attach_stats, compute_key_stats
from indexfeed.plans.ingest import archive_landing, ingest, rebuild_raw, restore_files
from indexfeed.schemas import LINE_FIELDS, REFINED_SCHEMA, SERIES_KEYS, SNAPSHOT_KEYS
from indexfeed.sources.archive import read_archive
from indexfeed.sources.dataset import Dataset
from indexfeed.sources.landing import scan_landing
from indexfeed.sources.raw import (
    open_malformed_lines_table,
    read_ledger,
    read_raw,
    write_raw,
)
from indexfeed.sources.small_files import scan_in_parts
from indexfeed.storage import materialize, new_scratch_path, generate_unique_name

SCRATCH_DATABASE = "indexfeed_scratch"

_RAW_TEXT_COLUMNS = ["file_name", *SNAPSHOT_KEYS, *LINE_FIELDS]


@dataclass(frozen=True)
class _Workspace:
    """Scratch paths for a single query run."""

    archive: str
    raw: str
    refined: str
    quarantine: str

    @classmethod
    def create(cls, spark: SparkSession) -> "_Workspace":
        root = new_scratch_path(spark)
        return cls(
            f"{root}/archive", f"{root}/raw", f"{root}/refined", f"{root}/quarantine"
        )


def archive_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every landed file and list the archived copies with their size and digest."""
    workspace = _Workspace.create(spark)
    archive_landing(spark, Dataset(spark, data_dir).landing_files(), workspace.archive)
    return read_archive(spark, workspace.archive).select(
        "file_name", "file_id", "length", "sha256"
    )


def restore_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed files, restore them to a new folder and list the restored files."""
    workspace = _Workspace.create(spark)
    restore_dir = new_scratch_path(spark)
    archive_landing(spark, Dataset(spark, data_dir).landing_files(), workspace.archive)
    restore_files(spark, workspace.archive, restore_dir)
    return scan_landing(spark, restore_dir, "*").select(
        "file_name",
        F.octet_length("content").cast("bigint").alias("length"),
        F.sha2("content", 256).alias("sha256"),
    )


def ingest_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files into an empty raw table and return its rows."""
    workspace = _Workspace.create(spark)
    ingest(
        spark,
        Dataset(spark, data_dir).landing_files(),
        workspace.archive,
        workspace.raw,
    )
    return read_raw(spark, workspace.raw).select(_RAW_TEXT_COLUMNS)


def ingest_with_reader_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with a feed spec that expects a label line after the preamble and recognises common null tokens."""
    workspace = _Workspace.create(spark)
    spec = replace(DEFAULT_FEED, label_line=True, null_tokens=COMMON_NULL_TOKENS)
    ingest(
        spark,
        Dataset(spark, data_dir).landing_files(),
        workspace.archive,
        workspace.raw,
        spec,
    )
    return read_raw(spark, workspace.raw).select(_RAW_TEXT_COLUMNS)


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, dropping lines with extra fields, and return all quarantined malformed lines."""
    workspace = _Workspace.create(spark)
    spec = replace(DEFAULT_FEED, extra_fields="drop")
    files = Dataset(spark, data_dir).landing_files()
    ingest(
        spark,
        files,
        workspace.archive,
        workspace.raw,
        spec,
        quarantine_path=workspace.quarantine,
    )
    return (
        open_malformed_lines_table(spark, workspace.quarantine)
        .read()
        .drop("snapshot_date")
    )


def ingest_into_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed files into a copy of the raw history and return the whole table."""
    dataset = Dataset(spark, data_dir)
    workspace = _Workspace.create(spark)
    write_raw(dataset.raw_holdings(), workspace.raw)
    ingest(
        spark,
        dataset.landing_files(),
        workspace.archive,
        workspace.raw,
        imported_history=True,
    )
    return read_raw(spark, workspace.raw).select(*_RAW_TEXT_COLUMNS, "loaded_at")


def ingest_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = datetime(2024, 6, 15, tzinfo=UTC),
) -> DataFrame:
    """Ingest up to ``stopped_at``, restart, and report whether the restart kept, added or replaced each file."""
    files = Dataset(spark, data_dir).landing_files()
    workspace = _Workspace.create(spark)
    ingest(
        spark,
        files.filter(F.col("landed_at") < stopped_at),
        workspace.archive,
        workspace.raw,
    )
    restart_report = ingest(spark, files, workspace.archive, workspace.raw)

    is_restart = F.col("run_id") == restart_report.run_id
    action = (
        F.when(~F.bool_or(is_restart), "kept")
        .when(F.bool_and(is_restart), "added")
        .otherwise("replaced")
    )
    loads_by_file = (
        read_ledger(spark, workspace.raw).filter("converted").groupBy("file_name")
    )
    file_actions = loads_by_file.agg(
        F.max(arrival_order())["file_id"].alias("file_id"), action.alias("action")
    )
    row_counts = read_raw(spark, workspace.raw).groupBy("file_name").count()
    return file_actions.join(row_counts, "file_name", "left").select(
        "file_name",
        "file_id",
        F.coalesce("count", F.lit(0)).alias("row_count"),
        "action",
    )


def refill_lost_archive(
    spark: SparkSession,
    data_dir: str,
    lost_at: datetime = datetime(2024, 6, 15, tzinfo=UTC),
) -> DataFrame:
    """Ingest up to ``lost_at``, simulate losing the archive, ingest again and list the backfilled archive."""
    files = Dataset(spark, data_dir).landing_files()
    workspace = _Workspace.create(spark)
    ingest(
        spark,
        files.filter(F.col("landed_at") < lost_at),
        new_scratch_path(spark),
        workspace.raw,
    )
    ingest(spark, files, workspace.archive, workspace.raw)
    row_counts = read_raw(spark, workspace.raw).groupBy("file_name").count()
    return (
        read_archive(spark, workspace.archive)
        .join(row_counts, "file_name", "left")
        .select(
            "file_name",
            "file_id",
            "length",
            "sha256",
            F.coalesce("count", F.lit(0)).alias("row_count"),
            (F.col("landed_at") < lost_at).alias("refilled"),
        )
    )


def rebuild_raw_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed files, rebuild the raw table from the archive alone and summarise each snapshot."""
    workspace = _Workspace.create(spark)
    archive_landing(spark, Dataset(spark, data_dir).landing_files(), workspace.archive)
    rebuild_raw(spark, workspace.archive, workspace.raw)
    return (
        read_raw(spark, workspace.raw)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.count_distinct("file_name").alias("file_count"),
            F.count("*").alias("row_count"),
            F.count_distinct("code").alias("code_count"),
            F.max(parse_grouped_int("quantity")).alias("max_quantity"),
        )
    )


def symbol_quantity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's raw row count and quantity sum, max and min across all indexes."""
    return compute_key_stats(
        parse_raw_rows(Dataset(spark, data_dir).raw_holdings()), ["symbol"], "quantity"
    )


def attach_symbol_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticker's market-wide quantity statistics to its raw rows."""
    rows = parse_raw_rows(Dataset(spark, data_dir).raw_holdings()).select(
        "symbol", *SNAPSHOT_KEYS, "quantity"
    )
    return attach_stats(
        rows, compute_key_stats(rows, ["symbol"], "quantity"), ["symbol"]
    )
