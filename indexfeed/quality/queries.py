"""Run each data quality check on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from indexfeed.operators.holdings import clustered
from indexfeed.plans.ingest import ingest
from indexfeed.quality import files, timeliness, values
from indexfeed.schemas import LINE_FIELDS, SERIES_KEYS
from indexfeed.sources.archive import read_archive
from indexfeed.sources.dataset import Dataset
from indexfeed.sources.raw import read_raw
from indexfeed.storage import new_scratch_path


def landing_file_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each delivery as accepted for ingest or with the reason it is skipped."""
    return files.classify_deliveries(Dataset(spark, data_dir).landing_files())


def file_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each accepted file's encoding, title date, header and total row."""
    return files.check_layout(Dataset(spark, data_dir).landing_files())


def duplicate_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries whose content duplicates an earlier delivery, regardless of file name."""
    return files.find_duplicate_deliveries(Dataset(spark, data_dir).landing_files())


def correction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a line-level diff of the landed corrections against the raw table."""
    dataset = Dataset(spark, data_dir)
    return files.diff_pending_corrections(
        dataset.landing_files(), dataset.raw_holdings()
    )


def audit_raw_against_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files and check each file's raw rows against its archived copy."""
    archive_path = new_scratch_path(spark)
    raw_path = new_scratch_path(spark)
    ingest(spark, Dataset(spark, data_dir).landing_files(), archive_path, raw_path)
    return files.audit_archive(
        read_archive(spark, archive_path), read_raw(spark, raw_path)
    )


def strict_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that fail to parse and count the occurrences of each invalid value."""
    quarantined = values.quarantine_unparseable_rows(
        Dataset(spark, data_dir).raw_holdings(), new_scratch_path(spark)
    )
    return values.summarise_parse_failures(quarantined)


def deduplicate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate positions by index, ticker and date, and flag conflicting duplicates."""
    dataset = Dataset(spark, data_dir)
    return values.summarise_position_duplicates(
        clustered(dataset.usable_observations(), dataset.raw_holdings(), SERIES_KEYS)
    )


def restated_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the positions restated by a later load, along with their original values."""
    dataset = Dataset(spark, data_dir)
    return values.find_restatements(
        clustered(dataset.usable_observations(), dataset.raw_holdings(), SERIES_KEYS)
    )


def reconcile_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each loaded file's holdings with its total row."""
    return values.reconcile_totals(Dataset(spark, data_dir).raw_holdings())


def locate_misplaced_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weights likely inflated tenfold by a misplaced decimal comma and suggest corrections."""
    return values.find_misplaced_commas(Dataset(spark, data_dir).raw_holdings())


def unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List symbols that match no listed ticker, such as footer text, typos and former tickers."""
    dataset = Dataset(spark, data_dir)
    return values.find_unlisted_symbols(
        dataset.observations(), dataset.listings(), dataset.ticker_changes()
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table's string columns exactly as they are stored."""
    return values.profile_columns(
        Dataset(spark, data_dir).raw_holdings(),
        ["index_code", *LINE_FIELDS, "snapshot_date"],
    )


def missing_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days on which an index is missing an expected snapshot."""
    dataset = Dataset(spark, data_dir)
    return timeliness.find_missing_days(
        dataset.raw_holdings(), dataset.index_definitions(), dataset.trading_days()
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load delays of the daily files per index and month."""
    return timeliness.compute_load_delays(Dataset(spark, data_dir).raw_holdings())


def stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that are identical to the index's previous snapshot."""
    return timeliness.find_stale_snapshots(
        Dataset(spark, data_dir).positions(["quantity"])
    )
