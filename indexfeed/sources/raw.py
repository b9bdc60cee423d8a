"""The raw table: the string fields of every data line, partitioned by date token.

The ledger of processed deliveries is stored in a hidden subfolder of the table, so deleting or
replacing the table also removes the ledger and the two stay consistent.

A date token can be any string and round-trips exactly, even if it is empty or not a valid date. It is never null;
rows without a token are stored under the empty string.
"""

from pyspark.sql import DataFrame, SparkSession

from indexfeed.schemas import LEDGER_SCHEMA, MALFORMED_LINES_SCHEMA, RAW_SCHEMA
from indexfeed.sources.partitioned import (
    TARGET_FILE_BYTES,
    PartitionedTable,
    create_append_writer,
    create_empty_df,
)
from indexfeed.storage import Folder


def open_raw_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        path,
        RAW_SCHEMA,
        ["snapshot_date"],
        sort_by=["file_name"],
        never_null=["snapshot_date"],
    )


def open_malformed_lines_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        path,
        MALFORMED_LINES_SCHEMA,
        ["snapshot_date"],
        sort_by=["file_name", "line_no"],
    )


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read the full raw table, partitioned or not. Raise ``FileNotFoundError`` if the path does not exist."""
    return _open_existing_table(spark, path).read()


def write_raw(df: DataFrame, path: str) -> None:
    """Bulk load raw rows, overwriting only the date partitions present in ``df``."""
    table = open_raw_table(df.sparkSession, path)
    table.recover()
    table.expecting(df).overwrite_partitions(df)


def compact_raw(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> set[str]:
    """Compact the small files left by daily and late loads into files of about ``target_bytes``.

    Only partitions with more files than their size requires are rewritten, and their names are returned. The data is
    unchanged, the ledger stays valid, and an interrupted run is completed by the next one.
    """
    return _open_existing_table(spark, path).compact(target_bytes)


def read_ledger(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read the ledger: one row per conversion or rejection of a delivery, with the run that processed it."""
    folder = _get_ledger_folder(spark, raw_path)
    return (
        spark.read.schema(LEDGER_SCHEMA).parquet(folder.uri)
        if folder.exists()
        else create_empty_df(spark, LEDGER_SCHEMA)
    )


def append_ledger(entries_df: DataFrame, raw_path: str) -> None:
    folder = _get_ledger_folder(entries_df.sparkSession, raw_path)
    create_append_writer(
        entries_df.select(LEDGER_SCHEMA.names).hint("rebalance")
    ).parquet(folder.uri)


def _open_existing_table(spark: SparkSession, path: str) -> PartitionedTable:
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"there is no raw table at {path}")
    return open_raw_table(spark, path)


def _get_ledger_folder(spark: SparkSession, raw_path: str) -> Folder:
    return Folder(spark, raw_path) / "_ledger" / "deliveries"
