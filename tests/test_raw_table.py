"""Tests that the raw table's date partition values round-trip, including across upserts, deletes and compaction."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from indexfeed.plans.ingest import ingest
from indexfeed.schemas import RAW_SCHEMA, TRADING_DAYS_SCHEMA
from indexfeed.sources.partitioned import PartitionedTable
from indexfeed.sources.raw import compact_raw, open_raw_table, read_raw, write_raw
from indexfeed.storage import Folder
from tests.builders import (
    collect_multiset,
    data_files,
    make_delivery,
    make_deliveries_df,
    make_raw_df,
    make_raw_row,
    stop,
)
from tests.events import recorded

DAY = "30-01-25"
PARTITION_VALUES = [DAY, "", " ", "0012", "null", "01/03/24", "a=b%20*é"]


@pytest.fixture
def path(spark, tmp_path):
    """Create a raw table with two files per partition, one from each of two appends, and return its path."""
    for index_code in ("ONE", "TWO"):
        rows = [
            make_raw_row("A", token, index_code=index_code)
            for token in PARTITION_VALUES
        ]
        open_raw_table(spark, str(tmp_path / "raw")).append(
            make_raw_df(spark, rows * 2)
        )
    return str(tmp_path / "raw")


def count_files_per_partition(spark, path):
    return dict(
        open_raw_table(spark, path)
        .file_counts()
        .select("snapshot_date", "files")
        .collect()
    )


def test_partition_values_round_trip_and_write_overwrites_only_matching_partition(
    spark, path
):
    assert read_raw(spark, path).schema == RAW_SCHEMA
    assert collect_multiset(read_raw(spark, path), "snapshot_date") == {
        (token,): 4 for token in PARTITION_VALUES
    }
    write_raw(make_raw_df(spark, [make_raw_row("NEW", "")]), path)
    assert collect_multiset(read_raw(spark, path), "snapshot_date") == {
        (token,): 4 if token else 1 for token in PARTITION_VALUES
    }


@pytest.mark.parametrize("token", [DAY, ""])
def test_snapshot_date_filter_prunes_partitions(spark, path, tmp_path, token):
    with recorded(spark, tmp_path) as metrics:
        assert (
            len(read_raw(spark, path).filter(F.col("snapshot_date") == token).collect())
            == 4
        )
    assert metrics.raw_scans == [4]


def test_compaction_preserves_rows_and_deletes_replaced_files(spark, path, tmp_path):
    deliveries_df = make_deliveries_df(
        spark, [make_delivery(1, "DEMODia_03-02-25.csv", ["X;X;ON;1;100"])]
    )
    ingest(spark, deliveries_df, str(tmp_path / "archive"), path)
    expected_rows = collect_multiset(read_raw(spark, path))
    files_before = data_files(path)
    assert len(compact_raw(spark, path)) == len(PARTITION_VALUES)
    assert count_files_per_partition(spark, path) == dict.fromkeys(
        [*PARTITION_VALUES, "03-02-25"], 1
    )
    assert collect_multiset(read_raw(spark, path)) == expected_rows
    unchanged_files = {
        name: mtime
        for name, mtime in files_before.items()
        if "03-02-25" in name or "_ledger" in name
    }
    assert files_before.items() & data_files(path).items() == unchanged_files.items()
    assert compact_raw(spark, path) == set()

    deliveries_df = deliveries_df.union(
        make_deliveries_df(
            spark, [make_delivery(2, f"ONEDia_{DAY}.csv", ["FIXED;F;ON;1;100"])]
        )
    )
    assert (
        ingest(spark, deliveries_df, str(tmp_path / "archive"), path).converted_count
        == 1
    )
    partition_df = read_raw(spark, path).filter(F.col("snapshot_date") == DAY)
    assert collect_multiset(partition_df, "index_code", "code") == {
        ("ONE", "FIXED"): 1,
        ("TWO", "A"): 2,
    }


def test_compaction_splits_large_partition_into_balanced_files_by_target_size(
    spark, tmp_path, configure
):
    path = str(tmp_path / "raw")
    quantity_col = F.md5(F.col("id").cast("string")).alias("quantity")
    file_name_col = (
        F.when(F.col("id") % 3 == 0, "hot")
        .otherwise((F.col("id") % 500).cast("string"))
        .alias("file_name")
    )
    skewed_df = spark.range(30_000, numPartitions=24).select(
        file_name_col, quantity_col, F.lit(DAY).alias("snapshot_date")
    )
    skewed_df.write.partitionBy("snapshot_date").parquet(path)
    partition_bytes = open_raw_table(spark, path).file_counts().first().bytes
    assert compact_raw(spark, path, math.ceil(partition_bytes / 24)) == set()

    configure({"spark.sql.files.maxRecordsPerFile": "100"})
    assert compact_raw(spark, path, math.ceil(partition_bytes / 3)) == {DAY}
    row_counts = [
        row["count"]
        for row in read_raw(spark, path)
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    ]
    assert (
        len(row_counts) == 3 and sum(row_counts) == 30_000 and max(row_counts) < 15_000
    )


def test_compacted_files_keep_their_rows_when_committed(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "raw")
    original_apply = PartitionedTable._apply
    staged_rows_by_file = []
    partition_col = F.explode(F.lit(PARTITION_VALUES)).alias("snapshot_date")
    raw_df = spark.range(600, numPartitions=6).select(
        F.col("id").cast("string").alias("file_name"), partition_col
    )
    raw_df.write.partitionBy("snapshot_date").parquet(path)

    def collect_rows_by_file(table_path):
        grouped = read_raw(spark, table_path).groupBy(
            "_metadata.file_path", "snapshot_date"
        )
        return sorted(
            (token, sorted(names))
            for _, token, names in grouped.agg(F.collect_list("file_name")).collect()
        )

    def capture_and_apply(table, update_dir):
        staged_rows_by_file.extend(collect_rows_by_file((update_dir / "rows").uri))
        original_apply(table, update_dir)

    monkeypatch.setattr(PartitionedTable, "_apply", capture_and_apply)
    compact_raw(
        spark,
        path,
        math.ceil(open_raw_table(spark, path).file_counts().first().bytes / 3),
    )
    assert count_files_per_partition(spark, path) == dict.fromkeys(PARTITION_VALUES, 3)
    assert collect_rows_by_file(path) == staged_rows_by_file


@pytest.mark.parametrize("step", ["write_names", "retire", "move_to"])
def test_interrupted_compaction_completes_on_retry(spark, path, monkeypatch, step):
    expected_rows = collect_multiset(read_raw(spark, path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, step, stop)
        compact_raw(spark, path)
    compact_raw(spark, path)
    assert collect_multiset(read_raw(spark, path)) == expected_rows
    assert count_files_per_partition(spark, path) == dict.fromkeys(PARTITION_VALUES, 1)


def test_compaction_rejects_missing_table_and_zero_target_size(spark, path):
    with pytest.raises(FileNotFoundError):
        compact_raw(spark, f"{path}-mistyped")
    with pytest.raises(ValueError, match="positive"):
        compact_raw(spark, path, 0)
