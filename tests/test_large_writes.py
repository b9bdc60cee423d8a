"""Tests that large writes limit shuffle volume and task size while preserving rows. All holdings are synthetic."""

import pytest
from pyspark.sql import functions as F

from indexfeed.operators import parcels, sizing
from indexfeed.sources.raw import compact_raw, open_raw_table, read_raw, write_raw
from tests.builders import collect_multiset, data_files, make_raw_df, make_raw_row
from tests.events import recorded
from tests.test_sizing import create_raw_history


@pytest.fixture
def small_and_large(spark, tmp_path, monkeypatch):
    """Provide a runner that executes a job twice and returns the Spark metrics for both runs.

    The first run targets the ``small`` directory. The second targets ``large`` with 10,000 rows per task.
    """

    def run(job):
        run_metrics = []
        for dir_name, rows_per_task in (("small", 500_000), ("large", 10_000)):
            monkeypatch.setattr(sizing, "TASK_ROWS", rows_per_task)
            with recorded(spark, tmp_path) as metrics:
                job(str(tmp_path / dir_name))
            run_metrics.append(metrics)
        return run_metrics

    return run


def test_large_write_reduces_shuffle_bytes(
    spark, tmp_path, small_and_large, monkeypatch
):
    monkeypatch.setattr(parcels, "BUFFER_BYTES", 1 << 20)
    edge_cases_df = make_raw_df(
        spark,
        [
            make_raw_row(None, ""),
            make_raw_row("", "a=b%20*é", None),
            make_raw_row(" é", " "),
        ]
        * 2,
    )
    raw_df = (
        create_raw_history(spark, 2000, 10)
        .withColumn("name", F.lit("NAME"))
        .union(edge_cases_df)
    )
    small_metrics, large_metrics = small_and_large(lambda path: write_raw(raw_df, path))
    assert (
        large_metrics.bytes_shuffled < 0.6 * small_metrics.bytes_shuffled
        and large_metrics.rows_shuffled < 200
    )
    assert collect_multiset(
        read_raw(spark, str(tmp_path / "large"))
    ) == collect_multiset(raw_df)
    assert len(data_files(tmp_path / "large")) == 13


def test_write_splits_large_partition_across_tasks_and_keeps_unexpected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 250)
    raw_df = create_raw_history(spark, 4000, 2).repartition(8)
    table = open_raw_table(spark, str(tmp_path / "raw"))
    table.expecting(raw_df.filter("snapshot_date = '01-01-25'")).overwrite(raw_df)
    assert collect_multiset(table.read()) == collect_multiset(raw_df)
    assert collect_multiset(table.file_counts(), "snapshot_date", "files") == {
        ("01-01-25", 4): 1,
        ("02-01-25", 1): 1,
    }


def test_upsert_into_large_table_does_not_shuffle_unchanged_rows(
    spark, tmp_path, small_and_large
):
    file_names = [f"I0Dia_{day:02d}-01-25.csv" for day in range(1, 10)]
    updates_df = make_raw_df(
        spark,
        [
            make_raw_row("NEW", day, file_name=name)
            for name in file_names
            for day in ("01-01-25", "")
        ],
    )
    for dir_name in ("small", "large"):
        write_raw(create_raw_history(spark, 2000, 10), str(tmp_path / dir_name))
    small_metrics, large_metrics = small_and_large(
        lambda path: open_raw_table(spark, path).upsert(
            updates_df, ["file_name"], any_partition=True
        )
    )
    assert large_metrics.rows_shuffled < 2000 < small_metrics.rows_shuffled
    result_df = read_raw(spark, str(tmp_path / "large"))
    assert collect_multiset(result_df) == collect_multiset(
        read_raw(spark, str(tmp_path / "small"))
    )
    assert collect_multiset(result_df, F.col("code") == "NEW") == {
        (False,): 20_000 - 9 * 20,
        (True,): 18,
    }


def test_large_compaction_reduces_shuffle_bytes(spark, tmp_path, small_and_large):
    raw_df = create_raw_history(spark, 4000, 4).withColumn("name", F.lit("NAME"))
    for dir_name in ("small", "large"):
        raw_df.repartition(2).write.partitionBy("snapshot_date").parquet(
            str(tmp_path / dir_name)
        )
    small_metrics, large_metrics = small_and_large(
        lambda path: compact_raw(spark, path)
    )
    assert (
        large_metrics.bytes_shuffled < 0.6 * small_metrics.bytes_shuffled
        and large_metrics.rows_shuffled < 200
    )
    assert collect_multiset(
        read_raw(spark, str(tmp_path / "large"))
    ) == collect_multiset(raw_df)
    assert len(data_files(tmp_path / "large")) == 4
