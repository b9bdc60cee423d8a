"""Streaming results match batch results regardless of arrival order, restarts and replays."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from indexfeed.definitions import get_sql_definition
from indexfeed.plans.ingest import read_rejected_files
from indexfeed.schemas import LANDING_SCHEMA, LINE_FIELDS, RAW_SCHEMA, SNAPSHOT_KEYS
from indexfeed.sources.archive import read_archive
from indexfeed.sources.raw import read_raw
from indexfeed.streaming import holdings, loading, monitoring, runner
from tests.builders import (
    NOON,
    make_arrow_table,
    collect_multiset,
    data_files,
    make_raw_row,
)
from tests.comparison import assert_matches_sql, connect
from tests.events import recorded

RAW_STREAMS = {
    "stream_drop_repeats": (
        loading.start_distinct_lines,
        loading.distinct_lines_table,
        [],
    ),
    "stream_series_stats": (
        holdings.start_series_stats,
        holdings.series_stats_table,
        ["bucket"],
    ),
    "stream_current_positions": (
        holdings.start_current_positions,
        holdings.current_positions_table,
        ["bucket"],
    ),
    "stream_weight_changes": (
        holdings.start_weight_changes,
        holdings.weight_changes_table,
        ["loaded_at"],
    ),
    "stream_load_volume": (
        monitoring.start_load_volume,
        monitoring.load_volume_table,
        ["month"],
    ),
    "stream_feed_silences": (
        monitoring.start_silences,
        monitoring.silences_table,
        ["bucket"],
    ),
}


class FileStreamSource:
    """A streaming source directory where each added Parquet file becomes one micro-batch."""

    def __init__(self, spark, folder: Path, schema):
        self.folder = folder
        self.schema = schema
        folder.mkdir()
        self.stream = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(folder))
        )

    def add(self, rows):
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.folder / f"{len(data_files(self.folder))}.parquet",
        )


def run_with_batch_failure(monkeypatch, start_query):
    """Fail the next micro-batch after its writes but before its commit, then restart the query to replay it."""
    original_start_stream = runner.start_stream

    def start_failing_stream(stream_df, on_batch, *args):
        def write_then_fail(batch):
            on_batch(batch)
            raise OSError("stopped before the batch was committed")

        return original_start_stream(stream_df, write_then_fail, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        for module in (holdings, loading, monitoring):
            patch.setattr(module, "start_stream", start_failing_stream)
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize("name", RAW_STREAMS)
def test_raw_stream_handles_out_of_order_rows_and_batch_replay(
    spark, tmp_path, monkeypatch, awkward_dir, name
):
    start_query, open_table, internal_columns = RAW_STREAMS[name]
    rows = pq.read_table(f"{awkward_dir}/raw_holdings.parquet").to_pylist()
    rng = random.Random(1)
    # Two batches in date order, then a batch of late-arriving rows across all dates.
    batches = [[], [], []]
    for row in rows:
        batches[
            2 if rng.random() < 0.3 else int(row["snapshot_date"][3:5] >= "04")
        ].append(row)
    source = FileStreamSource(spark, tmp_path / "feed", RAW_SCHEMA)
    table_path = str(tmp_path / "table")

    def restart():
        return start_query(source.stream, table_path, str(tmp_path / "checkpoint"))

    source.add(batches[0])
    restart().awaitTermination()
    source.add(batches[1])
    source.add(batches[2])
    run_with_batch_failure(monkeypatch, restart)
    assert_matches_sql(
        open_table(spark, table_path).read().drop(*internal_columns),
        get_sql_definition(name),
        awkward_dir,
    )


def test_ingest_handles_out_of_order_deliveries_and_batch_replay(
    spark, tmp_path, monkeypatch, awkward_dir
):
    deliveries = pq.read_table(f"{awkward_dir}/landing_files.parquet").to_pylist()
    source = FileStreamSource(spark, tmp_path / "feed", LANDING_SCHEMA)
    archive_path = str(tmp_path / "archive")
    raw_path = str(tmp_path / "raw")

    def restart():
        return loading.start_ingest(
            source.stream, archive_path, raw_path, str(tmp_path / "checkpoint")
        )

    source.add(deliveries[::2])
    restart().awaitTermination()
    source.add(deliveries[1::2])
    run_with_batch_failure(monkeypatch, restart)

    raw_df = read_raw(spark, raw_path).select(
        "file_id", "file_name", *SNAPSHOT_KEYS, *LINE_FIELDS
    )
    assert_matches_sql(raw_df, get_sql_definition("stream_ingest_files"), awkward_dir)
    triage = connect(awkward_dir).sql(get_sql_definition("landing_file_triage"))
    expected_archived_ids = (
        triage.filter("status IN ('accepted', 'no_date')").select("file_id").fetchall()
    )
    assert collect_multiset(
        read_archive(spark, archive_path), "file_id"
    ) == dict.fromkeys(expected_archived_ids, 1)
    undated_files = triage.filter("status = 'no_date'").select("file_name").fetchall()
    assert collect_multiset(read_rejected_files(spark, raw_path)).keys() == set(
        undated_files
    )


def test_on_time_snapshot_is_appended_and_late_snapshot_updates_its_successor(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "feed", RAW_SCHEMA)
    table_path = str(tmp_path / "table")

    def process_batch(*rows):
        source.add(rows)
        holdings.start_weight_changes(
            source.stream, table_path, str(tmp_path / "checkpoint")
        ).awaitTermination()
        stored_df = holdings.weight_changes_table(spark, table_path).read()
        return collect_multiset(
            stored_df, "weight_pct", "prev_weight_pct", "gap_days"
        ).keys()

    process_batch(make_raw_row("A", "01-01-25", "1"))
    first_day_files = data_files(f"{table_path}/snapshot_date=2025-01-01")
    assert process_batch(make_raw_row("A", "09-01-25", "9")) == {
        (1, None, None),
        (9, 1, 8),
    }
    assert process_batch(make_raw_row("A", "05-01-25", "5")) == {
        (1, None, None),
        (5, 1, 4),
        (9, 5, 4),
    }
    assert data_files(f"{table_path}/snapshot_date=2025-01-01") == first_day_files


def test_backlog_is_split_into_batches_and_bucket_count_is_persisted(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "feed", RAW_SCHEMA)
    table_path = str(tmp_path / "table")
    for day in (1, 2):
        source.add(
            [
                make_raw_row("A", f"0{day}-01-25", index_code=f"I{n}")
                for n in range(20 * day)
            ]
        )
    stream_df = runner.read_stream(
        spark, str(source.folder), RAW_SCHEMA, max_batch_bytes=1
    )
    query = holdings.start_current_positions(
        stream_df, table_path, str(tmp_path / "checkpoint"), buckets=3
    )
    query.awaitTermination()
    table = holdings.current_positions_table(spark, table_path)
    assert len(query.recentProgress) == 2
    assert (table.buckets, len(table.partitions()), table.read().count()) == (3, 3, 40)
    with pytest.raises(ValueError, match="3 buckets"):
        holdings.current_positions_table(spark, table_path, buckets=4)


def test_late_row_recomputes_only_its_own_series(spark, tmp_path, monkeypatch):
    source = FileStreamSource(spark, tmp_path / "feed", RAW_SCHEMA)
    table_path = str(tmp_path / "table")
    recomputed_rows = []
    original_stored_since = holdings._stored_since

    def spy_stored_since(*args):
        recomputed_rows.append(collect_multiset(original_stored_since(*args), "symbol"))
        return original_stored_since(*args)

    monkeypatch.setattr(holdings, "_stored_since", spy_stored_since)
    for rows in (
        [(code, day) for code in ("LATE", "ON_TIME") for day in (2, 3)],
        [("LATE", 1), ("ON_TIME", 4)],
    ):
        source.add([make_raw_row(code, f"0{day}-01-25") for code, day in rows])
        holdings.start_weight_changes(
            source.stream, table_path, str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert recomputed_rows == [{}, {("LATE",): 2}]
    assert collect_multiset(
        holdings.weight_changes_table(spark, table_path).read(), "gap_days"
    ) == {(None,): 2, (1,): 4}


def test_late_rows_split_then_close_feed_gap(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "feed", RAW_SCHEMA)
    table_path = str(tmp_path / "table")

    def load_and_get_gap_hours(*hour_offsets):
        source.add(
            [
                make_raw_row("A", "01-01-25", loaded_at=NOON + timedelta(hours=offset))
                for offset in hour_offsets
            ]
        )
        monitoring.start_silences(
            source.stream, table_path, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return sorted(
            row.silent_seconds / 3600
            for row in monitoring.silences_table(spark, table_path).read().collect()
        )

    assert load_and_get_gap_hours(0, 100, 350) == [250]
    assert load_and_get_gap_hours(230) == [120, 130]
    assert load_and_get_gap_hours(150, 250) == []


def test_affected_bucket_is_written_once(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "feed", RAW_SCHEMA)
    table_path = str(tmp_path / "table")
    source.add([make_raw_row(f"S{i}", "01-01-25") for i in range(50)])
    holdings.start_current_positions(
        source.stream, table_path, str(tmp_path / "checkpoint")
    ).awaitTermination()
    source.add([make_raw_row("S0", "02-01-25")])
    with recorded(spark, tmp_path) as metrics:
        holdings.start_current_positions(
            source.stream, table_path, str(tmp_path / "checkpoint")
        ).awaitTermination()
    # The single incoming row is staged, then all 50 rows in its bucket are rewritten.
    assert metrics.rows_written == 1 + 50
