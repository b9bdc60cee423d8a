"""Large tables use more tasks and fewer shuffles without changing results. All holdings are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from indexfeed.definitions import get_sql_definition
from indexfeed.operators import sizing
from indexfeed.operators.holdings import clustered
from indexfeed.quality.files import diff_pending_corrections
from indexfeed.registry import discover_queries
from indexfeed.schemas import RAW_SCHEMA
from indexfeed.sources.dataset import Dataset
from indexfeed.sources.raw import open_raw_table, write_raw
from indexfeed.storage import materialize
from indexfeed.streaming import loading
from indexfeed.streaming.runner import read_stream
from tests.builders import (
    NOON,
    collect_multiset,
    make_delivery,
    make_deliveries_df,
    make_raw_df,
    make_raw_row,
)
from tests.comparison import assert_matches_sql
from tests.events import recorded

SESSION_TASKS = 8


@pytest.fixture
def run_as_large(spark, awkward_dir, tmp_path, monkeypatch):
    """Provide a runner that sizes a query for 24 tasks, checks it against its SQL definition and returns its metrics."""
    monkeypatch.setattr(
        sizing, "TASK_ROWS", Dataset(spark, awkward_dir).raw_holdings().count() // 24
    )

    def run(query_name):
        with recorded(spark, tmp_path) as metrics:
            assert assert_matches_sql(
                discover_queries()[query_name](spark, awkward_dir),
                get_sql_definition(query_name),
                awkward_dir,
            )
        return metrics

    return run


def get_max_task_count(metrics, *markers):
    return max(map(len, metrics.tasks_of(*markers)))


def create_raw_history(spark, num_series, num_days):
    """Return materialized raw rows in date order, with 20 holdings per index."""
    series_id = F.col("id") % num_series
    date_token = F.format_string("%02d-01-25", F.floor(F.col("id") / num_series) + 1)
    index_code = F.format_string("I%d", F.floor(series_id / 20))
    columns = {
        "index_code": index_code,
        "code": F.format_string("C%d", series_id),
        "name": F.md5(series_id.cast("string")),
        "share_class": F.lit("ON"),
        "quantity": F.crc32(series_id.cast("string")).cast("string"),
        "weight": F.format_string("%d,5", F.col("id") % 7),
        "snapshot_date": date_token,
        "file_name": F.concat(index_code, F.lit("Dia_"), date_token, F.lit(".csv")),
        "loaded_at": F.lit(NOON),
        "file_id": F.lit(None).cast("bigint"),
    }
    return materialize(
        spark.range(0, num_series * num_days, 1, 1)
        .withColumns(columns)
        .select(RAW_SCHEMA.names)
    )


def test_sector_weights_task_count_scales_with_history_size(run_as_large, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        get_max_task_count(run_as_large("sector_weights"), "Aggregate", "row_level")
        > SESSION_TASKS
    )


def test_correction_diff_shuffles_only_lines_of_corrected_files(
    spark, tmp_path, configure
):
    new_files = [
        make_delivery(file_id, f"NEW{file_id}Dia_01-01-25.csv", [])
        for file_id in range(1, 300)
    ]
    deliveries_df = materialize(
        make_deliveries_df(
            spark,
            [make_delivery(0, "I0Dia_01-01-25.csv", ["C0;X;ON;1;1,0"]), *new_files],
        )
    )
    raw_df = create_raw_history(spark, 200, 20)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    with recorded(spark, tmp_path) as metrics:
        assert collect_multiset(
            diff_pending_corrections(deliveries_df, raw_df),
            "stored_count",
            "landed_count",
        ) == {(1, 0): 20, (0, 1): 1}
    assert metrics.rows_shuffled < 2000


def test_point_in_time_stats_task_count_scales_with_history_size(run_as_large):
    assert (
        get_max_task_count(
            run_as_large("point_in_time_stats"), "Aggregate", "snapshot_date"
        )
        > SESSION_TASKS
    )


def test_rebalance_trades_task_count_scales_with_history_size(
    spark, awkward_dir, tmp_path, monkeypatch
):
    trades_query = discover_queries()["rebalance_trades"]
    columns = [
        "index_code",
        "symbol",
        "snapshot_date",
        "action",
        "prev_quantity",
        "quantity",
        F.round("trade_pct", 6),
    ]
    expected = collect_multiset(trades_query(spark, awkward_dir), *columns)
    monkeypatch.setattr(
        sizing, "TASK_ROWS", Dataset(spark, awkward_dir).raw_holdings().count() // 24
    )
    with recorded(spark, tmp_path) as metrics:
        assert collect_multiset(trades_query(spark, awkward_dir), *columns) == expected
    assert get_max_task_count(metrics, "SortAggregate", "sound_before") > SESSION_TASKS


def test_large_batch_deduplication_shuffles_once_and_drops_stored_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 150)
    source_path, table_path, checkpoint_path = (
        str(tmp_path / name) for name in ("feed", "table", "checkpoint")
    )
    edge_cases_df = make_raw_df(
        spark,
        [make_raw_row(None, ""), make_raw_row(None, ""), make_raw_row("", "", None)],
    )
    for num_days in (2, 5):
        batch_df = create_raw_history(spark, 200, num_days).union(edge_cases_df)
        batch_df.write.mode("append").parquet(source_path)
        with recorded(spark, tmp_path) as metrics:
            loading.start_distinct_lines(
                read_stream(spark, source_path, RAW_SCHEMA), table_path, checkpoint_path
            ).awaitTermination()
        assert collect_multiset(
            loading.distinct_lines_table(spark, table_path).read()
        ) == collect_multiset(
            batch_df.select(loading.DISTINCT_LINES_SCHEMA.names).distinct()
        )
    assert metrics.rows_shuffled < 1000 + 400 + 100


def test_upsert_into_large_table_shuffles_retained_rows_once(
    spark, tmp_path, monkeypatch, configure
):
    table_path = str(tmp_path / "raw")
    write_raw(create_raw_history(spark, 2000, 2), table_path)
    file_names = [
        "I0Dia_01-01-25.csv",
        "I0Dia_02-01-25.csv",
        *(f"NEW{i}.csv" for i in range(300)),
    ]
    updates_df = materialize(
        make_raw_df(
            spark,
            [make_raw_row("NEW", "01-01-25", file_name=name) for name in file_names],
        )
    )
    monkeypatch.setattr(sizing, "TASK_ROWS", 1000)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    with recorded(spark, tmp_path) as metrics:
        open_raw_table(spark, table_path).upsert(
            updates_df, ["file_name"], any_partition=True
        )
    assert metrics.rows_shuffled < 2 * 4000
    assert collect_multiset(
        open_raw_table(spark, table_path).read(), F.col("code") == "NEW"
    ) == {(False,): 4000 - 40, (True,): 302}


def test_closing_price_lookup_task_count_scales_with_history_size(run_as_large):
    assert (
        get_max_task_count(
            run_as_large("index_price_levels"), "Aggregate", "day_before", "close"
        )
        > SESSION_TASKS
    )


def test_weight_changes_task_count_scales_with_batch_size(run_as_large):
    assert (
        get_max_task_count(
            run_as_large("stream_weight_changes"), "Aggregate", "snapshot_date"
        )
        > SESSION_TASKS
    )


def test_split_reconciliation_positions_task_count_scales_with_history_size(
    run_as_large,
):
    assert (
        get_max_task_count(
            run_as_large("reconcile_share_splits"), "SortAggregate", "loaded_at"
        )
        > SESSION_TASKS
    )


@pytest.mark.parametrize(("max_rows", "shuffles"), [(100, 2), (10_000, 1)])
def test_point_in_time_stats_keep_parallelism_with_skewed_series(
    spark, tmp_path, monkeypatch, max_rows, shuffles
):
    data_dir = str(tmp_path / "data")
    skewed_df = create_raw_history(spark, 20, 20).withColumn("code", F.lit("HOT"))
    create_raw_history(spark, 200, 20).union(skewed_df).write.parquet(
        f"{data_dir}/raw_holdings.parquet"
    )
    monkeypatch.setattr(sizing, "TASK_ROWS", 200)
    monkeypatch.setitem(clustered.__kwdefaults__, "max_rows", max_rows)
    stats_df = discover_queries()["point_in_time_stats"](spark, data_dir)
    with recorded(spark, tmp_path) as metrics:
        assert collect_multiset(
            stats_df.filter("snapshot_date = '2025-01-20' OR obs_count < 0"),
            "obs_count",
        ) == {(20,): 200, (400,): 1}
    assert get_max_task_count(metrics, "Aggregate", "snapshot_date") > SESSION_TASKS
    assert stats_df.rdd.getNumPartitions() == 22
    assert shuffles * 4000 <= metrics.rows_shuffled <= shuffles * 4400


def test_split_reconciliation_downstream_task_count_scales_with_history_size(
    run_as_large,
):
    metrics = run_as_large("reconcile_share_splits")
    assert get_max_task_count(metrics, "Filter", "prev_quantity") > SESSION_TASKS
    assert (
        get_max_task_count(
            metrics, "Aggregate", "index_code", "security", "min(snapshot_date"
        )
        > SESSION_TASKS
    )
    run_as_large("share_split_candidates")
