"""Tables recover from interrupted writes, and scratch data is written to the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from indexfeed.operators.graphs import connected_components
from indexfeed.schemas import build_schema
from indexfeed.sources.partitioned import (
    PartitionedTable,
    IncompleteWriteError,
    create_empty_df,
)
from indexfeed.storage import (
    Folder,
    Journal,
    materialize,
    release,
    new_scratch_path,
    scratch_scope,
    staged,
)
from tests.builders import collect_multiset, data_files, make_df, stop
from tests.events import recorded

SCHEMA = build_schema(key=StringType(), value=IntegerType(), day=StringType())


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["day"], sort_by=["key"]
    )
    table.overwrite(
        make_df(
            spark,
            [("a", 1, "01"), ("b", 1, "01"), ("c", 1, "a/b é%"), ("d", 1, None)],
            SCHEMA,
        )
    )
    return table


def test_upsert_updates_inserts_and_deletes_by_key(spark, table):
    updates_df = make_df(
        spark, [("a", 2, "01"), ("a", 3, "01"), ("e", 2, None), ("f", 2, "02")], SCHEMA
    )
    replaced_keys_df = updates_df.union(make_df(spark, [("c", None, "a/b é%")], SCHEMA))
    for _ in range(2):
        table.upsert(updates_df, ["key"], replaced_keys_df)
        assert collect_multiset(table.read()) == collect_multiset(
            updates_df
        ) + collect_multiset(make_df(spark, [("b", 1, "01"), ("d", 1, None)], SCHEMA))
    assert not any(Path(table.path, "_updates").iterdir())


@pytest.mark.parametrize("step", ["retire", "move_to"])
def test_interrupted_partition_swap_loses_no_rows(spark, table, monkeypatch, step):
    updates_df = make_df(spark, [("a", 2, "01")], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, step, stop)
        table.upsert(updates_df, ["key"])
    with pytest.raises(IncompleteWriteError):
        table.read()

    table.recover()
    assert collect_multiset(table.read(["01"]), "key", "value") == {
        ("a", 2): 1,
        ("b", 1): 1,
    }
    table.upsert(make_df(spark, [("a", 3, "01")], SCHEMA), ["key"])
    table.recover()
    assert collect_multiset(table.read(["01"]), "key", "value") == {
        ("a", 3): 1,
        ("b", 1): 1,
    }


def test_recovers_from_interrupted_non_atomic_rename(
    spark, table, monkeypatch, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    original_move_to = Folder.move_to

    def move_one_file_then_fail(source, target):
        target.create()
        file_name = source.first_name("part-*")
        original_move_to(source / file_name, target / file_name)
        stop()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", move_one_file_then_fail)
        table.upsert(make_df(spark, [("a", 2, "01")], SCHEMA), ["key"])
    assert table.recover() and not table.recover()
    assert collect_multiset(table.read(["01"]), "key", "value") == {
        ("a", 2): 1,
        ("b", 1): 1,
    }


def test_upsert_writes_each_row_once_and_drops_empty_partitions(spark, table, tmp_path):
    updates_df = make_df(
        spark, [("a", 2, "01"), ("e", 2, None), ("f", 2, "02")], SCHEMA
    )
    null_partition_files = {
        name: mtime for name, mtime in data_files(table.path).items() if "HIVE" in name
    }
    with recorded(spark, tmp_path) as metrics:
        table.upsert(
            updates_df,
            ["key"],
            updates_df.union(make_df(spark, [("c", None, "a/b é%")], SCHEMA)),
        )
    assert metrics.rows_written == 4
    assert null_partition_files.items() <= data_files(table.path).items()
    assert table.partitions().keys() == table.partitions_of(table.read())


def test_journal_returns_latest_committed_state(spark, tmp_path, monkeypatch):
    journal = Journal(Folder(spark, str(tmp_path / "journal")))
    assert journal.latest() is None
    for number in range(12):
        journal.append({"number": number})
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", stop)
        journal.append({"number": "lost"})
    assert journal.latest() == {"number": 11}


def test_append_does_not_commit_leftover_output_of_killed_job(spark, table):
    df = make_df(spark, [("z", 1, "09")], SCHEMA)
    df.drop("day").write.parquet(
        f"{table.path}/_temporary/0/task_202501010000_0001_m_000000/day=09"
    )
    table.append(df)
    assert collect_multiset(table.read(["09"])) == collect_multiset(df)


@pytest.mark.parametrize(
    "other", ["notes.csv", "month=01/part-0.parquet", "day/part-0.parquet"]
)
def test_overwrite_rejects_directory_with_unrelated_data(spark, tmp_path, other):
    (tmp_path / other).parent.mkdir(exist_ok=True)
    (tmp_path / other).write_text("kept")
    with pytest.raises(ValueError, match="other data"):
        PartitionedTable(spark, str(tmp_path), SCHEMA, ["day"]).overwrite(
            create_empty_df(spark, SCHEMA)
        )
    assert (tmp_path / other).read_text() == "kept"


def test_unpartitioned_table_rejects_partial_updates(spark, tmp_path):
    df = make_df(spark, [("a", 1, "01")], SCHEMA)
    df.write.parquet(f"{tmp_path}/flat")
    unpartitioned_table = PartitionedTable(spark, f"{tmp_path}/flat", SCHEMA, ["day"])
    with pytest.raises(ValueError, match="not partitioned by day"):
        unpartitioned_table.upsert(df, ["key"])
    with pytest.raises(ValueError, match="not partitioned by day"):
        unpartitioned_table.rewrite(create_empty_df(spark, SCHEMA), ["01"])
    assert collect_multiset(unpartitioned_table.read()) == collect_multiset(df)


def test_compaction_merges_small_files_and_leaves_other_partitions_untouched(
    spark, table
):
    for value in (2, 3):
        table.append(make_df(spark, [("a", value, "01"), ("d", value, None)], SCHEMA))
    expected_rows = collect_multiset(table.read())
    untouched_files = {
        name: mtime for name, mtime in data_files(table.path).items() if "é" in name
    }
    assert table.compact(target_bytes=1) == set()
    assert len(table.compact()) == 2
    assert collect_multiset(table.read()) == expected_rows
    assert len(data_files(table.path)) == 3
    assert untouched_files and untouched_files.items() <= data_files(table.path).items()
    assert table.compact() == set()


def test_large_partition_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"})
    day = F.when(F.col("id") < 10, "small").otherwise("large")
    skewed_df = spark.range(40_000, numPartitions=16).select(
        F.md5(F.col("id").cast("string")), F.lit(1), day
    )
    PartitionedTable(spark, str(tmp_path), SCHEMA, ["day"]).overwrite(
        skewed_df.toDF(*SCHEMA.names)
    )
    assert len(data_files(tmp_path / "day=large")) > 4


def test_scratch_data_uses_checkpoint_dir_and_staged_files_are_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    with staged(spark.range(3)) as staged_df:
        files = [Path(file.removeprefix("file://")) for file in staged_df.inputFiles()]
        assert staged_df.count() == 3
        assert all(file.is_relative_to(checkpoint_dir) for file in files)
    assert not any(file.exists() for file in files)


def test_scratch_data_is_deleted_on_scope_exit_or_release_and_only_last_iteration_is_retained(
    spark,
):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "indexfeed")
    caller_owned_df = materialize(spark.range(3))
    initial_paths = set(scratch_dir.iterdir())
    with scratch_scope() as scope:
        components_df = connected_components(
            spark.range(8).selectExpr("id AS a", "id + 1 AS b")
        )
        assert len(set(scratch_dir.iterdir()) - initial_paths) == 1
        retained_df = scope.keep(components_df)
    assert collect_multiset(retained_df, "component") == {(0,): 9}
    release(retained_df, caller_owned_df.select("id"))
    assert set(scratch_dir.iterdir()) == initial_paths and caller_owned_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
