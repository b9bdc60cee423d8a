"""Tests that ingestion into the archive and raw table is idempotent and recovers from interrupted runs."""

import hashlib
from pathlib import Path

import pytest

from indexfeed.feed import FeedSpec
from indexfeed.plans import ingest as job
from indexfeed.schemas import RAW_SCHEMA
from indexfeed.sources.archive import read_archive
from indexfeed.sources.landing import scan_landing
from indexfeed.sources.partitioned import PartitionedTable
from indexfeed.sources.raw import open_malformed_lines_table, read_raw, write_raw
from tests.builders import (
    THREE_DAY_FILES,
    collect_multiset,
    data_files,
    make_delivery,
    make_deliveries_df,
    make_file_bytes,
    write_landing_files,
    get_physical_plan,
    make_raw_df,
    make_raw_row,
)

CORRECTED_FILE_NAME = "DEMODia_31-01-25.csv"


@pytest.fixture
def places(tmp_path):
    return str(tmp_path / "archive"), str(tmp_path / "raw")


def count_rows_per_file(spark, raw_path):
    return dict(read_raw(spark, raw_path).groupBy("file_name").count().collect())


def test_scan_landing_lists_all_top_level_files(spark, tmp_path):
    files = {
        "a.csv": b"a",
        "b (1).csv": b"b",
        "ação 100%.csv": b"c",
        "empty.csv": b"",
        "_under.csv": b"d",
    }
    files |= {".dot.csv": b"e", "_k=v.csv": b"f", "notes.txt": b"g", "loud.CSV": b"h"}
    landing_dir = write_landing_files(tmp_path / "landing é", files)
    write_landing_files(Path(landing_dir, "day=1"), {"below.csv": b"i"})
    write_landing_files(Path(landing_dir, "folder.csv"), {"below.csv": b"j"})

    scanned_rows = scan_landing(spark, landing_dir, "*").collect()
    assert sorted(
        (row.file_name, bytes(row.content)) for row in scanned_rows
    ) == sorted(files.items())
    assert len({row.file_id for row in scanned_rows}) == len(files)
    assert collect_multiset(scan_landing(spark, landing_dir), "file_name").keys() == {
        (name,) for name in files if name.endswith(".csv")
    }


def test_archive_preserves_content_and_upserts_only_newer_deliveries(spark, tmp_path):
    archive_path = str(tmp_path / "archive")
    first_batch = [
        make_delivery(1, "ADia_01-02-25.csv", b"\xff\x00"),
        make_delivery(2, "BDia_01-02-25.csv", b""),
        make_delivery(3, "_n", b"1"),
    ]
    job.archive_landing(spark, make_deliveries_df(spark, first_batch), archive_path)
    files_before = data_files(archive_path)
    job.archive_landing(spark, make_deliveries_df(spark, first_batch), archive_path)
    assert data_files(archive_path) == files_before

    second_batch = [
        make_delivery(4, "ADia_01-02-25.csv", b"new", 1),
        make_delivery(5, "_n", b"stale", -1),
    ]
    job.archive_landing(spark, make_deliveries_df(spark, second_batch), archive_path)
    archived_rows = read_archive(spark, archive_path).collect()
    assert sorted((row.file_id, bytes(row.content)) for row in archived_rows) == [
        (2, b""),
        (3, b"1"),
        (4, b"new"),
    ]
    assert all(
        row.sha256 == hashlib.sha256(row.content).hexdigest() for row in archived_rows
    )


def test_restore_writes_original_bytes_only_inside_new_directory(spark, tmp_path):
    files = {
        "ADia_01-02-25.csv": bytes(range(256)),
        "empty.csv": b"",
        "_ação (1).gz": b"not compressed",
    }
    archive_path = str(tmp_path / "archive")
    restore_dir = tmp_path / "restored é"
    job.archive_landing(
        spark, write_landing_files(tmp_path / "landing", files), archive_path
    )
    assert job.restore_files(spark, archive_path, str(restore_dir)) == 3
    assert {path.name: path.read_bytes() for path in restore_dir.iterdir()} == files
    with pytest.raises(FileExistsError):
        job.restore_files(spark, archive_path, str(restore_dir))

    job.archive_landing(
        spark,
        make_deliveries_df(spark, [make_delivery(1, "../outside.csv", b"x")]),
        archive_path,
    )
    with pytest.raises(ValueError, match="outside.csv"):
        job.restore_files(spark, archive_path, str(tmp_path / "second"))


def test_undated_files_are_archived_and_reported_without_failing_ingest(
    spark, tmp_path, places
):
    extra_files = {
        "DEMODia_03-02-25 (1).csv": ["X;X;ON;1;1"],
        "notes.txt": b"not part of the feed",
    }
    report = job.ingest(
        spark,
        write_landing_files(
            tmp_path / "landing", THREE_DAY_FILES | extra_files, line_end="\r\n"
        ),
        *places,
    )

    assert report.converted_count == 3
    assert (
        collect_multiset(report.rejected)
        == collect_multiset(job.read_rejected_files(spark, places[1]))
        == {("DEMODia_03-02-25 (1).csv",): 1}
    )
    assert read_archive(spark, places[0]).count() == 4
    assert count_rows_per_file(spark, places[1]) == {
        name: len(lines) for name, lines in THREE_DAY_FILES.items()
    }
    assert {path.name for path in Path(places[1]).glob("snapshot_date=*")} == {
        f"snapshot_date={token}" for token in ("30-01-25", "31-01-25", "03-02-25")
    }


def test_incremental_ingest_processes_only_new_deliveries(spark, tmp_path, places):
    landing_dir = write_landing_files(
        tmp_path / "landing",
        THREE_DAY_FILES | {"OTHERDia_31-01-25.csv": ["Z;Z;ON;1;100"]},
    )
    job.ingest(spark, landing_dir, *places)
    files_before = data_files(places[1])
    assert job.ingest(spark, landing_dir, *places).converted_count == 0
    assert data_files(places[1]) == files_before

    write_landing_files(
        Path(landing_dir),
        {
            CORRECTED_FILE_NAME: ["AAAA3;FIXED;ON;1;100"],
            "LATEDia_30-01-25.csv": ["L;L;ON;1;100"],
        },
        hours_later=1,
    )
    assert job.ingest(spark, landing_dir, *places).converted_count == 2
    assert collect_multiset(
        read_raw(spark, places[1]).filter("snapshot_date = '31-01-25'"), "name"
    ) == {("FIXED",): 1, ("Z",): 1}
    unchanged_files = {
        name: mtime for name, mtime in files_before.items() if "31-01-25" not in name
    }
    assert unchanged_files.items() <= data_files(places[1]).items()
    assert read_raw(spark, places[1]).count() == 11


def test_ingest_backfills_missing_or_incomplete_archive(spark, tmp_path, places):
    landing_dir = write_landing_files(
        tmp_path / "landing", THREE_DAY_FILES | {"undated.csv": b""}
    )
    job.ingest(spark, landing_dir, *places)
    files_before = data_files(places[1])
    partial_archive_path = str(tmp_path / "partial")
    job.archive_landing(
        spark,
        scan_landing(spark, landing_dir, CORRECTED_FILE_NAME),
        partial_archive_path,
    )
    for archive_path in (str(tmp_path / "lost"), partial_archive_path):
        assert (
            job.ingest(spark, landing_dir, archive_path, places[1]).converted_count == 0
        )
        assert collect_multiset(
            read_archive(spark, archive_path), "file_name", "sha256"
        ) == collect_multiset(read_archive(spark, places[0]), "file_name", "sha256")
    assert data_files(places[1]) == files_before


def test_scan_landing_py4j_calls_do_not_grow_with_file_count(
    spark, tmp_path, monkeypatch
):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: calls.append(command[0])
        or original_send(command, **kwargs),
    )

    def count_py4j_calls(files_per_prefix):
        landing_dir = write_landing_files(
            tmp_path / str(files_per_prefix),
            {
                f"{prefix}{n}.csv": prefix.encode()
                for n in range(files_per_prefix)
                for prefix in ("", "a", "_")
            },
        )
        calls.clear()
        assert scan_landing(spark, landing_dir).count() == 3 * files_per_prefix
        return calls.count("c")

    assert count_py4j_calls(1) >= count_py4j_calls(200)


def test_archiving_shuffles_file_content_once(spark, tmp_path, monkeypatch):
    plans = []
    original_laid_out = PartitionedTable._laid_out

    def capture_plan(table, df):
        plans.append(get_physical_plan(original_laid_out(table, df)))
        return original_laid_out(table, df)

    monkeypatch.setattr(PartitionedTable, "_laid_out", capture_plan)
    job.archive_landing(
        spark,
        write_landing_files(tmp_path / "landing", THREE_DAY_FILES),
        str(tmp_path / "archive"),
    )
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_empty_correction_clears_single_file_partition(spark, tmp_path, places):
    landing_dir = write_landing_files(tmp_path / "landing", THREE_DAY_FILES)
    job.ingest(spark, landing_dir, *places)
    job.ingest(
        spark,
        write_landing_files(
            Path(landing_dir), {CORRECTED_FILE_NAME: b""}, hours_later=1
        ),
        *places,
    )
    assert count_rows_per_file(spark, places[1]).keys() == THREE_DAY_FILES.keys() - {
        CORRECTED_FILE_NAME
    }


def test_reconvert_ignores_stale_delivery_and_applies_new_spec(spark, places):
    newer_df = make_deliveries_df(
        spark, [make_delivery(1, CORRECTED_FILE_NAME, ["NEW;NA;ON;1;1"], hours_later=1)]
    )
    older_df = make_deliveries_df(
        spark, [make_delivery(2, CORRECTED_FILE_NAME, ["OLD;NA;ON;1;1"])]
    )
    job.ingest(spark, newer_df, *places)
    job.ingest(spark, older_df, *places, reconvert=True)
    assert collect_multiset(read_raw(spark, places[1]), "code", "name") == {
        ("NEW", "NA"): 1
    }
    job.ingest(spark, newer_df, *places, FeedSpec(null_tokens=("NA",)), reconvert=True)
    assert collect_multiset(read_raw(spark, places[1]), "code", "name") == {
        ("NEW", None): 1
    }


def test_quarantine_reflects_latest_delivery(spark, tmp_path, places):
    quarantine = open_malformed_lines_table(spark, str(tmp_path / "quarantine"))
    options = {
        "spec": FeedSpec(extra_fields="drop"),
        "quarantine_path": quarantine.path,
    }
    job.ingest(
        spark,
        make_deliveries_df(
            spark, [make_delivery(1, CORRECTED_FILE_NAME, ["SHORT", "LONG;;;;;x"])]
        ),
        *places,
        **options,
    )
    assert collect_multiset(read_raw(spark, places[1]), "code") == {("SHORT",): 1}
    assert collect_multiset(quarantine.read(), "reason") == {
        ("too_few",): 1,
        ("too_many",): 1,
    }
    job.ingest(
        spark,
        make_deliveries_df(
            spark, [make_delivery(2, CORRECTED_FILE_NAME, ["FINE;;;;"])]
        ),
        *places,
        **options,
    )
    assert quarantine.read().count() == 0


@pytest.mark.parametrize(
    ("owner", "step"),
    [(job, "archive_files"), (PartitionedTable, "rewrite"), (job, "append_ledger")],
)
def test_interrupted_ingest_completes_on_retry(spark, places, monkeypatch, owner, step):
    existing_rows = [
        make_raw_row("OLD", "31-01-25"),
        make_raw_row("KEPT", "31-01-25", index_code="OTHER"),
    ]
    write_raw(make_raw_df(spark, existing_rows), places[1])
    deliveries_df = make_deliveries_df(
        spark,
        [
            make_delivery(file_id, *file)
            for file_id, file in enumerate(THREE_DAY_FILES.items())
        ],
    )

    def simulate_failure(*args, **kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(owner, step, simulate_failure)
        job.ingest(spark, deliveries_df, *places)
    assert job.ingest(spark, deliveries_df, *places).converted_count == 3
    expected = {name: len(lines) for name, lines in THREE_DAY_FILES.items()} | {
        "OTHERDia_31-01-25.csv": 1
    }
    assert count_rows_per_file(spark, places[1]) == expected
    assert read_archive(spark, places[0]).count() == 3


def test_files_without_data_lines_produce_empty_table_with_full_schema(
    spark, tmp_path, places
):
    job.ingest(
        spark,
        write_landing_files(
            tmp_path / "landing", {CORRECTED_FILE_NAME: make_file_bytes([])}
        ),
        *places,
    )
    raw_df = read_raw(spark, places[1])
    assert (raw_df.count(), raw_df.schema) == (0, RAW_SCHEMA)


def test_rebuild_fully_replaces_corrupted_table(spark, tmp_path, places):
    landing_dir = write_landing_files(tmp_path / "landing", THREE_DAY_FILES)
    job.ingest(spark, landing_dir, *places)
    expected = collect_multiset(read_raw(spark, places[1]))
    write_raw(
        make_raw_df(
            spark,
            [make_raw_row("STRAY", "01-01-20"), make_raw_row("WRONG", "31-01-25")],
        ),
        places[1],
    )
    Path(places[1], "snapshot_date=30-01-25", "broken.parquet").write_bytes(
        b"made-up damage"
    )

    job.rebuild_raw(spark, *places)
    assert collect_multiset(read_raw(spark, places[1])) == expected
    assert job.ingest(spark, landing_dir, *places).converted_count == 0


def test_rebuild_rejects_missing_or_overlapping_archive_path(spark, places):
    write_raw(make_raw_df(spark, [make_raw_row("KEPT", "01-01-25")]), places[1])
    with pytest.raises(FileNotFoundError):
        job.rebuild_raw(spark, *places)
    with pytest.raises(ValueError, match="overlap"):
        job.rebuild_raw(spark, f"{places[1]}/archive", places[1])
    assert read_raw(spark, places[1]).count() == 1
