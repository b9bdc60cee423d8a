"""Tests that data quality checks detect and classify errors injected into small synthetic files."""

import pytest
from pyspark.sql import functions as F

from indexfeed.plans.ingest import ingest
from indexfeed.quality.files import audit_archive
from indexfeed.quality.values import find_misplaced_commas
from indexfeed.sources.archive import read_archive
from indexfeed.sources.raw import read_raw
from tests.builders import (
    TOTAL_LABEL,
    collect_multiset,
    make_delivery,
    make_deliveries_df,
    make_raw_df,
    make_raw_row,
)


def make_file_rows(day, weights, stated_quantity=None):
    total_row = make_raw_row(
        TOTAL_LABEL, day, "100,000", quantity=stated_quantity or str(100 * len(weights))
    )
    return [make_raw_row(code, day, weight) for code, weight in weights.items()] + [
        total_row
    ]


def test_detects_misplaced_decimal_commas_using_total_row(spark):
    rows = (
        make_file_rows("01-01-25", {"A": "60,000", "B": "35,000", "C": "5,000"})
        + make_file_rows("02-01-25", {"A": "60,000", "B": "35,000", "C": "50,000"})
        + make_file_rows("03-01-25", {"A": "50,000", "B": "45,000", "C": "50,000"})
        + make_file_rows(
            "04-01-25",
            {"A": "60,000", "B": "35,000", "C": "50,000"},
            stated_quantity="200",
        )
        + make_file_rows("05-01-25", {"A": "60,000", "B": "35,000", "C": "7,000"})
    )
    assert collect_multiset(
        find_misplaced_commas(make_raw_df(spark, rows)),
        "snapshot_date",
        "code",
        "repaired_pct",
        "suspect_count",
    ) == {
        ("02-01-25", "C", 5.0, 1): 1,
        ("03-01-25", "A", 5.0, 2): 1,
        ("03-01-25", "C", 5.0, 2): 1,
    }


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    archive_path, raw_path = (
        str(tmp_path_factory.mktemp(name)) for name in ("archive", "raw")
    )
    ingest(
        spark,
        make_deliveries_df(
            spark, [make_delivery(1, "DEMODia_01-01-25.csv", ["A;ON;;1;100"])]
        ),
        archive_path,
        raw_path,
    )
    return read_archive(spark, archive_path), read_raw(spark, raw_path)


def test_audit_detects_corrupted_archive_content(stored):
    archive_df, raw_df = stored
    assert collect_multiset(audit_archive(archive_df, raw_df), "status") == {("ok",): 1}
    corrupted_df = archive_df.withColumn("content", F.concat("content", F.lit(b"\n")))
    assert collect_multiset(audit_archive(corrupted_df, raw_df), "status") == {
        ("damaged_copy",): 1
    }


def test_audit_detects_duplicate_rows_and_swapped_columns(stored):
    archive_df, raw_df = stored
    swapped_df = raw_df.withColumns(
        {"name": F.col("share_class"), "share_class": F.col("name")}
    )
    for corrupted_df in (raw_df.union(raw_df), swapped_df):
        assert collect_multiset(audit_archive(archive_df, corrupted_df), "status") == {
            ("differs",): 1
        }
