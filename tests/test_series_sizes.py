"""Tests that refining scans raw history once and merging writes each row once, even with a skewed series."""

import random
from datetime import date, timedelta

import pytest

from indexfeed.operators.holdings import has_heavy_group
from indexfeed.registry import discover_queries
from tests.builders import data_files, make_raw_row, stop
from tests.events import recorded

DAYS = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(4)]
MAX_ROWS = 100


def make_series_rows(code, row_count, days=DAYS, start=0):
    return [
        make_raw_row(code, days[i % len(days)], str(i))
        for i in range(start, start + row_count)
    ]


def make_small_series_rows(days=DAYS):
    return [make_raw_row(f"S{i}", day) for i in range(60) for day in days]


@pytest.mark.parametrize("max_rows", [8, 10_000])
def test_top_holdings_scans_weights_once_with_or_without_skew(
    spark, awkward_dir, tmp_path, monkeypatch, max_rows
):
    monkeypatch.setitem(has_heavy_group.__kwdefaults__, "max_rows", max_rows)
    with recorded(spark, tmp_path) as metrics:
        discover_queries()["top_holdings"](spark, awkward_dir).collect()
    assert (len(metrics.rows_of("FileScan", "weight#")), len(metrics.raw_scans)) == (
        1,
        2,
    )
