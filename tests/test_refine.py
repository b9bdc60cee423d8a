"""Tests for the refined table's values, query plan, file layout and incremental merge."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from indexfeed.operators.delimited import build_raw_rows
from indexfeed.operators.deliveries import get_accepted_files
from indexfeed.operators.holdings import (
    observations,
    rename_columns,
    usable_observations,
)
from indexfeed.reports.composition import top_holdings
from indexfeed.schemas import SERIES_KEYS
from tests.builders import (
    THREE_DAY_FILES,
    data_files,
    make_delivery,
    make_deliveries_df,
)

JAN_30 = date(2025, 1, 30)
JAN_31 = date(2025, 1, 31)
FEB_3 = date(2025, 2, 3)
STATS_COLUMNS = ["obs_count", "quantity_sum", "quantity_max", "quantity_min"]
CHANGE_COLUMNS = ["prev_weight_pct", "prev_date", "weight_change", "gap_days"]


@pytest.fixture
def three_days(spark):
    deliveries_df = make_deliveries_df(
        spark,
        [
            make_delivery(file_id, *file)
            for file_id, file in enumerate(THREE_DAY_FILES.items())
        ],
    )
    return build_raw_rows(get_accepted_files(deliveries_df))


def test_rename_columns_raises_on_missing_column(three_days):
    with pytest.raises(ValueError, match="ticker"):
        rename_columns(three_days, {"ticker": "symbol"})
