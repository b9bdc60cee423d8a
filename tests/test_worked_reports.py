"""Test ties, nulls and boundary cases in the reports, using synthetic positions and hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from indexfeed.operators.snapshots import snapshot_calendar
from indexfeed.reports import composition, membership, series, similarity, tickers
from indexfeed.schemas import (
    INDEX_DEFINITIONS_SCHEMA,
    LISTINGS_SCHEMA,
    TICKER_CHANGES_SCHEMA,
    TRADING_DAYS_SCHEMA,
)
from tests.builders import NOON, collect_multiset, make_df, january, make_positions_df

POSITIONS_SCHEMA = (
    "index_code string, symbol string, snapshot_date date, weight_pct double"
)


def create_single_holding_df(spark, weights_by_day):
    """Build positions for one holding from a mapping of January day numbers to weights."""
    return make_positions_df(
        spark,
        [("X", "A", day, float(weight), 1) for day, weight in weights_by_day.items()],
    )


def collect_sorted_rows(df, *columns):
    """Collect the given columns as sorted tuples (nulls first), converting dates to the day of the month."""
    rows = [
        tuple(value.day if isinstance(value, date) else value for value in row)
        for row in collect_multiset(df, *columns).elements()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@pytest.fixture
def comings_and_goings(spark):
    """Return positions where A is always held, B exits and re-enters with a new quantity, and C is held only while B is absent."""
    holdings_by_day = {
        1: [("A", 60.0, 6), ("B", 40.0, 4)],
        3: [("A", 70.0, 6), ("C", 30.0, 4)],
        7: [("A", 50.0, 9), ("B", 50.0, 5)],
    }
    return make_positions_df(
        spark,
        [
            ("X", symbol, day, *values)
            for day, holdings in holdings_by_day.items()
            for symbol, *values in holdings
        ],
    )


def test_finds_entries_exits_and_membership_spells(comings_and_goings):
    calendar_df = snapshot_calendar(comings_and_goings)
    events_df = membership.find_entries_and_exits(comings_and_goings, calendar_df)
    assert collect_sorted_rows(
        events_df, "snapshot_date", "symbol", "event", "weight_pct"
    ) == [
        (3, "B", "exit", 40),
        (3, "C", "entry", 30),
        (7, "B", "re_entry", 50),
        (7, "C", "exit", 30),
    ]
    spells_df = membership.find_membership_spells(comings_and_goings, calendar_df)
    assert collect_sorted_rows(
        spells_df, "symbol", "spell_no", "snapshot_count", "ongoing"
    ) == [
        ("A", 1, 3, True),
        ("B", 1, 1, False),
        ("B", 2, 1, True),
        ("C", 1, 1, False),
    ]


def test_computes_turnover_and_detects_rebalances(comings_and_goings):
    actual = collect_sorted_rows(
        membership.compute_turnover(comings_and_goings),
        "snapshot_date",
        "prev_date",
        "turnover_pct",
    )
    assert actual == [(3, 1, 40), (7, 3, 50)]
    rebalances_df = membership.detect_rebalances(comings_and_goings)
    assert collect_sorted_rows(
        rebalances_df,
        "snapshot_date",
        "common_count",
        "raised_count",
        "days_since_last",
    ) == [(7, 1, 1, None)]


def test_infers_ticker_change_from_exit_and_entry_with_same_quantity(
    spark, comings_and_goings
):
    ticker_changes_df = make_df(
        spark, [(1, "C", "B", january(7))], TICKER_CHANGES_SCHEMA
    )
    inferred_df = tickers.detect_ticker_changes(
        comings_and_goings, snapshot_calendar(comings_and_goings), ticker_changes_df
    )
    assert collect_sorted_rows(
        inferred_df, "old_code", "new_code", "first_date", "announced"
    ) == [("B", "C", 3, False)]


def test_fact_sheet_compares_closing_snapshots_across_missing_month(spark):
    rows = [
        ("A", january(2), 9.0),
        ("B", january(9), 5.0),
        ("C", january(9), 5.0),
        ("C", date(2025, 3, 4), 1.0),
    ]
    fact_sheets_df = membership.build_monthly_fact_sheets(
        make_df(spark, [("X", *row) for row in rows], POSITIONS_SCHEMA),
        make_df(spark, [], INDEX_DEFINITIONS_SCHEMA),
    )
    actual = collect_sorted_rows(
        fact_sheets_df,
        "snapshot_count",
        "mean_holdings",
        "symbol_count",
        "top_symbol",
        "added_count",
        "removed_count",
    )
    assert actual == [
        (1, 1, 1, "C", 0, 1),
        (2, 1.5, 3, "B", None, None),
    ]


def test_computes_ranks_and_concentration_for_single_snapshot(spark):
    weights = {"a": 2.0, "B": 2.0, "C": 4.0, "SHORT": -1.0}
    positions_df = make_positions_df(
        spark, [("X", symbol, 1, weight, 1) for symbol, weight in weights.items()]
    )
    ranked_df = composition.rank_portfolio_positions(positions_df)
    assert collect_sorted_rows(
        ranked_df, "weight_rank", "symbol", "cumulative_pct"
    ) == [(1, "C", 4), (2, "B", 6), (3, "a", 8), (4, "SHORT", 7)]
    actual = collect_sorted_rows(
        composition.compute_concentration(positions_df),
        "holding_count",
        "hhi",
        "largest_share",
        "top_five_share",
    )
    assert actual == [(3, 0.375, 0.5, 1)]


def test_month_end_portfolio_uses_latest_snapshot_at_most_ten_days_old(spark):
    rows = [
        ("FRESH", "GONE", 20),
        ("FRESH", "A", 21),
        ("FRESH", "LATER", 31),
        ("LIMIT", "A", 20),
        ("STALE", "A", 19),
    ]
    usable_df = make_positions_df(spark, [(*row, 1.0, 1) for row in rows]).withColumn(
        "loaded_at", F.lit(NOON)
    )
    calendar_df = make_df(
        spark, [(january(30), True), (january(31), False)], TRADING_DAYS_SCHEMA
    )
    assert collect_sorted_rows(
        composition.get_month_end_portfolios(usable_df, calendar_df),
        "as_of_date",
        "index_code",
        "symbol",
    ) == [
        (30, "FRESH", "A"),
        (30, "LIMIT", "A"),
    ]


def test_computes_share_class_mix(spark):
    weights_by_class = {
        "  ON  NM": 1.0,
        "PNA": 2.0,
        "UNT": 4.0,
        "UNTX": 8.0,
        "on": 16.0,
        None: 32.0,
    }
    positions_df = make_df(
        spark,
        [
            ("X", "A", january(1), weight, share_class)
            for share_class, weight in weights_by_class.items()
        ],
        f"{POSITIONS_SCHEMA}, share_class string",
    )
    actual = collect_sorted_rows(
        composition.compute_share_class_mix(positions_df),
        "common_pct",
        "preferred_pct",
        "unit_pct",
        "other_pct",
    )
    assert actual == [(1, 2, 4, 56)]


def test_aggregates_sectors_and_finds_issuer_cap_breaches(spark):
    weights = {"ON": 0.1, "PN": 10.0, "AT_CAP": 10.0, "UNLISTED": 20.0}
    positions_df = make_positions_df(
        spark, [("X", symbol, 1, weight, 1) for symbol, weight in weights.items()]
    )
    listings_df = make_df(
        spark,
        [
            ("ON", 1, "One", "Banks"),
            ("PN", 1, "One", "Banks"),
            ("AT_CAP", 2, "Two", None),
        ],
        LISTINGS_SCHEMA,
    )
    assert collect_sorted_rows(
        composition.sector_weights(positions_df, listings_df),
        "row_level",
        "sector",
        "holding_count",
        "issuer_count",
    ) == [
        ("index", None, 4, 2),
        ("sector", None, 2, 1),
        ("sector", "Banks", 2, 1),
    ]
    definitions_df = make_df(
        spark, [{"index_code": "X", "cap_pct": 10}], INDEX_DEFINITIONS_SCHEMA
    )
    assert collect_sorted_rows(
        composition.find_issuer_cap_breaches(positions_df, listings_df, definitions_df),
        "issuer_id",
        "symbol_count",
    ) == [(1, 2)]


def test_point_in_time_stats_include_same_day_rows_and_exclude_future_rows(spark):
    observations_df = make_positions_df(
        spark,
        [
            ("X", "A", day, 1.0, quantity)
            for day, quantity in [(1, None), (2, 5), (2, 7), (3, 1)]
        ],
    )
    assert collect_sorted_rows(
        series.point_in_time_stats(observations_df),
        "snapshot_date",
        "obs_count",
        "quantity_sum",
        "quantity_min",
    ) == [
        (1, 1, None, None),
        (2, 3, 12, 5),
        (3, 4, 13, 1),
    ]


def test_rolling_window_spans_thirty_days(spark):
    rolling_df = series.compute_rolling_weight_stats(
        create_single_holding_df(spark, {1: 4, 29: 0.1, 30: 0.1, 31: 0.1})
    )
    actual = collect_sorted_rows(rolling_df, "snapshot_date", "day_count", "max_weight")
    assert actual == [(1, 1, 4), (29, 2, 4), (30, 3, 4), (31, 3, 0.1)]
    assert collect_sorted_rows(
        rolling_df.filter("day(snapshot_date) IN (1, 31)"), "stddev_weight"
    ) == [(None,), (0,)]


def test_month_over_month_change_requires_consecutive_months(spark):
    rows = [
        (january(2), 1.0),
        (january(20), 3.0),
        (date(2025, 2, 1), 7.0),
        (date(2025, 4, 1), 9.0),
    ]
    monthly_df = series.resample_weights_monthly(
        make_df(spark, [("X", "A", *row) for row in rows], POSITIONS_SCHEMA)
    )
    assert collect_sorted_rows(
        monthly_df, "first_weight", "last_weight", "month_change"
    ) == [(1, 3, None), (7, 7, 4), (9, 9, None)]


def test_forward_fill_is_limited_to_seven_days(spark):
    calendar_df = make_df(
        spark,
        [(january(day), day != 2) for day in (1, 2, 9, 10, 11, 12)],
        TRADING_DAYS_SCHEMA,
    )
    filled_df = series.forward_fill_weights(
        create_single_holding_df(spark, {2: 5, 11: 6}), calendar_df
    )
    assert collect_sorted_rows(
        filled_df, "trade_date", "source_date", "weight_pct"
    ) == [(9, 2, 5), (10, 2, None), (11, 11, 6)]


def test_outlier_requires_twenty_positions_and_deviation_above_half_a_point(spark):
    weights = dict.fromkeys(range(1, 19), 2) | {19: 2.5, 20: 2.6}
    actual = collect_sorted_rows(
        series.find_weight_outliers(create_single_holding_df(spark, weights)),
        "snapshot_date",
        "median_weight",
        "mad",
    )
    assert actual == [(20, 2, 0)]
    del weights[1]
    assert (
        series.find_weight_outliers(create_single_holding_df(spark, weights)).count()
        == 0
    )


def test_longest_streak_breaks_ties_by_earliest_start(spark):
    streaks_df = series.find_weight_streaks(
        create_single_holding_df(spark, {1: 1, 2: 2, 5: 4, 6: 4, 7: 5, 8: 6, 9: 3})
    )
    actual = collect_sorted_rows(
        streaks_df, "direction", "step_count", "start_date", "end_date", "total_change"
    )
    assert actual == [("down", 1, 8, 9, -3), ("up", 2, 1, 5, 3)]


def test_largest_weight_changes_and_exposure_break_ties_by_index_code(spark):
    weights_by_index = {
        "Y": (1.0, 3.0),
        "X": (1.0, 3.0),
        "FLAT": (1.0, 1.0),
        "DOWN": (2.0, 1.5),
    }
    positions_df = make_positions_df(
        spark,
        [
            (index_code, "A", day, weight, None)
            for index_code, weights in weights_by_index.items()
            for day, weight in zip((1, 4), weights, strict=True)
        ],
    )
    actual = collect_sorted_rows(
        series.find_largest_weight_changes(positions_df, n=1),
        "direction",
        "index_code",
        "weight_change",
        "gap_days",
    )
    assert actual == [("down", "DOWN", -0.5, 3), ("up", "X", 2, 3)]
    assert collect_sorted_rows(
        tickers.compute_index_exposure(positions_df),
        "snapshot_date",
        "top_index",
        "quantity_sum",
        "index_count_change",
    ) == [
        (1, "DOWN", None, None),
        (4, "X", None, 0),
    ]


def test_attribute_history_uses_most_frequent_value_per_day(spark):
    daily_names = [
        (1, "OLD"),
        (2, "OLD"),
        (2, "OLD"),
        (2, "TYPO"),
        (3, "NEW"),
        (3, "OLD"),
        (4, None),
    ]
    observations_df = make_df(
        spark,
        [("A", january(day), name, "ON") for day, name in daily_names],
        "symbol string, snapshot_date date, name string, share_class string",
    )
    actual = collect_sorted_rows(
        tickers.build_attribute_history(observations_df),
        "version_no",
        "name",
        "valid_from",
        "valid_to",
    )
    assert actual == [(1, "OLD", 1, 3), (2, "NEW", 3, None)]


def test_split_candidates_at_threshold_boundaries(spark):
    next_day_by_index = {
        "AT_LIMIT": (1.25, 190),
        "LARGE": (0.8, 410),
        "TOO_SMALL": (1.0, 189),
        "WEIGHT_MOVED": (1.26, 300),
        "NO_QUANTITY": (1.0, None),
    }
    rows = [
        (index_code, "A", *position)
        for index_code, values in next_day_by_index.items()
        for position in ((1, 1.0, 100), (2, *values))
    ]
    actual = collect_sorted_rows(
        tickers.find_split_candidates(make_positions_df(spark, rows)),
        "step_count",
        "jump_count",
        "median_ratio",
    )
    assert actual == [(4, 2, 3)]


def test_ticker_change_chains_to_earliest_strictly_later_change(spark):
    ticker_changes = [
        (1, "A", "B", 1),
        (2, "B", "SAME_DAY", 1),
        (3, "B", "LOSER", 2),
        (4, "B", "A", 2),
        (5, "A", None, 3),
    ]
    resolved_df = tickers.resolve_changes(
        make_df(
            spark,
            [(*row[:3], january(row[3])) for row in ticker_changes],
            TICKER_CHANGES_SCHEMA,
        )
    )
    assert collect_sorted_rows(resolved_df, "change_id", "final_code", "hops") == [
        (1, "A", 2),
        (2, "SAME_DAY", 1),
        (3, "LOSER", 1),
        (4, "A", 1),
    ]


def test_near_duplicates_require_80_percent_overlap_and_cluster_transitively(spark):
    symbols_by_index = {"P": "abcd", "Q": "abcde", "R": "abcdef", "APART": "abcx"}
    positions_df = make_positions_df(
        spark,
        [
            (index_code, symbol, 1, 1.0, 1)
            for index_code, symbols in symbols_by_index.items()
            for symbol in symbols
        ],
    )
    assert collect_sorted_rows(
        similarity.find_near_duplicate_indexes(positions_df),
        "index_a",
        "index_b",
        "shared_count",
    ) == [("P", "Q", 4), ("Q", "R", 5)]
    actual = collect_sorted_rows(
        similarity.cluster_indexes(positions_df).filter("family_size > 1"),
        "index_code",
        "family_code",
    )
    assert actual == [("P", "P"), ("Q", "P"), ("R", "P")]
