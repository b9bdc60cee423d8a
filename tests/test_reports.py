"""Tests for reports on small synthetic datasets, checked against hand-computed or naive reference results."""

import random

import pytest

from indexfeed.operators.snapshots import snapshot_calendar
from indexfeed.reports import composition, similarity, tickers
from indexfeed.schemas import INDEX_DEFINITIONS_SCHEMA, TICKER_CHANGES_SCHEMA
from tests.builders import collect_multiset, make_df, january, make_positions_df


def test_correlation_is_null_for_constant_change_regardless_of_aggregation_order(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(3)
    rows = [
        (f"I{n}", "RISES", day, round(1 + day * (n + 1) / 1000, 3), 1)
        for n in range(300)
        for day in range(1, 32)
    ]
    rows += [
        (index_code, "VARIES", day, rng.randint(1, 999) / 100, 1)
        for index_code, _, day, *_ in rows
    ]
    positions_df = make_positions_df(spark, rows).repartition(8)
    correlations_df = similarity.compute_top_holding_correlations(
        positions_df,
        snapshot_calendar(positions_df),
        positions_df.filter(positions_df.snapshot_date == january(31)),
    )
    assert collect_multiset(correlations_df, "day_count", "correlation") == {
        (30, None): 300
    }


def test_top_holdings_break_ties_by_symbol_and_report_previous_ranks_outside_top_n(
    spark,
):
    initial_rows = [
        ("A", 1, 9.0),
        ("B", 1, 5.0),
        ("C", 1, 5.0),
        ("D", 1, 5.0),
        ("BACK", 1, 1.0),
    ]
    later_rows = [("D", 3, 7.0), ("NEW", 3, 7.0), ("A", 3, 7.0), ("BACK", 4, 1.0)]
    top_holdings_df = composition.top_holdings(
        make_positions_df(spark, [("X", *row, 1) for row in initial_rows + later_rows]),
        n=2,
    )
    assert collect_multiset(
        top_holdings_df, "snapshot_date", "weight_rank", "symbol", "prev_rank"
    ).keys() == {
        (january(1), 1, "A", None),
        (january(1), 2, "B", None),
        (january(3), 1, "A", 1),
        (january(3), 2, "D", 4),
        (january(4), 1, "BACK", None),
    }


def test_overlap_sums_minimum_normalised_weights_on_common_dates(spark):
    parent_rows = [
        ("P", "A", 1, 25.0, 1),
        ("P", "B", 1, 75.0, 1),
        ("P", "B", 2, 9.0, 1),
    ]
    child_rows = [
        ("C", "A", 1, 2.0, 1),
        ("C", "B", 1, 1.0, 1),
        ("C", "Z", 1, 1.0, 1),
        ("C", "Z", 2, 1.0, 1),
    ]
    definitions_df = make_df(
        spark,
        [{"index_code": "C", "parent_code": "P"}, {"index_code": "P"}],
        INDEX_DEFINITIONS_SCHEMA,
    )
    overlap_df = similarity.compute_parent_overlap(
        make_positions_df(spark, [*parent_rows, *child_rows, ("C", "A", 3, 1.0, 1)]),
        definitions_df,
    )
    assert collect_multiset(overlap_df) == {
        ("C", january(1), "P", 3, 2, 2, 0.5): 1,
        ("C", january(2), "P", 1, 1, 0, 0.0): 1,
    }


def test_reused_ticker_has_separate_security_histories(spark):
    ticker_changes_df = make_df(
        spark,
        [(1, "OLD", "MID", january(3)), (2, "MID", "NEW", january(5))],
        TICKER_CHANGES_SCHEMA,
    )
    rows = [
        ("X", symbol, day, 1.0, 1)
        for symbol, day in [("OLD", 2), ("MID", 3), ("NEW", 5), ("OLD", 3), ("OLD", 9)]
    ]
    history_df = tickers.summarise_security_history(
        make_positions_df(spark, rows), ticker_changes_df
    )
    assert collect_multiset(
        history_df, "current_symbol", "position_count", "symbol_count"
    ) == {("NEW", 3, 3): 1, ("OLD", 2, 1): 1}


def cap_weights_iteratively(weights, cap):
    capped_symbols = set()
    while True:
        uncapped_weights = {
            symbol: weight
            for symbol, weight in weights.items()
            if symbol not in capped_symbols
        }
        scale_factor = (100 - cap * len(capped_symbols)) / sum(
            uncapped_weights.values()
        )
        symbols_over_cap = {
            symbol
            for symbol, weight in uncapped_weights.items()
            if weight * scale_factor > cap
        }
        if not symbols_over_cap:
            return {
                symbol: cap if symbol in capped_symbols else weight * scale_factor
                for symbol, weight in weights.items()
            }
        capped_symbols |= symbols_over_cap


def test_single_pass_capping_matches_iterative_redistribution(spark):
    rng = random.Random(2)
    weights_by_index = {
        f"I{size}": {f"S{n}": rng.lognormvariate(0, 2) for n in range(size)}
        for size in (11, 15, 40, 300)
    }
    rows = [
        (index_code, symbol, 1, weight, 1)
        for index_code, weights in weights_by_index.items()
        for symbol, weight in weights.items()
    ]
    result = composition.compute_capped_weights(
        make_positions_df(spark, rows), make_df(spark, [], INDEX_DEFINITIONS_SCHEMA)
    ).collect()
    for index_code, weights in weights_by_index.items():
        actual = {
            row.symbol: row.capped_pct for row in result if row.index_code == index_code
        }
        assert actual == pytest.approx(
            cap_weights_iteratively(weights, composition.DEFAULT_CAP_PCT)
        )
