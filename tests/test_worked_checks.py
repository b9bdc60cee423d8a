"""Test ties, nulls and boundary cases in the data quality checks, using synthetic data and hand-computed results."""

from datetime import timedelta

from indexfeed.operators.holdings import observations, usable_observations
from indexfeed.quality import files, timeliness, values
from indexfeed.schemas import (
    INDEX_DEFINITIONS_SCHEMA,
    LISTINGS_SCHEMA,
    TICKER_CHANGES_SCHEMA,
    TRADING_DAYS_SCHEMA,
)
from tests.builders import (
    NOON,
    TOTAL_LABEL,
    collect_multiset,
    make_delivery,
    make_deliveries_df,
    make_file_bytes,
    make_df,
    january,
    make_positions_df,
    make_raw_df,
    make_raw_row,
)

NAME = "DEMODia_02-01-25.csv"


def test_classify_deliveries_assigns_first_matching_status(spark):
    deliveries = [
        make_delivery(1, NAME, b"", folder="old"),
        make_delivery(2, NAME, b""),
        make_delivery(3, NAME, b""),
        make_delivery(4, "DEMODia_02-01-25.CSV", b""),
        make_delivery(5, "DEMODia_02-01-25 (1).csv", b""),
        make_delivery(6, "DEMODia_31-02-25.csv", b""),
    ]
    statuses = dict(
        collect_multiset(
            files.classify_deliveries(make_deliveries_df(spark, deliveries)),
            "file_id",
            "status",
        ).keys()
    )
    assert statuses == {
        1: "subfolder",
        2: "replaced",
        3: "accepted",
        4: "not_csv",
        5: "no_date",
        6: "accepted",
    }


def test_layout_flags_for_valid_and_empty_files(spark):
    valid_content = make_file_bytes(
        ["A;A;ON;1;100", "  ", f"{TOTAL_LABEL};;;1;100"], title="Carteira 02/01/25"
    )
    layout_df = files.check_layout(
        make_deliveries_df(
            spark,
            [make_delivery(1, NAME, valid_content), make_delivery(2, f"X{NAME}", b"")],
        )
    )
    assert collect_multiset(
        layout_df, "data_lines", "header_ok", "title_token", "title_ok", "has_total"
    ).keys() == {
        (2, True, "02-01-25", True, True),
        (0, False, None, False, False),
    }


def test_duplicate_deliveries_reference_earliest_file_and_exclude_empty_files(spark):
    deliveries = [
        make_delivery(3, "a", b"x"),
        make_delivery(1, "a", b"x", 1),
        make_delivery(4, "b", b"x"),
        make_delivery(5, "c", b""),
        make_delivery(6, "d", b""),
    ]
    duplicates_df = files.find_duplicate_deliveries(
        make_deliveries_df(spark, deliveries)
    )
    assert collect_multiset(
        duplicates_df, "file_id", "original_id", "same_name"
    ).keys() == {(1, 3, True), (4, 3, False)}


def test_correction_diff_lists_lines_with_mismatched_counts(spark):
    stored_df = make_raw_df(
        spark,
        [
            make_raw_row(code, january(2), "1")
            for code in ("SAME", "TWICE", "TWICE", "CHANGED")
        ],
    )
    deliveries = [
        make_delivery(1, NAME, ["SAME;;;100;1", "TWICE;;;100;1", "CHANGED;;;100;2"]),
        make_delivery(2, f"NEW{NAME}", ["A;;;1;1"]),
    ]
    diff_df = files.diff_pending_corrections(
        make_deliveries_df(spark, deliveries), stored_df
    )
    assert collect_multiset(
        diff_df, "code", "weight", "stored_count", "landed_count"
    ).keys() == {
        ("TWICE", "1", 2, 1),
        ("CHANGED", "1", 1, 0),
        ("CHANGED", "2", 0, 1),
    }


def test_non_trading_days_do_not_split_missing_date_ranges(spark):
    raw_df = make_raw_df(
        spark,
        [
            make_raw_row(TOTAL_LABEL, january(2)),
            make_raw_row("A", january(7)),
            make_raw_row("A", january(8), index_code="OTHER"),
        ],
    )
    calendar_df = make_df(
        spark,
        [(january(day), day not in (4, 5)) for day in range(1, 12)],
        TRADING_DAYS_SCHEMA,
    )
    definitions_df = make_df(
        spark,
        [{"index_code": "DEMO", "launched_on": january(2)}],
        INDEX_DEFINITIONS_SCHEMA,
    )
    missing_df = timeliness.find_missing_days(raw_df, definitions_df, calendar_df)
    assert collect_multiset(missing_df).keys() == {
        ("DEMO", january(3), january(6), 2),
        ("DEMO", january(8), january(8), 1),
    }


def test_load_delays_use_first_load_of_each_file(spark):
    load_date = NOON.date()
    rows = [
        make_raw_row("A", load_date + timedelta(days=1)),
        make_raw_row("A", load_date - timedelta(days=4)),
    ]
    rows += [
        make_raw_row(
            "B", load_date - timedelta(days=4), loaded_at=NOON + timedelta(days=9)
        )
    ]
    delays_df = timeliness.compute_load_delays(make_raw_df(spark, rows))
    actual = collect_multiset(
        delays_df,
        "file_count",
        "late_count",
        "max_delay_days",
        "mean_delay_days",
        "worst_file",
    )
    assert actual == {(2, 1, 4, 2.0, "DEMODia_06-02-25.csv"): 1}


def test_stale_snapshot_references_last_fresh_snapshot(spark):
    rows = [("X", "A", day, 1.0, None) for day in (1, 2, 5, 6, 7)] + [
        ("X", "B", 6, 1.0, 1)
    ]
    stale_df = timeliness.find_stale_snapshots(make_positions_df(spark, rows))
    assert collect_multiset(
        stale_df, "snapshot_date", "prev_date", "fresh_date"
    ).keys() == {
        (january(2), january(1), january(1)),
        (january(5), january(2), january(1)),
    }


def test_reconciles_totals_and_detects_misplaced_commas(spark):
    def make_file_rows(day, weight, *totals):
        holdings = [
            make_raw_row("A", january(day), weight),
            make_raw_row("B", january(day), "60"),
        ]
        return holdings + [
            make_raw_row(TOTAL_LABEL, january(day), "100", quantity=total)
            for total in totals
        ]

    cases = [
        ("40,001", "200"),
        ("40,002", "200"),
        ("400", "200"),
        ("40", "201"),
        ("40",),
        ("40", "200", "200"),
    ]
    raw_df = make_raw_df(
        spark,
        [
            row
            for day, file_values in enumerate(cases, start=1)
            for row in make_file_rows(day, *file_values)
        ],
    )
    statuses = [
        row.status
        for row in values.reconcile_totals(raw_df).orderBy("file_name").collect()
    ]
    assert statuses == [
        "ok",
        "weight_mismatch",
        "weight_mismatch",
        "quantity_mismatch",
        "no_total",
        "many_totals",
    ]
    assert collect_multiset(
        values.find_misplaced_commas(raw_df), "file_name", "suspect_count"
    ) == {("DEMODia_03-01-25.csv", 1): 1}


def test_detects_duplicate_and_restated_positions(spark):
    redelivery_fields = {
        "loaded_at": NOON + timedelta(hours=1),
        "file_name": "again.csv",
    }
    rows = [
        make_raw_row("REVISED", january(1), "9"),
        make_raw_row("REVISED", january(1), "2", **redelivery_fields),
    ]
    rows += [
        make_raw_row("REPEATED", january(1), "1,0"),
        make_raw_row("REPEATED", january(1), "1", **redelivery_fields),
    ]
    usable_df = usable_observations(make_raw_df(spark, rows))
    assert collect_multiset(
        values.summarise_position_duplicates(usable_df),
        "symbol",
        "weight_pct",
        "file_count",
        "conflicting",
    ).keys() == {
        ("REVISED", 2, 2, True),
        ("REPEATED", 1, 2, False),
    }
    assert collect_multiset(
        values.find_restatements(usable_df), "symbol", "first_weight_pct", "weight_pct"
    ) == {("REVISED", 9, 2): 1}


def test_null_value_is_not_a_parse_failure(spark):
    rows = [
        make_raw_row("A", january(1), None),
        make_raw_row(TOTAL_LABEL, january(1), "5%"),
        *[make_raw_row("B", "31-02-25", "5%")] * 2,
    ]
    failures_df = values.summarise_parse_failures(
        values.unreadable_rows(make_raw_df(spark, rows))
    )
    assert collect_multiset(
        failures_df, "field", "raw_value", "row_count", "file_count"
    ).keys() == {
        ("weight", "5%", 2, 1),
        ("snapshot_date", "31-02-25", 2, 1),
    }


def test_reports_unlisted_symbols_with_likely_cause(spark):
    observations_df = observations(
        make_raw_df(
            spark,
            [
                make_raw_row(code, january(1))
                for code in ("ABC3", " abc3 ", "OLD3", TOTAL_LABEL)
            ],
        )
    )
    listings_df = make_df(spark, [("ABC3", 1, "Abc", None)], LISTINGS_SCHEMA)
    ticker_changes_df = make_df(
        spark, [(1, "OLD3", None, january(2))], TICKER_CHANGES_SCHEMA
    )
    actual = collect_multiset(
        values.find_unlisted_symbols(observations_df, listings_df, ticker_changes_df),
        "symbol",
        "former_ticker",
        "suggested_code",
    )
    assert actual.keys() == {
        (" abc3 ", False, "ABC3"),
        ("OLD3", True, None),
    }
