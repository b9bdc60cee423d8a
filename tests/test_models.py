"""Tests that the models perform well on held-out data and have no look-ahead bias."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from indexfeed.definitions import get_sql_definition
from indexfeed.models import queries
from indexfeed.models.anomalies import score_snapshots
from indexfeed.models.exits import FEATURES, build_exit_examples, predict_exits
from indexfeed.models.peers import cluster_sector_peers
from indexfeed.models.ranges import forecast_ranges
from indexfeed.schemas import LISTINGS_SCHEMA, POSITION_KEYS
from indexfeed.sources.dataset import Dataset
from tests.builders import (
    TOTAL_LABEL,
    collect_multiset,
    make_df,
    make_raw_df,
    make_raw_row,
)
from tests.comparison import connect

POSITIONS_SCHEMA = (
    "index_code string, symbol string, snapshot_date date, weight_pct double"
)


def query_expected_exit_cases(data_dir):
    return connect(data_dir).sql(f"""
        WITH positions AS ({get_sql_definition("positions")}),
        months AS (
            SELECT index_code, date_trunc('month', snapshot_date) AS month,
                   min(snapshot_date) AS opening, max(snapshot_date) AS closing
            FROM positions GROUP BY ALL
        )
        SELECT p.index_code, p.symbol, p.snapshot_date, later.symbol IS NULL
        FROM positions p
        JOIN months m ON m.index_code = p.index_code AND m.closing = p.snapshot_date
        JOIN months n ON n.index_code = p.index_code AND n.month = m.month + INTERVAL 1 MONTH
        LEFT JOIN positions later
            ON (later.index_code, later.symbol, later.snapshot_date) = (p.index_code, p.symbol, n.opening)
    """).fetchall()


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_exit_probabilities(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected_cases = query_expected_exit_cases(data_dir)
    predictions_df = queries.predict_index_exits(spark, data_dir)
    assert collect_multiset(predictions_df, *POSITION_KEYS, "exited") == {
        case: 1 for case in expected_cases if case[2] >= date(2024, 3, 1)
    }

    predictions_pdf = predictions_df.toPandas()
    exited = predictions_pdf["exited"].to_numpy()
    probability = predictions_pdf["exit_probability"].to_numpy()
    assert ((0 <= probability) & (probability <= 1)).all()
    if dataset == "sample_dir":
        training_exit_rate = np.mean(
            [case[3] for case in expected_cases if case[2] < date(2024, 3, 1)]
        )
        assert (probability[exited][:, None] > probability[~exited]).mean() >= 0.7
        assert np.mean((probability - exited) ** 2) < np.mean(
            (training_exit_rate - exited) ** 2
        )


def test_exit_features_ignore_future_positions(spark, sample_dir):
    positions_df = Dataset(spark, sample_dir).positions()
    is_future = F.col("snapshot_date") >= date(2024, 4, 1)
    modified_df = positions_df.withColumn(
        "symbol",
        F.when(is_future, F.concat("symbol", F.lit("x"))).otherwise(F.col("symbol")),
    )
    before, after = (
        collect_multiset(
            build_exit_examples(df).where(~is_future), *POSITION_KEYS, *FEATURES
        )
        for df in (positions_df, modified_df)
    )
    assert before == after


def test_models_return_valid_predictions_with_insufficient_training_data(spark):
    positions_df = make_df(
        spark,
        [("I", "A", date(2024, 4, 30), 0.0), ("I", "A", date(2024, 5, 2), -1.0)],
        POSITIONS_SCHEMA,
    )
    assert collect_multiset(
        predict_exits(positions_df, date(2024, 1, 1)), "exited", "exit_probability"
    ) == {(False, 0.5): 1}
    (forecast,) = forecast_ranges(positions_df, date(2024, 1, 1)).collect()
    assert forecast.low_pct < 0 < forecast.high_pct


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_weight_prediction_intervals(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    examples = (
        connect(data_dir)
        .sql(get_sql_definition("position_steps"))
        .filter("prev_date IS NOT NULL")
    )
    forecast_df = queries.forecast_weight_ranges(spark, data_dir)
    columns = [*POSITION_KEYS, "weight_pct", "prev_weight_pct"]
    expected = (
        examples.filter("snapshot_date >= '2024-04-01'").select(*columns).fetchall()
    )
    assert collect_multiset(forecast_df, *columns) == dict.fromkeys(expected, 1)

    forecast_pdf = forecast_df.toPandas()
    assert (forecast_pdf.low_pct <= forecast_pdf.high_pct).all()
    if dataset == "sample_dir":
        training_examples = examples.filter("snapshot_date < '2024-04-01'")
        [(p90_abs_change,)] = training_examples.aggregate(
            "quantile_cont(abs(weight_pct - prev_weight_pct), 0.9)"
        ).fetchall()
        assert (
            0.85
            <= forecast_pdf.weight_pct.between(
                forecast_pdf.low_pct, forecast_pdf.high_pct
            ).mean()
            <= 0.95
        )
        assert (
            forecast_pdf.high_pct - forecast_pdf.low_pct
        ).mean() < 2 * p90_abs_change


def test_prediction_intervals_have_no_target_leakage(spark, sample_dir):
    positions_df = Dataset(spark, sample_dir).positions()
    is_target_date = F.col("snapshot_date") == date(2024, 5, 15)
    modified_df = positions_df.withColumn(
        "weight_pct", F.when(is_target_date, 99.0).otherwise(F.col("weight_pct"))
    )
    before_pdf, after_pdf = (
        forecast_ranges(df, date(2024, 4, 1))
        .where(is_target_date)
        .orderBy(*POSITION_KEYS)
        .toPandas()
        for df in (positions_df, modified_df)
    )
    assert len(before_pdf) > 100
    assert after_pdf.high_pct.tolist() == pytest.approx(
        before_pdf.high_pct.tolist(), rel=1e-3
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_peer_clusters_converge_and_match_or_beat_top_sector_baseline(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    weights_pdf = connect(data_dir).sql(f"""
        SELECT index_code, coalesce(sector, '?') AS sector, sum(weight_pct) AS weight
        FROM ({get_sql_definition("portfolios")}) LEFT JOIN listings ON code = symbol WHERE weight_pct > 0 GROUP BY ALL
    """).df()
    exposures_pdf = weights_pdf.pivot(
        index="index_code", columns="sector", values="weight"
    ).fillna(0)
    exposures_pdf = exposures_pdf.div(exposures_pdf.sum(axis=1), axis=0)
    peers_pdf = (
        queries.cluster_indexes_by_sector(spark, data_dir)
        .toPandas()
        .set_index("index_code")
        .sort_index()
    )
    assert (
        peers_pdf.top_sector.to_dict()
        == exposures_pdf.round(6).idxmax(axis=1).to_dict()
    )
    assert peers_pdf.cluster_id.nunique() <= peers_pdf.top_sector.nunique()

    def compute_squared_distances(labels):
        return (
            (exposures_pdf - exposures_pdf.groupby(labels).transform("mean")) ** 2
        ).sum(axis=1)

    assert (
        compute_squared_distances(peers_pdf.cluster_id).sum()
        <= compute_squared_distances(peers_pdf.top_sector).sum() + 1e-12
    )
    centroids = exposures_pdf.groupby(peers_pdf.cluster_id).mean().to_numpy()
    min_squared_distances = (
        ((exposures_pdf.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert (
        compute_squared_distances(peers_pdf.cluster_id) <= min_squared_distances + 1e-12
    ).mean() >= 0.98


def test_clustering_handles_hundreds_of_sectors(spark):
    listings_df = make_df(
        spark,
        [(f"S{n}", n, "Issuer", f"sector {n}") for n in range(600)],
        LISTINGS_SCHEMA,
    )
    day = date(2024, 1, 2)
    rows = [
        (f"I{n}-{suffix}", f"S{(n + offset) % 600}", day, 9.0 - 8 * offset)
        for n in range(600)
        for suffix in "ab"
        for offset in (0, 1)
    ]
    peers = cluster_sector_peers(
        make_df(spark, rows, POSITIONS_SCHEMA), listings_df
    ).collect()
    assert len(peers) == 1200
    assert (
        len({row.cluster_id for row in peers})
        == len({(row.cluster_id, row.top_sector) for row in peers})
        == 600
    )


@pytest.mark.parametrize("cases", [1, 29, 31])
def test_prediction_intervals_are_fitted_on_small_training_sets(spark, cases):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(cases + 2)]
    positions_df = make_df(
        spark,
        [("I", "A", day, 10.0 + 3 * (offset % 2)) for offset, day in enumerate(days)],
        POSITIONS_SCHEMA,
    )
    (forecast,) = forecast_ranges(positions_df, days[-1]).collect()
    assert forecast.high_pct - forecast.prev_weight_pct == pytest.approx(3, rel=0.05)


def test_flags_only_injected_anomalies_with_expected_reasons(spark):
    rng = random.Random(2)
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(60)]
    values = [rng.uniform(1, 10) for _ in range(20)]
    rows_by_day = {}
    for day in days:
        values = [value * rng.gauss(1, 0.01) for value in values]
        weights = [f"{100 * value / sum(values):.3f}" for value in values]
        rows_by_day[day] = [
            make_raw_row(f"S{i}", day, weight) for i, weight in enumerate(weights)
        ]

    # Inject a different anomaly into each of these snapshots.
    rows_by_day[days[10]] = [
        make_raw_row(row["code"], days[10], row["weight"])
        for row in rows_by_day[days[9]]
    ]
    rows_by_day[days[20]] = rows_by_day[days[20]][:6]
    rows_by_day[days[30]][0][
        "weight"
    ] = f"{float(rows_by_day[days[30]][0]['weight']) * 10:.3f}"
    rows_by_day[days[40]] *= 2
    rows_by_day[days[45]] = [
        {**row, "quantity": "n/d"} for row in rows_by_day[days[45]]
    ]
    rows_by_day[days[50]] = [make_raw_row(TOTAL_LABEL, days[50])]
    raw_df = make_raw_df(
        spark,
        [row for rows in rows_by_day.values() for row in rows]
        + [make_raw_row("S0", "31-02-25")],
    )

    scores = score_snapshots(raw_df).collect()
    flagged = {row.snapshot_date: row.main_reason for row in scores if row.needs_review}
    assert len(scores) == 61
    assert flagged.pop(days[20]) in ("holding_count", "weight_total")
    assert flagged.pop(days[30]) in ("weight_jump", "weight_total")
    assert flagged == {
        days[10]: "unchanged_weights",
        days[40]: "repeated_rows",
        days[45]: "unreadable_rows",
        days[50]: "no_positions",
        None: "unreadable_date",
    }


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_every_snapshot_has_anomaly_score(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    scores_pdf = queries.anomalous_snapshot_scores(spark, data_dir).toPandas()
    snapshots = (
        connect(data_dir)
        .sql("SELECT DISTINCT index_code, snapshot_date FROM raw_holdings")
        .fetchall()
    )
    assert sorted(
        zip(scores_pdf.index_code, scores_pdf.date_token, strict=True)
    ) == sorted(snapshots)
    assert (scores_pdf.anomaly_score >= 0).all() and np.isfinite(
        scores_pdf.anomaly_score
    ).all()
    if dataset == "sample_dir":
        assert 0 < scores_pdf.needs_review.mean() < 0.1
