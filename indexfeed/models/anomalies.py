"""Compute an anomaly score for each snapshot relative to its index's history.

Each snapshot is summarized by a few metrics that are sensitive to common feed errors. An index's
baseline is the historical median and median absolute deviation (MAD) of each metric, both of which
are robust to those errors. The score is the Euclidean norm of the resulting robust z-scores.

A snapshot whose own metrics are plausible is compared with the previous plausible snapshot, so the day
after a bad snapshot is not flagged just for differing from it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexfeed.feed import DEFAULT_FEED, FeedSpec
from indexfeed.functions import is_decimal, parse_date
from indexfeed.operators.holdings import build_parsed_columns, positions
from indexfeed.operators.joins import lookup_join
from indexfeed.operators.snapshots import compare_snapshots
from indexfeed.schemas import SNAPSHOT_KEYS
from indexfeed.storage import materialize, scratch_scope

# Lower bound on each metric's spread, needed because most metrics are constant on normal days.
MIN_SPREAD = {
    "holding_count": 0.08,
    "weight_total": 0.005,
    "weight_jump": 0.05,
    "unchanged_weights": 0.1,
    "member_churn": 0.15,
    "repeated_rows": 0.05,
    "unreadable_rows": 0.01,
}

# Metrics that do not depend on a comparison with another snapshot.
_SINGLE_SNAPSHOT_METRICS = ["holding_count", "weight_total"]

# Snapshots scoring above this threshold need review. A snapshot with no positions has no defined
# distance and gets a fixed score.
REVIEW_THRESHOLD = 6.0
EMPTY_SNAPSHOT_SCORE = 1_000.0

# Converts the MAD of normally distributed values to their standard deviation.
_MAD_TO_SIGMA = 1.4826


def score_snapshots(raw: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Return one row per index and date token with its ``anomaly_score`` and top contributing metric."""
    with scratch_scope() as scope:
        holdings = materialize(positions(raw, spec=spec))
        line_counts = materialize(_count_lines(raw, spec))
        initial_metrics = materialize(_compute_snapshot_metrics(line_counts, holdings))
        plausible_keys = (
            _compute_robust_z_scores(initial_metrics)
            .filter(F.greatest(*_SINGLE_SNAPSHOT_METRICS) <= REVIEW_THRESHOLD)
            .select(*SNAPSHOT_KEYS)
        )
        plausible_keys = materialize(
            plausible_keys.filter(F.col("snapshot_date").isNotNull())
        )
        plausible_metrics = _compute_snapshot_metrics(
            line_counts.join(plausible_keys, SNAPSHOT_KEYS),
            lookup_join(holdings, plausible_keys, SNAPSHOT_KEYS),
        )
        metrics = plausible_metrics.unionByName(
            initial_metrics.join(plausible_keys, SNAPSHOT_KEYS, "left_anti")
        )
        return scope.keep(_scores(_compute_robust_z_scores(metrics)))


def _compute_robust_z_scores(metrics: DataFrame) -> DataFrame:
    """Replace each metric with its absolute robust z-score within the index."""
    # Each index has one row per date token here, so window partition size is bounded by the calendar.
    index_window = Window.partitionBy("index_code")
    abs_deviations = {
        name: F.abs(F.col(name) - F.median(name).over(index_window))
        for name in MIN_SPREAD
    }
    spreads = {
        name: F.greatest(
            _MAD_TO_SIGMA * F.median(name).over(index_window), F.lit(min_spread)
        )
        for name, min_spread in MIN_SPREAD.items()
    }
    z_scores = {
        name: F.coalesce(F.col(name) / spread, F.lit(0.0))
        for name, spread in spreads.items()
    }
    return metrics.withColumns(abs_deviations).withColumns(z_scores)


def _scores(z_scores: DataFrame) -> DataFrame:
    is_empty = F.col("position_count").isNull()
    distance = F.sqrt(sum(F.col(name) * F.col(name) for name in MIN_SPREAD))
    score = F.when(is_empty, EMPTY_SNAPSHOT_SCORE).otherwise(distance)
    top_metric = F.greatest(
        *(
            F.struct(F.col(name).alias("deviation"), F.lit(name).alias("name"))
            for name in MIN_SPREAD
        )
    )
    has_invalid_date = F.col("snapshot_date").isNull()
    reason = (
        F.when(has_invalid_date, "unreadable_date")
        .when(is_empty, "no_positions")
        .otherwise(top_metric["name"])
    )
    return z_scores.select(
        *SNAPSHOT_KEYS,
        "date_token",
        F.coalesce("position_count", F.lit(0)).alias("position_count"),
        score.alias("anomaly_score"),
        (score > REVIEW_THRESHOLD).alias("needs_review"),
        reason.alias("main_reason"),
    )


def _count_lines(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    is_holding = ~F.col("code").isin(*spec.summary_labels)
    has_weight = is_holding & is_decimal("weight", spec.decimal_mark)
    return (
        raw.groupBy("index_code", F.col("snapshot_date").alias("date_token"))
        .agg(
            F.count_if(F.coalesce(is_holding, F.lit(True))).alias("line_count"),
            F.count_if(has_weight).alias("usable_count"),
            F.count_if(
                has_weight & build_parsed_columns(spec)["quantity"].isNotNull()
            ).alias("complete_count"),
        )
        .withColumn("snapshot_date", parse_date("date_token", spec.date_format))
    )


def _compute_snapshot_metrics(line_counts: DataFrame, holdings: DataFrame) -> DataFrame:
    weight = F.col("weight_pct")
    prev_weight = F.col("prev_weight_pct")
    snapshot_diffs = compare_snapshots(
        holdings,
        ["weight_pct", "quantity"],
        common={
            "stayed": F.lit(1),
            "unchanged": (weight == prev_weight).cast("int"),
            "stayed_pct": weight,
            "jumps": F.pow(_unexplained_weight_change(), 2),
        },
    )
    position_count = F.col("position_count")
    retained_count = F.col("stayed")
    return line_counts.join(snapshot_diffs, SNAPSHOT_KEYS, "left").select(
        *SNAPSHOT_KEYS,
        "date_token",
        position_count,
        F.log(position_count).alias("holding_count"),
        F.log(F.col("stayed_pct") + F.col("entry_weight_pct")).alias("weight_total"),
        F.when(retained_count > 0, F.sqrt("jumps")).alias("weight_jump"),
        F.try_divide("unchanged", retained_count).alias("unchanged_weights"),
        ((F.col("entry_count") + F.col("exit_count")) / position_count).alias(
            "member_churn"
        ),
        (F.col("usable_count") / position_count - 1).alias("repeated_rows"),
        (1 - F.try_divide("complete_count", "line_count")).alias("unreadable_rows"),
    )


def _unexplained_weight_change() -> Column:
    """Return the absolute log change in weight, or in weight per share if smaller (e.g. on a rebalance or split)."""
    log_weight_change = F.log(F.try_divide("weight_pct", "prev_weight_pct"))
    log_quantity_change = F.log(F.try_divide("quantity", "prev_quantity"))
    return F.least(
        F.abs(log_weight_change), F.abs(log_weight_change - log_quantity_change)
    )
