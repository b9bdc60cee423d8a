"""Forecast a prediction interval for a holding's next weight.

The point forecast is the previous weight, so only the size of its error needs to be modelled. A
linear regression predicts the log error from the holding's weight, its recent volatility and the
days since its previous position. The prediction is then scaled by a single factor that achieves
the target coverage on the training set (conformal calibration).
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexfeed.functions import gap_days
from indexfeed.operators.snapshots import series_window, with_previous_position
from indexfeed.schemas import POSITION_KEYS
from indexfeed.storage import materialize, scratch_scope

FEATURES = ["log_weight", "log_restlessness", "log_gap"]

# Precision of published weights, in percentage points.
WEIGHT_STEP = 0.001

# Volatility (for ``log_restlessness``) is the mean relative change over this many positions. Changes are clipped so
# that one misplaced decimal comma does not widen a month of intervals. Short histories are padded with typical changes.
_RECENT_POSITIONS = 40
_MAX_MOVE = 0.05
_TYPICAL_MOVE = 0.01
_PADDING = 10


def forecast_ranges(
    positions: DataFrame, train_before: date, coverage: float = 0.9
) -> DataFrame:
    """Train on positions before ``train_before`` and predict ``low_pct`` and ``high_pct`` for the rest.

    The first position of a series gets no interval. If the training set is empty, the interval
    falls back to twice the typical change on either side.
    """
    with scratch_scope() as scope:
        examples = materialize(_build_examples(positions))
        is_training = F.col("snapshot_date") < train_before
        half_width = _fit_half_width(examples.filter(is_training), coverage)
        prev_weight = F.col("prev_weight_pct")
        bounds = (prev_weight - half_width).alias("low_pct"), (
            prev_weight + half_width
        ).alias("high_pct")
        return scope.keep(
            examples.filter(~is_training).select(
                *POSITION_KEYS, "weight_pct", prev_weight, *bounds
            )
        )


def _build_examples(positions: DataFrame) -> DataFrame:
    base_weight = F.abs("prev_weight_pct") + WEIGHT_STEP
    trailing_window = series_window().rowsBetween(-_RECENT_POSITIONS, -1)
    padded_change_sum = (
        F.coalesce(F.sum("move").over(trailing_window), F.lit(0.0))
        + _PADDING * _TYPICAL_MOVE
    )
    return (
        with_previous_position(positions)
        .filter(F.col("seen_before").isNotNull())
        .withColumn("error", F.abs(F.col("weight_pct") - F.col("prev_weight_pct")))
        .withColumn("move", F.least(F.col("error") / base_weight, F.lit(_MAX_MOVE)))
        .select(
            *POSITION_KEYS,
            "weight_pct",
            "prev_weight_pct",
            "error",
            F.log(base_weight).alias("log_weight"),
            F.log(
                padded_change_sum / (F.count("move").over(trailing_window) + _PADDING)
            ).alias("log_restlessness"),
            F.log(gap_days("snapshot_date", "seen_before")).alias("log_gap"),
        )
    )


def _fit_half_width(train_df: DataFrame, coverage: float) -> Column:
    train_df = train_df.filter(F.col("error") < float("inf"))
    if train_df.isEmpty():
        return 2 * _TYPICAL_MOVE * F.exp("log_weight") + WEIGHT_STEP
    labelled = train_df.withColumn("label", F.log(F.col("error") + WEIGHT_STEP))
    features = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        labelled
    )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(features)
    terms = (
        float(coef) * F.col(name)
        for name, coef in zip(FEATURES, model.coefficients, strict=True)
    )
    predicted_error = F.exp(sum(terms, F.lit(model.intercept)))
    calibration_factor = train_df.agg(
        F.percentile_approx(F.col("error") / predicted_error, coverage)
    ).collect()[0][0]
    return calibration_factor * predicted_error
