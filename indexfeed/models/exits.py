"""Predict which holdings an index is about to drop.

Indexes are rebalanced at month boundaries and mostly drop their smallest holdings. Each example is a
position in its index's last snapshot of a month, labelled ``exited`` if it is missing from the index's
first snapshot of the next month. Features use no data from after the example's date.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexfeed.functions import month_start
from indexfeed.operators.joins import lookup_join
from indexfeed.operators.ordered import with_rank
from indexfeed.schemas import POSITION_KEYS, SERIES_KEYS
from indexfeed.storage import materialize

FEATURES = [
    "size_percentile",
    "log_size_percentile",
    "log_holdings",
    "month_growth",
    "presence",
    "index_churn",
]

_INDEX_MONTH_KEY = ["index_code", "month"]


def predict_exits(positions: DataFrame, train_before: date) -> DataFrame:
    """Fit a logistic regression on examples before ``train_before`` and predict ``exit_probability`` for the rest.

    Falls back to the smoothed training exit rate unless the training set contains both classes.
    """
    examples = materialize(build_exit_examples(positions))
    is_training = F.col("snapshot_date") < train_before
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)
    exit_count, total_count = train_df.agg(
        F.count_if("exited"), F.count("*")
    ).collect()[0]
    if 0 < exit_count < total_count:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        labelled = assembler.transform(train_df).withColumn(
            "label", F.col("exited").cast("double")
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled)
        test_df = model.transform(assembler.transform(test_df))
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((exit_count + 1) / (total_count + 2))
    return test_df.select(
        *POSITION_KEYS, "exited", probability.alias("exit_probability")
    )


def build_exit_examples(positions: DataFrame) -> DataFrame:
    """Build all examples with their ``exited`` label and the ``FEATURES`` columns."""
    series_months = materialize(_aggregate_series_by_month(positions))
    month_window = Window.partitionBy("index_code").orderBy("month")
    index_months = (
        series_months.groupBy(*_INDEX_MONTH_KEY)
        .agg(
            F.min("first_date").alias("opening"),
            F.max("snapshot_date").alias("closing"),
            F.max("days").alias("most_days"),
        )
        .withColumn("reopening", F.lead("opening").over(month_window))
        .filter(month_start("reopening") == F.add_months("month", 1))
    )
    examples = materialize(
        lookup_join(series_months, index_months, _INDEX_MONTH_KEY)
        .filter(F.col("snapshot_date") == F.col("closing"))
        .withColumn("exited", ~F.col("back_on").eqNullSafe(F.col("reopening")))
    )
    ranked = with_rank(
        examples,
        _INDEX_MONTH_KEY,
        ["weight_pct", "symbol"],
        "rank",
        totals={"holdings": F.count("*")},
    )
    percentile = (F.col("rank") - 0.5) / F.col("holdings")
    log_growth = F.nanvl(F.log(F.try_divide("weight_pct", "first_weight")), F.lit(0.0))
    return lookup_join(
        ranked, _compute_historical_churn(examples), _INDEX_MONTH_KEY
    ).select(
        *POSITION_KEYS,
        "exited",
        percentile.alias("size_percentile"),
        F.log(percentile).alias("log_size_percentile"),
        F.log("holdings").alias("log_holdings"),
        F.greatest(
            F.least(F.coalesce(log_growth, F.lit(0.0)), F.lit(0.5)), F.lit(-0.5)
        ).alias("month_growth"),
        (F.col("days") / F.col("most_days")).alias("presence"),
        "index_churn",
    )


def _aggregate_series_by_month(positions: DataFrame) -> DataFrame:
    """Return each series' first and last position per month, and the date it next appears."""
    series_months = positions.groupBy(
        *SERIES_KEYS, month_start("snapshot_date").alias("month")
    ).agg(
        F.count("*").alias("days"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("snapshot_date"),
        F.min_by("weight_pct", "snapshot_date").alias("first_weight"),
        F.max_by("weight_pct", "snapshot_date").alias("weight_pct"),
    )
    return series_months.withColumn(
        "back_on",
        F.lead("first_date").over(Window.partitionBy(*SERIES_KEYS).orderBy("month")),
    )


def _compute_historical_churn(examples: DataFrame) -> DataFrame:
    """Compute each index's exit rate over preceding months, smoothed with a prior of 2 exits in 25 examples."""
    history_window = (
        Window.partitionBy("index_code")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    monthly_counts = examples.groupBy(*_INDEX_MONTH_KEY).agg(
        F.count_if("exited").alias("exits"), F.count("*").alias("cases")
    )
    exit_count, total_count = (
        F.coalesce(F.sum(name).over(history_window), F.lit(0))
        for name in ("exits", "cases")
    )
    return monthly_counts.select(
        *_INDEX_MONTH_KEY, ((exit_count + 2) / (total_count + 25)).alias("index_churn")
    )
