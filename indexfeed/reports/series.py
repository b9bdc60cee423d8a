"""Time series reports for individual holdings.

Every window in this module runs over a series already reduced to one row per day or month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexfeed.functions import comparable, gap_days, month_start
from indexfeed.operators.calendar import get_open_days
from indexfeed.operators.ordered import get_top_n_per_group
from indexfeed.operators.sizing import repartition_if_needed
from indexfeed.operators.snapshots import (
    series_window,
    compute_weight_change,
    with_previous_position,
)
from indexfeed.operators.statistics import cast_sum_to_bigint, build_stat_aggregates
from indexfeed.schemas import POSITION_KEYS, SERIES_KEYS


def point_in_time_stats(
    observations: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute the refined table's quantity statistics as of each day, without look-ahead.

    Series are distributed over ``num_partitions`` partitions, with no shuffle if already partitioned that way.
    """
    daily_aggs = [
        aggregate.alias(name)
        for name, aggregate in build_stat_aggregates("quantity").items()
    ]
    daily_stats = (
        observations.filter(F.col("snapshot_date").isNotNull())
        .groupBy(*POSITION_KEYS)
        .agg(*daily_aggs)
    )
    daily_stats = repartition_if_needed(daily_stats, SERIES_KEYS, num_partitions)
    cumulative_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_aggs = {
        "obs_count": F.sum,
        "quantity_sum": F.sum,
        "quantity_max": F.max,
        "quantity_min": F.min,
    }
    return cast_sum_to_bigint(
        daily_stats.withColumns(
            {
                name: agg_func(name).over(cumulative_window)
                for name, agg_func in running_aggs.items()
            }
        ),
        "quantity",
    )


def compute_rolling_weight_stats(
    positions: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute weight statistics per series over the ``window_days`` calendar days ending at each position."""
    rolling_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return positions.select(
        *POSITION_KEYS,
        "weight_pct",
        F.count("*").over(rolling_window).cast("int").alias("day_count"),
        F.avg("weight_pct").over(rolling_window).alias("mean_weight"),
        F.min("weight_pct").over(rolling_window).alias("min_weight"),
        F.max("weight_pct").over(rolling_window).alias("max_weight"),
        F.stddev_samp("weight_pct").over(rolling_window).alias("stddev_weight"),
    )


def resample_weights_monthly(positions: DataFrame) -> DataFrame:
    """Resample each series to monthly frequency. ``month_change`` is null if the previous month has no positions."""
    monthly_stats = positions.groupBy(
        *SERIES_KEYS, month_start("snapshot_date").alias("month_start")
    ).agg(
        F.count("*").cast("int").alias("day_count"),
        F.min_by("weight_pct", "snapshot_date").alias("first_weight"),
        F.max_by("weight_pct", "snapshot_date").alias("last_weight"),
        F.max("weight_pct").alias("max_weight"),
        F.min("weight_pct").alias("min_weight"),
        F.avg("weight_pct").alias("mean_weight"),
    )
    month_window = Window.partitionBy(*SERIES_KEYS).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    change = F.col("last_weight") - F.lag("last_weight").over(month_window)
    return monthly_stats.withColumn("month_change", F.when(is_consecutive, change))


def forward_fill_weights(
    positions: DataFrame, trading_days: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Forward-fill each series' weights over the trading days from its first to its last position.

    A day without a position uses the weight of the latest earlier position, dated ``source_date``.
    The weight is null if that position is more than ``max_age_days`` old.
    """
    valid_to = F.coalesce(
        F.date_sub(F.lead("snapshot_date").over(series_window()), 1), "snapshot_date"
    )
    daily_positions = positions.withColumn("until", valid_to).select(
        *POSITION_KEYS,
        "weight_pct",
        F.explode(F.sequence("snapshot_date", "until")).alias("trade_date"),
    )
    age_days = gap_days("trade_date", "snapshot_date")
    return daily_positions.join(
        F.broadcast(get_open_days(trading_days)), "trade_date", "left_semi"
    ).select(
        *SERIES_KEYS,
        "trade_date",
        F.col("snapshot_date").alias("source_date"),
        age_days.alias("age_days"),
        F.when(age_days <= max_age_days, F.col("weight_pct")).alias("weight_pct"),
    )


def find_weight_outliers(
    positions: DataFrame,
    min_positions: int = 20,
    min_deviation: float = 0.5,
    mad_factor: float = 10,
) -> DataFrame:
    """Find outlier weights in each series, such as those caused by a misplaced decimal comma.

    An outlier deviates from the series median by more than ``min_deviation`` percentage points and by more than
    ``mad_factor`` times the median absolute deviation (MAD). Unlike the standard deviation, MAD is robust to outliers.
    """
    full_series_window = Window.partitionBy(*SERIES_KEYS)
    deviation = F.abs(F.col("weight_pct") - F.col("median_weight"))
    return (
        positions.withColumns(
            {
                "size": F.count("*").over(full_series_window),
                "median_weight": F.median("weight_pct").over(full_series_window),
            }
        )
        .filter(F.col("size") >= min_positions)
        .withColumn("mad", F.median(deviation).over(full_series_window))
        .filter(
            (comparable(deviation) > min_deviation)
            & (comparable(deviation) > comparable(mad_factor * F.col("mad")))
        )
        .select(*POSITION_KEYS, "weight_pct", "median_weight", "mad")
    )


def find_weight_streaks(positions: DataFrame) -> DataFrame:
    """Find each series' longest streaks of increasing and decreasing weight, breaking ties by earliest start."""
    weight = F.col("weight_pct")
    prev_weight = F.col("prev_weight_pct")
    changes = with_previous_position(positions).withColumn(
        "direction",
        F.when(weight > prev_weight, "up").when(weight < prev_weight, "down"),
    )
    direction_changed = ~F.col("direction").eqNullSafe(
        F.lag("direction").over(series_window())
    )
    cumulative_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    streaks = (
        changes.withColumn("turns", direction_changed)
        .withColumn("streak_no", F.count_if("turns").over(cumulative_window))
        .filter(F.col("direction").isNotNull())
        .groupBy(*SERIES_KEYS, "direction", "streak_no")
        .agg(
            F.count("*").cast("int").alias("step_count"),
            F.min("seen_before").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            (
                F.max_by(weight, "snapshot_date")
                - F.min_by(prev_weight, "snapshot_date")
            ).alias("total_change"),
        )
    )
    longest_streaks = get_top_n_per_group(
        streaks,
        [*SERIES_KEYS, "direction"],
        [F.desc("step_count"), "start_date"],
        1,
        "rank",
    )
    return longest_streaks.drop("streak_no", "rank")


def find_largest_weight_changes(positions: DataFrame, n: int = 20) -> DataFrame:
    """Find each day's ``n`` largest weight increases and decreases since the previous position, across all indexes."""
    change = F.col("weight_change")
    weight_changes = (
        with_previous_position(positions)
        .withColumn("weight_change", compute_weight_change())
        .filter(change != 0)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    )
    largest_changes = get_top_n_per_group(
        weight_changes,
        ["snapshot_date", "direction"],
        [F.abs(change).desc(), *SERIES_KEYS],
        n,
        "move_rank",
    )
    return largest_changes.select(
        "snapshot_date",
        "direction",
        "move_rank",
        *SERIES_KEYS,
        "weight_pct",
        "weight_change",
        gap_days("snapshot_date", "seen_before").alias("gap_days"),
    )
