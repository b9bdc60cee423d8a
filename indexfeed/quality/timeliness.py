"""Timeliness checks for each index: missing trading days, load delays and stale snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexfeed.feed import DEFAULT_FEED, FeedSpec
from indexfeed.functions import gap_days, month_start, parse_date, utc_day
from indexfeed.operators.joins import lookup_join
from indexfeed.operators.snapshots import index_window, compare_snapshots
from indexfeed.schemas import SNAPSHOT_KEYS
from indexfeed.storage import materialize


def find_missing_days(
    raw: DataFrame,
    definitions: DataFrame,
    trading_days: DataFrame,
    spec: FeedSpec = DEFAULT_FEED,
) -> DataFrame:
    """Return ranges of consecutive trading days on which a defined index has no raw rows.

    Data is expected from an index's launch to its closure, capped at the latest date delivered by any
    index. Non-trading days do not split a range. Only the gaps between delivered dates are exploded,
    which avoids a cross join of all indexes and all days.
    """
    open_days = trading_days.filter("is_open").select(
        F.col("trade_date").alias("snapshot_date")
    )
    raw_keys = raw.select(*SNAPSHOT_KEYS).distinct()
    delivered = materialize(
        raw_keys.withColumn(
            "snapshot_date", parse_date("snapshot_date", spec.date_format)
        ).dropna()
    )
    first_open_day = open_days.agg(F.min("snapshot_date")).scalar()
    last_open_day = open_days.agg(F.max("snapshot_date")).scalar()
    last_delivered_day = delivered.agg(F.max("snapshot_date")).scalar()
    periods = definitions.filter(
        first_open_day.isNotNull() & last_delivered_day.isNotNull()
    ).select(
        "index_code",
        F.greatest("launched_on", first_open_day).alias("first_day"),
        F.least("closed_on", last_delivered_day, last_open_day).alias("last_day"),
    )

    # Add sentinel dates just outside each index's period, so leading and trailing gaps are bounded on both sides.
    bounds = F.array(F.date_sub("first_day", 1), F.date_add("last_day", 1))
    sentinels = periods.filter("first_day <= last_day").select(
        "index_code", F.explode(bounds).alias("snapshot_date")
    )
    delivered_in_period = (
        lookup_join(delivered, open_days, ["snapshot_date"], "left_semi")
        .join(periods, "index_code")
        .filter(F.col("snapshot_date").between(F.col("first_day"), F.col("last_day")))
    )
    gaps = (
        sentinels.unionByName(delivered_in_period.select(*SNAPSHOT_KEYS))
        .withColumn("gap_after", F.lag("snapshot_date").over(index_window()))
        .filter(gap_days("snapshot_date", "gap_after") > 1)
    )
    gap_range = F.sequence(F.date_add("gap_after", 1), F.date_sub("snapshot_date", 1))
    gap_dates = gaps.select(
        "index_code", "gap_after", F.explode(gap_range).alias("snapshot_date")
    )
    return (
        lookup_join(gap_dates, open_days, ["snapshot_date"], "left_semi")
        .groupBy("index_code", "gap_after")
        .agg(
            F.min("snapshot_date").alias("first_missing"),
            F.max("snapshot_date").alias("last_missing"),
            F.count("*").cast("int").alias("missing_days"),
        )
        .drop("gap_after")
    )


def compute_load_delays(raw: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Summarise the delay in calendar days from snapshot date to first load, per index and month.

    Each file counts once regardless of its row count, and early files count as on time. ``worst_file``
    is the most delayed file, with ties broken by ascending name, or null if no file was late.
    """
    file_delays = (
        raw.groupBy(*SNAPSHOT_KEYS, "file_name")
        .agg(F.min("loaded_at").alias("loaded_at"))
        .withColumn("snapshot_date", parse_date("snapshot_date", spec.date_format))
        .filter(F.col("snapshot_date").isNotNull())
        .withColumn(
            "delay",
            F.greatest(gap_days(utc_day("loaded_at"), "snapshot_date"), F.lit(0)),
        )
    )
    delay = F.col("delay")
    return file_delays.groupBy(
        "index_code", month_start("snapshot_date").alias("month_start")
    ).agg(
        F.count("*").alias("file_count"),
        F.count_if(delay > 0).alias("late_count"),
        F.max(delay).alias("max_delay_days"),
        F.avg(delay).alias("mean_delay_days"),
        F.min(F.when(delay > 0, F.struct(-delay, "file_name")))["file_name"].alias(
            "worst_file"
        ),
    )


def find_stale_snapshots(positions: DataFrame) -> DataFrame:
    """Return snapshots whose symbols, weights and quantities are identical to the previous snapshot.

    Weights change daily, so an unchanged snapshot means the source served an old file. ``fresh_date``
    is the date of the index's last non-stale snapshot before it.
    """
    same_weight = F.col("weight_pct") == F.col("prev_weight_pct")
    same_quantity = F.col("quantity").eqNullSafe(F.col("prev_quantity"))
    snapshot_diffs = compare_snapshots(
        positions,
        ["weight_pct", "quantity"],
        common={"unchanged_count": (same_weight & same_quantity).cast("int")},
    )
    is_stale = (F.col("unchanged_count") == F.col("position_count")) & F.col(
        "exit_count"
    ).eqNullSafe(0)
    running_window = index_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        snapshot_diffs.withColumn(
            "fresh_date",
            F.max(F.when(~is_stale, F.col("snapshot_date"))).over(running_window),
        )
        .filter(is_stale)
        .select(*SNAPSHOT_KEYS, "prev_date", "position_count", "fresh_date")
    )
