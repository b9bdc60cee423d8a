"""Reports on changes between index snapshots: entries, exits, turnover and rebalances."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexfeed.functions import gap_days, month_start
from indexfeed.operators.snapshots import (
    index_window,
    series_window,
    compare_snapshots,
    find_membership_changes,
    find_membership_boundaries,
)
from indexfeed.schemas import SERIES_KEYS, SNAPSHOT_KEYS


def find_entries_and_exits(positions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Derive symbol entry, re-entry and exit events from each index's full snapshots.

    Days without a snapshot produce no events. Exits report the last weight and entries report the first.
    """
    return find_membership_changes(positions, calendar, "weight_pct")


def find_membership_spells(positions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find spells of consecutive index snapshots that contain a symbol, numbered within each series.

    A spell is ``ongoing`` if it includes the index's latest snapshot.
    """
    cumulative_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        find_membership_boundaries(positions, calendar)
        .withColumn("spell_no", F.count_if("opens").over(cumulative_window).cast("int"))
        .groupBy(*SERIES_KEYS, "spell_no")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            (F.max("position_no") - F.min("position_no") + 1).alias("snapshot_count"),
            F.min_by("weight_pct", "position_no").alias("entry_weight_pct"),
            F.max_by("weight_pct", "position_no").alias("last_weight_pct"),
            F.bool_or(F.col("next_date").isNull()).alias("ongoing"),
        )
    )


def compute_turnover(positions: DataFrame) -> DataFrame:
    """Compute one-way turnover since the index's previous snapshot, with entry and exit totals.

    Turnover is half the sum of absolute weight changes. A symbol missing from either snapshot
    has weight 0 in that snapshot. Weights are not rescaled.
    """
    abs_change = F.abs(F.col("weight_pct") - F.col("prev_weight_pct"))
    snapshot_diffs = compare_snapshots(positions, common={"moved_pct": abs_change})
    total_change = F.col("moved_pct") + F.col("entry_exposure") + F.col("exit_exposure")
    return snapshot_diffs.filter(F.col("prev_date").isNotNull()).select(
        *SNAPSHOT_KEYS,
        "prev_date",
        (total_change / 2).alias("turnover_pct"),
        "entry_count",
        "exit_count",
        "entry_weight_pct",
        "exit_weight_pct",
    )


def detect_rebalances(positions: DataFrame) -> DataFrame:
    """Find snapshots in which the quantity changed for at least half of the retained symbols.

    Weights change daily, but quantities are constant between index reviews except for occasional share splits.
    """
    quantity = F.col("quantity")
    prev_quantity = F.col("prev_quantity")
    count_exprs = {
        "common_count": (quantity.isNotNull() & prev_quantity.isNotNull()).cast("int"),
        "raised_count": (quantity > prev_quantity).cast("int"),
        "lowered_count": (quantity < prev_quantity).cast("int"),
    }
    snapshot_diffs = compare_snapshots(positions, ["quantity"], common=count_exprs)
    changed_count = F.col("raised_count") + F.col("lowered_count")
    prev_rebalance_date = F.lag("snapshot_date").over(index_window())
    return snapshot_diffs.filter(
        (changed_count > 0) & (2 * changed_count >= F.col("common_count"))
    ).select(
        *SNAPSHOT_KEYS,
        *count_exprs,
        gap_days("snapshot_date", prev_rebalance_date).alias("days_since_last"),
    )


def build_monthly_fact_sheets(
    positions: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Summarise snapshot coverage, size, closing top holding and membership changes per index and month.

    Membership is compared between closing snapshots (the last snapshot of each month with data). Series are
    aggregated by month, then into cohorts with the same closing dates, to avoid collecting entire snapshots.
    """
    index_month_keys = ["index_code", "month_start"]
    day_bit = F.expr("shiftleft(1L, dayofmonth(snapshot_date))")
    monthly_series = positions.groupBy(
        *SERIES_KEYS, month_start("snapshot_date").alias("month_start")
    ).agg(
        F.count("*").alias("position_count"),
        F.bit_or(day_bit).alias("days"),
        F.max("snapshot_date").alias("snapshot_date"),
        F.max_by("weight_pct", "snapshot_date").alias("weight_pct"),
    )
    cohorts = (
        monthly_series.withColumn(
            "seen_before", F.lag("snapshot_date").over(series_window())
        )
        .groupBy(*index_month_keys, "snapshot_date", "seen_before")
        .agg(
            F.count("*").alias("members"),
            F.sum("position_count").alias("position_count"),
            F.bit_or("days").alias("days"),
            F.min(F.struct(-F.col("weight_pct"), "symbol", "weight_pct")).alias("top"),
        )
    )
    month_window = Window.partitionBy("index_code").orderBy(F.unix_date("month_start"))
    closing_date_cols = {
        "closing_date": F.max("snapshot_date").over(
            month_window.rangeBetween(Window.unboundedPreceding, 0)
        ),
        "prev_closing": F.max("snapshot_date").over(
            month_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
    }
    in_closing_snapshot = F.col("snapshot_date") == F.col("closing_date")
    is_retained = in_closing_snapshot & (F.col("seen_before") == F.col("prev_closing"))
    monthly_stats = (
        cohorts.withColumns(closing_date_cols)
        .groupBy(*index_month_keys, *closing_date_cols)
        .agg(
            F.bit_count(F.bit_or("days")).cast("bigint").alias("snapshot_count"),
            F.sum("position_count").alias("position_count"),
            F.sum("members").alias("symbol_count"),
            F.min(F.when(in_closing_snapshot, F.col("top"))).alias("top"),
            F.sum(F.when(in_closing_snapshot, F.col("members"))).alias("closing_count"),
            F.sum(F.when(is_retained, F.col("members")).otherwise(0)).alias(
                "stayed_count"
            ),
        )
        .withColumn("prev_closing_count", F.lag("closing_count").over(month_window))
    )
    added_count = F.when(
        F.col("prev_closing").isNotNull(),
        F.col("closing_count") - F.col("stayed_count"),
    )
    return monthly_stats.join(
        definitions.select("index_code", "title"), "index_code", "left"
    ).select(
        *index_month_keys,
        "title",
        "snapshot_count",
        (F.col("position_count") / F.col("snapshot_count")).alias("mean_holdings"),
        "symbol_count",
        "closing_date",
        F.col("top.symbol").alias("top_symbol"),
        F.col("top.weight_pct").alias("top_weight_pct"),
        added_count.alias("added_count"),
        (F.col("prev_closing_count") - F.col("stayed_count")).alias("removed_count"),
    )
