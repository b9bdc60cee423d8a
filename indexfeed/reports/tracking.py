"""Track index entries and exits, correcting for feed errors and ticker changes.

A security is *observed* in a snapshot if any line lists one of its codes, even if the values cannot be parsed.
Its *membership period* ends only when it is absent from a complete snapshot (one whose files reconcile with their
totals) or from more than :data:`MAX_GAP_SNAPSHOTS` consecutive snapshots. A single truncated, missing or corrupt
file therefore does not end a membership period.

``symbol_mapping`` is the result of :func:`indexfeed.reports.tickers.build_symbol_mapping`. Each window partition holds
one index's snapshots or one security's observations in an index, so its size is bounded by the number of dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexfeed.feed import DEFAULT_FEED, FeedSpec
from indexfeed.functions import comparable, gap_days, parse_date
from indexfeed.operators.holdings import clustered, observations
from indexfeed.operators.joins import lookup_join
from indexfeed.operators.sizing import repartition_if_needed, estimate_task_count
from indexfeed.operators.snapshots import index_window, series_window
from indexfeed.quality.values import reconcile_totals
from indexfeed.reports.composition import with_listing
from indexfeed.reports.prices import (
    get_announced_splits,
    lookup_as_of,
    compute_split_factors,
)
from indexfeed.reports.tickers import is_split_candidate, with_security
from indexfeed.schemas import POSITION_KEYS, SERIES_KEYS, SNAPSHOT_KEYS
from indexfeed.storage import materialize, scratch_scope

MAX_GAP_SNAPSHOTS = 2

# Quantities are rounded to whole shares after a split. Relative changes below this are treated as rounding.
_SPLIT_ROUNDING_TOLERANCE = 0.001


def build_security_observations(
    raw: DataFrame, symbol_mapping: DataFrame, spec: FeedSpec = DEFAULT_FEED
) -> DataFrame:
    """Deduplicate to one row per index, security and day, preferring the latest row with a parseable weight.

    ``symbol`` is trimmed, upper-cased and mapped to its current code. ``opens`` and ``closes`` flag the first and last
    rows of a membership period, except at the boundaries of the index's own history. ``next_date`` is the date of the
    index's next snapshot.
    """
    normalised = (
        observations(raw, spec)
        .filter(F.col("snapshot_date").isNotNull())
        .withColumn("symbol", F.upper(F.trim("symbol")))
    )
    preferred_row = F.max(
        F.struct(F.col("weight_pct").isNotNull(), "loaded_at", "weight_pct", "quantity")
    ).alias("best")
    snapshots = materialize(_number_snapshots(raw, spec))
    snapshot_cols = [name for name in snapshots.columns if name not in SNAPSHOT_KEYS]
    # Join first so that the deduplication and the series windows share one shuffle.
    enriched = lookup_join(
        with_security(normalised, symbol_mapping).withColumn(
            "symbol", F.col("security")
        ),
        snapshots,
        SNAPSHOT_KEYS,
    )
    deduplicated = (
        clustered(enriched, raw, SERIES_KEYS)
        .groupBy(*POSITION_KEYS, *snapshot_cols)
        .agg(preferred_row)
    )
    positions = deduplicated.select(
        *POSITION_KEYS, *snapshot_cols, "best.weight_pct", "best.quantity"
    )

    def is_membership_gap(missed_complete: Column, missed_total: Column) -> Column:
        return (missed_complete > 0) | (missed_total > MAX_GAP_SNAPSHOTS)

    def lag_or_zero(name: str) -> Column:
        return F.lag(name, default=0).over(series_window())

    def lead_or_default(name: str, default: Column) -> Column:
        return F.coalesce(F.lead(name).over(series_window()), default)

    is_period_start = is_membership_gap(
        F.col("sound_before") - lag_or_zero("sound_so_far"),
        F.col("number") - lag_or_zero("number") - 1,
    )
    is_period_end = is_membership_gap(
        lead_or_default("sound_before", F.col("sound_count")) - F.col("sound_so_far"),
        lead_or_default("number", F.col("count") + 1) - F.col("number") - 1,
    )
    return positions.select(
        *POSITION_KEYS,
        "weight_pct",
        "quantity",
        "next_date",
        is_period_start.alias("opens"),
        is_period_end.alias("closes"),
    )


def estimate_survival(
    security_observations: DataFrame, listings: DataFrame
) -> DataFrame:
    """Estimate, per sector, the fraction of new members still in their index after ``days`` days.

    Applies the Kaplan-Meier estimator to the output of :func:`build_security_observations`. Ongoing membership
    periods are right-censored. Periods already open at the start of the index's history are excluded because
    their duration is unknown. Returns one row per sector and duration at which an exit occurred.
    """
    start_date = F.max(F.when(F.col("opens"), F.col("snapshot_date"))).over(
        series_window()
    )
    end_date = F.when(F.col("closes"), F.col("next_date")).otherwise(
        F.col("snapshot_date")
    )
    periods = (
        security_observations.withColumn("opened", start_date)
        .filter(F.col("opened").isNotNull())
        .groupBy(*SERIES_KEYS, "opened")
    )
    periods = periods.agg(
        F.max(end_date).alias("until"), F.bool_or("closes").alias("ended")
    )
    duration_counts = (
        with_listing(periods, listings)
        .groupBy("sector", gap_days("until", "opened").alias("days"))
        .agg(F.count("*").alias("stay_count"), F.count_if("ended").alias("exit_count"))
    )
    sector_window = Window.partitionBy("sector")
    at_risk = F.sum("stay_count").over(sector_window.orderBy(F.desc("days")))
    survival_probability = F.product(1 - F.col("exit_count") / F.col("at_risk")).over(
        sector_window.orderBy("days")
    )
    return (
        duration_counts.withColumn("at_risk", at_risk)
        .filter(F.col("exit_count") > 0)
        .select(
            "sector",
            "days",
            "at_risk",
            "exit_count",
            survival_probability.alias("surviving_share"),
        )
    )


def compute_tracking_trades(
    security_observations: DataFrame, share_splits: DataFrame, symbol_mapping: DataFrame
) -> DataFrame:
    """Compute an index-tracking fund's daily rebalancing trades from :func:`build_security_observations`.

    ``trade_pct`` is a percentage of the fund: a security's new weight minus its price-drifted previous weight, both
    normalised to sum to 100. Each day's trades therefore net to zero and none exceeds the fund's value. Price moves,
    share splits and ticker changes alone produce no trades. ``action`` is ``entry``, ``exit``, ``buy`` or ``sell``.

    Every entry and exit is included, with a null ``trade_pct`` if it has no positive weight. Non-positive quantities
    are treated as unchanged. Exited holdings are assumed to have drifted in line with the retained holdings.
    """
    with scratch_scope() as scope:
        security_observations = materialize(security_observations)
        security_dates = security_observations.select(
            F.col("symbol").alias("security"), F.col("snapshot_date").alias("day")
        )
        splits = materialize(
            compute_split_factors(get_announced_splits(share_splits, symbol_mapping))
        )
        factors = lookup_as_of(
            lookup_join(
                security_dates, splits.select("security"), ["security"], "left_semi"
            ),
            splits,
            "factor",
        )
        factors = materialize(
            factors.filter(F.col("factor").isNotNull()).toDF(
                "symbol", "snapshot_date", "factor"
            )
        )
        with_factors = lookup_join(
            security_observations, factors, ["symbol", "snapshot_date"], "left"
        ).fillna(1.0, ["factor"])
        legs = materialize(
            _build_trade_legs(
                repartition_if_needed(
                    with_factors,
                    SERIES_KEYS,
                    estimate_task_count(security_observations),
                )
            )
        )

        is_retained = F.col("action").isNull()
        totals = legs.groupBy(*SNAPSHOT_KEYS).agg(
            F.sum("new").alias("all_new"),
            F.sum("old").alias("all_old"),
            F.try_divide(
                F.sum(F.when(is_retained, F.col("old"))), F.sum("at_new_prices")
            ).alias("drift"),
            F.bool_or(~is_retained | (F.col("at_new_prices") != F.col("new"))).alias(
                "traded"
            ),
        )
        drifted_weight = F.when(
            is_retained, F.col("at_new_prices") * F.col("drift")
        ).otherwise(F.col("old"))
        target_pct = 100 * F.col("new") / F.col("all_new")
        drifted_pct = 100 * drifted_weight / F.col("all_old")
        trade_pct = F.coalesce(target_pct - drifted_pct, target_pct, -drifted_pct)
        action = F.coalesce(
            "action",
            F.when(comparable(trade_pct) > 0, "buy").when(
                comparable(trade_pct) < 0, "sell"
            ),
        )
        trades = lookup_join(
            legs, materialize(totals.filter("traded")), SNAPSHOT_KEYS
        ).select(
            *POSITION_KEYS,
            action.alias("action"),
            "prev_quantity",
            "quantity",
            trade_pct.alias("trade_pct"),
        )
        return scope.keep(trades.filter(F.col("action").isNotNull()))


def _number_snapshots(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Number each index's snapshots and count the complete ones: at least the median file count, all reconciled."""
    files = reconcile_totals(raw, spec).withColumn(
        "snapshot_date", parse_date("snapshot_date", spec.date_format)
    )
    snapshots = files.filter(F.col("snapshot_date").isNotNull()).groupBy(*SNAPSHOT_KEYS)
    snapshots = snapshots.agg(
        F.count("*").alias("files"), F.bool_and(F.col("status") == "ok").alias("add_up")
    )
    full_index_window = Window.partitionBy("index_code")
    is_complete = (
        F.col("add_up") & (F.col("files") >= F.median("files").over(full_index_window))
    ).cast("int")
    return snapshots.withColumn("sound", is_complete).select(
        *SNAPSHOT_KEYS,
        F.lead("snapshot_date").over(index_window()).alias("next_date"),
        F.row_number().over(index_window()).alias("number"),
        F.count("*").over(full_index_window).alias("count"),
        (F.sum("sound").over(index_window()) - F.col("sound")).alias("sound_before"),
        F.sum("sound").over(index_window()).alias("sound_so_far"),
        F.sum("sound").over(full_index_window).alias("sound_count"),
    )


def _build_trade_legs(security_observations: DataFrame) -> DataFrame:
    """Return ``old`` and ``new`` weights per day and security, valuing retained holdings' old shares ``at_new_prices``."""
    weight, quantity = (
        F.when(F.col(name) > 0, F.col(name)) for name in ("weight_pct", "quantity")
    )
    period_window = Window.partitionBy(*SERIES_KEYS, "stay").orderBy("snapshot_date")
    running_window = period_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
    valid_position = F.when(
        weight.isNotNull() & quantity.isNotNull(),
        F.struct("quantity", "weight_pct", "factor"),
    )
    lagged_positions = security_observations.withColumn(
        "stay", F.count_if("opens").over(series_window())
    ).withColumns(
        {
            "old": F.last(weight, ignorenulls=True).over(preceding_window),
            "last_weight": F.last(weight, ignorenulls=True).over(running_window),
            "then": F.last(valid_position, ignorenulls=True).over(preceding_window),
        }
    )
    ratio = quantity / F.col("then.quantity")
    split_adjusted_ratio = ratio * F.col("then.factor") / F.col("factor")
    # Apply an announced split only if it moves the ratio closer to 1; the feed may reflect a split late or never.
    accepted_ratio = F.when(
        F.abs(F.log(split_adjusted_ratio)) < F.abs(F.log(ratio)), split_adjusted_ratio
    )
    is_split_only = F.coalesce(
        F.abs(accepted_ratio - 1) < _SPLIT_ROUNDING_TOLERANCE,
        is_split_candidate(ratio, weight / F.col("then.weight_pct")),
    )
    trade_ratio = F.when(is_split_only, 1.0).otherwise(
        F.coalesce(accepted_ratio, ratio, F.lit(1.0))
    )

    def build_leg(
        date_col: str,
        action: str | None,
        quantities: tuple,
        old_weight: Column,
        new_weight: Column,
        repriced_weight: Column,
    ) -> Column:
        values = [
            F.col(date_col),
            F.lit(action).cast("string"),
            *(F.lit(qty).cast("bigint") for qty in quantities),
        ]
        names = [
            "snapshot_date",
            "action",
            "prev_quantity",
            "quantity",
            "old",
            "new",
            "at_new_prices",
        ]
        return F.struct(
            *(
                value.alias(name)
                for value, name in zip(
                    [*values, old_weight, new_weight, repriced_weight],
                    names,
                    strict=True,
                )
            )
        )

    null_weight = F.lit(None).cast("double")
    shares = F.col("quantity")
    entry_leg = build_leg(
        "snapshot_date", "entry", (0, shares), null_weight, weight, null_weight
    )
    retained_leg = build_leg(
        "snapshot_date",
        None,
        (F.col("then.quantity"), shares),
        F.col("old"),
        weight,
        weight / trade_ratio,
    )
    exit_leg = build_leg(
        "next_date", "exit", (shares, 0), F.col("last_weight"), null_weight, null_weight
    )
    current_leg = F.when(F.col("opens"), entry_leg).when(
        weight.isNotNull() & F.col("old").isNotNull(), retained_leg
    )
    return lagged_positions.select(
        *SERIES_KEYS,
        F.inline(
            F.array_compact(F.array(current_leg, F.when(F.col("closes"), exit_leg)))
        ),
    )
