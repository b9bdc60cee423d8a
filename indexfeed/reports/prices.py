"""Split-adjusted closing prices, index levels and share split reconciliation.

``symbol_mapping`` is always the output of :func:`indexfeed.reports.tickers.build_symbol_mapping`. Windows in this
module have at most one row per security and day, so their size is bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexfeed.functions import comparable, gap_days
from indexfeed.operators.joins import lookup_join
from indexfeed.operators.sizing import repartition_if_needed, estimate_task_count
from indexfeed.reports.tickers import find_split_candidates, with_security
from indexfeed.schemas import SNAPSHOT_KEYS
from indexfeed.storage import materialize, scratch_scope

BASE_LEVEL = 1000.0

# To confirm a split, holdings must reflect it within this many days, with observed / announced ratio in these bounds.
SPLIT_LAG_DAYS = 14
SPLIT_CONFIRMATION_BOUNDS = (0.9, 1.1)

SECURITY_DAY_KEYS = ["security", "day"]


def get_announced_splits(
    share_splits: DataFrame, symbol_mapping: DataFrame
) -> DataFrame:
    """Return the ``ratio`` of new to old shares per ``security`` and ``day``, from the latest valid announcement."""
    valid_splits = share_splits.filter("new_shares > 0 AND old_shares > 0")
    announcements = with_security(
        valid_splits.withColumnsRenamed({"code": "symbol", "effective_on": "day"}),
        symbol_mapping,
        "day",
    )
    ratio = F.max_by(F.col("new_shares") / F.col("old_shares"), "split_id")
    return announcements.groupBy(*SECURITY_DAY_KEYS).agg(ratio.alias("ratio"))


def compute_split_factors(splits: DataFrame) -> DataFrame:
    """Compute each security's cumulative split ``factor``, effective from each split's ``day``."""
    cumulative_window = Window.partitionBy("security").orderBy("day")
    return splits.select(
        *SECURITY_DAY_KEYS, F.product("ratio").over(cumulative_window).alias("factor")
    )


def compute_adjusted_closes(
    closing_prices: DataFrame, splits: DataFrame, symbol_mapping: DataFrame
) -> DataFrame:
    """Compute the ``close`` for each quoted ``day`` on a pre-split basis, using the latest published price."""
    valid_prices = closing_prices.filter("close_cents > 0").withColumnsRenamed(
        {"code": "symbol", "trade_date": "day"}
    )
    latest_price = F.max(F.struct("published_at", "close_cents"))["close_cents"]
    security_prices = with_security(valid_prices, symbol_mapping, "day").dropna(
        subset=SECURITY_DAY_KEYS
    )
    num_partitions = estimate_task_count(closing_prices)
    quotes = security_prices.groupBy(*SECURITY_DAY_KEYS).agg(
        latest_price.alias("cents")
    )
    adjusted_close = F.col("cents") * F.coalesce("factor", F.lit(1.0))
    return _with_latest_event(
        quotes, compute_split_factors(splits), "factor", num_partitions
    ).select(*SECURITY_DAY_KEYS, adjusted_close.alias("close"))


def lookup_as_of(wanted: DataFrame, events: DataFrame, value_col: str) -> DataFrame:
    """Look up the latest event's ``value_col`` as of each distinct ``security`` and ``day`` in ``wanted``."""
    lookup_rows = wanted.select(*SECURITY_DAY_KEYS, F.lit(True).alias("asked"))
    timeline = lookup_rows.unionByName(
        events.select(*SECURITY_DAY_KEYS, value_col), allowMissingColumns=True
    )
    daily_values = timeline.groupBy(*SECURITY_DAY_KEYS).agg(
        F.max("asked").alias("asked"), F.max(value_col).alias(value_col)
    )
    filled_value = F.last(value_col, ignorenulls=True).over(
        Window.partitionBy("security").orderBy("day")
    )
    return (
        daily_values.withColumn(value_col, filled_value).filter("asked").drop("asked")
    )


def compute_index_levels(
    positions: DataFrame,
    closing_prices: DataFrame,
    share_splits: DataFrame,
    symbol_mapping: DataFrame,
    trading_days: DataFrame,
) -> DataFrame:
    """Compute each index's ``daily_factor`` and ``index_level`` per trading day, from its first to its last snapshot.

    The daily factor is the gross return since the previous trading day, using the latest portfolio as of that
    previous day (dated ``source_date``). Rebalances, splits and ticker changes therefore do not affect the level.
    Securities without a price are treated as unchanged. Levels start at :data:`BASE_LEVEL`, and dividends are ignored.
    """
    with scratch_scope() as scope:
        holdings = materialize(
            positions.filter(F.col("weight_pct") > 0).select(
                *SNAPSHOT_KEYS, "symbol", "weight_pct"
            )
        )
        index_days = materialize(_get_index_trading_days(holdings, trading_days))
        return_periods = index_days.select(
            "index_code",
            F.col("source_date").alias("snapshot_date"),
            "trade_date",
            "day_before",
        )
        daily_holdings = materialize(
            lookup_join(
                with_security(holdings, symbol_mapping), return_periods, SNAPSHOT_KEYS
            )
        )
        date_cols = ["snapshot_date", "day_before", "trade_date"]
        closes = compute_adjusted_closes(
            closing_prices,
            get_announced_splits(share_splits, symbol_mapping),
            symbol_mapping,
        )

        # Deduplicate so prices are looked up once per security and period, regardless of how many indexes hold it.
        security_periods = daily_holdings.select("security", *date_cols).distinct()
        price_lookups = security_periods.withColumn(
            "day", F.explode(F.array_distinct(F.array(*date_cols)))
        )
        close_aggs = [
            F.max(F.when(F.col("day") == F.col(date_col), F.col("close"))).alias(
                f"at_{date_col}"
            )
            for date_col in date_cols
        ]
        security_periods = (
            _with_latest_event(
                price_lookups, closes, "close", estimate_task_count(daily_holdings)
            )
            .groupBy("security", *date_cols)
            .agg(*close_aggs)
        )
        growth_factors = {
            date_col: F.coalesce(
                F.col(f"at_{date_col}") / F.col("at_snapshot_date"), F.lit(1.0)
            )
            for date_col in date_cols[1:]
        }
        prev_value, current_value = (
            F.sum(F.col("weight_pct") * factor) for factor in growth_factors.values()
        )
        grouped_holdings = lookup_join(
            daily_holdings, security_periods, ["security", *date_cols]
        ).groupBy("index_code", "trade_date")
        daily_factors = index_days.join(
            grouped_holdings.agg((current_value / prev_value).alias("daily_factor")),
            ["index_code", "trade_date"],
            "left",
        )
        cumulative_factor = F.product("daily_factor").over(
            Window.partitionBy("index_code").orderBy("trade_date")
        )
        level = (BASE_LEVEL * F.coalesce(cumulative_factor, F.lit(1.0))).alias(
            "index_level"
        )
        return scope.keep(
            daily_factors.select(
                "index_code", "trade_date", "source_date", "daily_factor", level
            )
        )


def reconcile_splits(
    positions: DataFrame, share_splits: DataFrame, symbol_mapping: DataFrame
) -> DataFrame:
    """Reconcile announced splits with quantity jumps observed in a majority of a ticker's indexes.

    Each jump is matched to the security's latest split in the preceding :data:`SPLIT_LAG_DAYS` days. An unmatched
    jump has ``status`` ``unannounced``. A split is ``confirmed`` if a jump is within tolerance of its ratio,
    ``other_ratio`` if it has jumps but none within tolerance, ``unseen`` if an index held the security across the
    split date without a jump, and ``not_held`` otherwise.
    """
    with scratch_scope() as scope:
        positions = materialize(positions)
        num_partitions = estimate_task_count(positions)
        splits = materialize(get_announced_splits(share_splits, symbol_mapping))
        majority_candidates = materialize(
            find_split_candidates(positions, num_partitions).filter(
                "2 * jump_count > step_count"
            )
        )
        jumps = with_security(majority_candidates, symbol_mapping).withColumnRenamed(
            "snapshot_date", "day"
        )
        latest_splits = lookup_as_of(
            jumps, splits.withColumn("split_day", F.col("day")), "split_day"
        )
        is_within_lag = gap_days("day", "split_day") <= SPLIT_LAG_DAYS
        event_day = F.when(is_within_lag, F.col("split_day")).otherwise(F.col("day"))
        aligned_jumps = jumps.join(latest_splits, SECURITY_DAY_KEYS).select(
            "security",
            event_day.alias("day"),
            F.col("day").alias("seen"),
            "median_ratio",
        )
        ratio_matches = comparable(F.col("median_ratio") / F.col("ratio")).between(
            *SPLIT_CONFIRMATION_BOUNDS
        )
        events = splits.join(aligned_jumps, SECURITY_DAY_KEYS, "full").groupBy(
            *SECURITY_DAY_KEYS, "ratio"
        )
        events = events.agg(
            F.count("seen").alias("count"),
            F.min("seen").alias("first_seen"),
            F.bool_or(ratio_matches).alias("agrees"),
        )

        holding_keys = ["index_code", "security"]
        holding_periods = repartition_if_needed(
            with_security(positions, symbol_mapping, tasks=num_partitions),
            holding_keys,
            num_partitions,
        ).groupBy(*holding_keys)
        holding_periods = holding_periods.agg(
            F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last")
        )
        distinct_periods = holding_periods.drop("index_code").distinct()
        splits_in_period = lookup_join(distinct_periods, splits, ["security"]).filter(
            "first < day AND day <= last"
        )
        held_flags = splits_in_period.select(
            *SECURITY_DAY_KEYS, F.lit(True).alias("held")
        ).distinct()
        status = (
            F.when(F.col("ratio").isNull(), "unannounced")
            .when(F.col("agrees"), "confirmed")
            .when(F.col("count") > 0, "other_ratio")
            .when(F.col("held"), "unseen")
            .otherwise("not_held")
        )
        result = events.join(held_flags, SECURITY_DAY_KEYS, "left").select(
            *SECURITY_DAY_KEYS, "ratio", "count", "first_seen", status
        )
        return scope.keep(
            result.toDF(
                "symbol",
                "event_date",
                "announced_ratio",
                "candidate_count",
                "first_seen",
                "status",
            )
        )


def _with_latest_event(
    df: DataFrame, events: DataFrame, value_col: str, num_partitions: int | None
) -> DataFrame:
    """Add ``value_col`` from the security's latest event as of each row's ``day``, using one shuffle and no join.

    Each security must have at most one event per day and a row count bounded by the number of calendar days.
    """
    event_rows = events.select(
        *SECURITY_DAY_KEYS, value_col, F.lit(False).alias("_asked")
    )
    timeline = df.withColumn("_asked", F.lit(True)).unionByName(
        event_rows, allowMissingColumns=True
    )
    as_of_window = (
        Window.partitionBy("security")
        .orderBy("day", "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = repartition_if_needed(
        timeline, ["security"], num_partitions
    ).withColumn(value_col, F.last(value_col, ignorenulls=True).over(as_of_window))
    return forward_filled.filter("_asked").drop("_asked")


def _get_index_trading_days(holdings: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return each index's trading days with the previous one (``day_before``) and the latest snapshot date as of it."""
    snapshots = holdings.select(*SNAPSHOT_KEYS).distinct()
    snapshot_window = Window.partitionBy("index_code").orderBy("snapshot_date")
    valid_to = F.coalesce(
        F.date_sub(F.lead("snapshot_date").over(snapshot_window), 1), "snapshot_date"
    )
    effective_days = snapshots.withColumn("last_day", valid_to).select(
        *SNAPSHOT_KEYS,
        F.explode(F.sequence("snapshot_date", "last_day")).alias("trade_date"),
    )
    open_days = lookup_join(
        effective_days,
        trading_days.filter("is_open").select("trade_date"),
        ["trade_date"],
        "left_semi",
    )
    day_window = Window.partitionBy("index_code").orderBy("trade_date")
    return open_days.select(
        "index_code",
        "trade_date",
        F.lag("trade_date").over(day_window).alias("day_before"),
        F.lag("snapshot_date").over(day_window).alias("source_date"),
    )
