"""Entry points that run each report against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from indexfeed.operators.holdings import (
    select_preferred_positions,
    clustered,
    has_heavy_group,
)
from indexfeed.operators.sizing import estimate_task_count
from indexfeed.operators.sizing import estimate_task_count
from indexfeed.reports import (
    composition,
    membership,
    prices,
    series,
    similarity,
    sketches,
    tickers,
    tracking,
)
from indexfeed.schemas import SERIES_KEYS, SNAPSHOT_KEYS, TICKER_DAY_KEYS
from indexfeed.sources.dataset import Dataset
from indexfeed.storage import materialize


def current_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's latest portfolio, ranked by weight."""
    return composition.rank_portfolio_positions(
        Dataset(spark, data_dir).portfolios(["quantity"])
    )


def month_end_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's portfolio as of each month's last trading day."""
    data = Dataset(spark, data_dir)
    return composition.get_month_end_portfolios(
        data.usable_observations(), data.trading_days()
    )


def top_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten holdings by weight per index and day, with their previous rank."""
    data = Dataset(spark, data_dir)
    usable_observations = data.usable_observations()
    if has_heavy_group(data.raw_holdings(), SNAPSHOT_KEYS):
        return composition.top_holdings(
            select_preferred_positions(usable_observations, carry=())
        )
    return composition.get_top_holdings_by_rank(
        select_preferred_positions(
            usable_observations.repartition(*SNAPSHOT_KEYS), carry=()
        )
    )


def weight_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily concentration metrics for each index."""
    return composition.compute_concentration(
        Dataset(spark, data_dir).positions(by=SNAPSHOT_KEYS)
    )


def share_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each index's daily weight into common shares, preferred shares, units and others."""
    return composition.compute_share_class_mix(
        Dataset(spark, data_dir).positions(
            ["quantity", "share_class"], by=SNAPSHOT_KEYS
        )
    )


def sector_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate holdings by sector for each index and day, with subtotals."""
    data = Dataset(spark, data_dir)
    raw_holdings = data.raw_holdings()
    num_partitions = (
        None
        if has_heavy_group(raw_holdings, SNAPSHOT_KEYS)
        else estimate_task_count(raw_holdings)
    )
    return composition.sector_weights(
        data.positions(by=SNAPSHOT_KEYS), data.listings(), num_partitions
    )


def issuer_cap_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which an issuer exceeded an index's weight cap."""
    data = Dataset(spark, data_dir)
    return composition.find_issuer_cap_breaches(
        data.positions(by=SNAPSHOT_KEYS), data.listings(), data.index_definitions()
    )


def capped_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-weight each index's latest portfolio so that no holding exceeds its cap."""
    data = Dataset(spark, data_dir)
    return composition.compute_capped_weights(
        data.portfolios(), data.index_definitions()
    )


def entries_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the log of security entries, exits and re-entries for each index."""
    data = Dataset(spark, data_dir)
    return membership.find_entries_and_exits(data.positions(), data.snapshot_calendar())


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous membership periods of each security in each index."""
    data = Dataset(spark, data_dir)
    return membership.find_membership_spells(data.positions(), data.snapshot_calendar())


def membership_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long securities remain in an index after entry, by sector."""
    data = Dataset(spark, data_dir)
    return tracking.estimate_survival(
        tracking.build_security_observations(data.raw_holdings(), _load_renames(data)),
        data.listings(),
    )


def index_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's turnover between consecutive snapshots."""
    return membership.compute_turnover(Dataset(spark, data_dir).positions())


def rebalance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an index's theoretical quantities were reset."""
    return membership.detect_rebalances(
        Dataset(spark, data_dir).positions(["quantity"])
    )


def rebalance_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trades an index-tracking fund must make when the index portfolio changes."""
    data = Dataset(spark, data_dir)
    symbol_mapping = _load_renames(data)
    return tracking.compute_tracking_trades(
        tracking.build_security_observations(data.raw_holdings(), symbol_mapping),
        data.share_splits(),
        symbol_mapping,
    )


def monthly_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each index's monthly fact sheet."""
    data = Dataset(spark, data_dir)
    return membership.build_monthly_fact_sheets(
        data.positions(), data.index_definitions()
    )


def point_in_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time quantity statistics per holding and day."""
    data = Dataset(spark, data_dir)
    raw_holdings = data.raw_holdings()
    return series.point_in_time_stats(
        clustered(data.observations(), raw_holdings, SERIES_KEYS),
        estimate_task_count(raw_holdings),
    )


def rolling_weight_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's rolling weight statistics over thirty calendar days."""
    return series.compute_rolling_weight_stats(Dataset(spark, data_dir).positions())


def monthly_weight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each holding's daily weights to monthly frequency."""
    return series.resample_weights_monthly(Dataset(spark, data_dir).positions())


def filled_daily_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each holding's weights to the trading calendar, forward-filling for up to a week."""
    data = Dataset(spark, data_dir)
    return series.forward_fill_weights(data.positions(), data.trading_days())


def weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier weights relative to each holding's median."""
    return series.find_weight_outliers(Dataset(spark, data_dir).positions())


def weight_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each holding's longest streaks of increasing and decreasing weight."""
    return series.find_weight_streaks(Dataset(spark, data_dir).positions())


def biggest_weight_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's twenty largest weight increases and decreases across all indexes."""
    return series.find_largest_weight_changes(Dataset(spark, data_dir).positions())


def symbol_index_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many indexes hold each ticker per day, and which gives it the highest weight."""
    return tickers.compute_index_exposure(
        Dataset(spark, data_dir).positions(["quantity"], by=TICKER_DAY_KEYS)
    )


def attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ticker's versioned history of company name and share class."""
    return tickers.build_attribute_history(Dataset(spark, data_dir).observations())


def share_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely share splits: large quantity changes with little change in weight."""
    data = Dataset(spark, data_dir)
    return tickers.find_split_candidates(
        data.positions(["quantity"]), estimate_task_count(data.raw_holdings())
    )


def reconcile_share_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile announced share splits with holdings and flag unannounced quantity jumps."""
    data = Dataset(spark, data_dir)
    return prices.reconcile_splits(
        data.positions(["quantity"]), data.share_splits(), _load_renames(data)
    )


def index_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's daily performance and level from its holdings and closing prices."""
    data = Dataset(spark, data_dir)
    market_data = (
        data.closing_prices(),
        data.share_splits(),
        _load_renames(data),
        data.trading_days(),
    )
    return prices.compute_index_levels(data.positions(), *market_data)


def infer_ticker_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer ticker changes from snapshots and flag whether they were announced."""
    data = Dataset(spark, data_dir)
    return tickers.detect_ticker_changes(
        data.positions(["quantity"]), data.snapshot_calendar(), data.ticker_changes()
    )


def resolve_ticker_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ticker change transitively to the current symbol."""
    return tickers.resolve_changes(Dataset(spark, data_dir).ticker_changes())


def history_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time statistics per security, merging history across ticker changes."""
    data = Dataset(spark, data_dir)
    return tickers.summarise_security_history(
        data.positions(["quantity"]), data.ticker_changes(), data.observations()
    )


def overlap_with_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily overlap between each index and its parent index."""
    data = Dataset(spark, data_dir)
    return similarity.compute_parent_overlap(
        data.positions(by=SNAPSHOT_KEYS), data.index_definitions(), data.observations()
    )


def top_holding_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight correlations between each index's ten largest holdings."""
    data = Dataset(spark, data_dir)
    return similarity.compute_top_holding_correlations(
        data.positions(), data.snapshot_calendar(), data.portfolios()
    )


def similar_index_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of indexes that share at least 80% of their current members."""
    return similarity.find_near_duplicate_indexes(Dataset(spark, data_dir).portfolios())


def index_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate indexes into families (connected components)."""
    return similarity.cluster_indexes(Dataset(spark, data_dir).portfolios())


def approx_nearest_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each index's five approximate nearest neighbours by current weights."""
    return similarity.find_nearest_indexes(Dataset(spark, data_dir).portfolios())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of tickers, indexes and holdings per day, per month and overall."""
    return sketches.estimate_distinct_counts(Dataset(spark, data_dir).observations())


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of weight change magnitude per index."""
    return sketches.estimate_change_quantiles(Dataset(spark, data_dir).positions())


def _load_renames(data: Dataset) -> DataFrame:
    return materialize(tickers.build_symbol_mapping(data.ticker_changes()))
